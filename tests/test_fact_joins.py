"""The fact's exact column joins (used when member hashes collide) give the
same rows as its hash joins."""

from __future__ import annotations

from petstar.operators.dimensions import HASHED_DIMENSIONS
from petstar.operators.fact import build_fact
from petstar.plans import queries as q
from petstar.plans import star_job
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore
from rows import assert_same_rows


def test_exact_and_hash_joins_agree(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        flat = q._flat(spark, folder)
        star = star_job.build_and_write_star(flat, TableStore(spark, new_run_folder(spark, "fact-joins")))
        dims = {
            "customer": star.customer,
            "seller": star.seller,
            "supplier": star.supplier,
            "store": star.store,
            "product": star.product,
            "date": star.date,
        }
        hashed = build_fact(flat, dims, []).drop("sale_id").collect()
        exact = build_fact(flat, dims, [spec.name for spec in HASHED_DIMENSIONS]).drop("sale_id").collect()
        assert len(hashed) > 0
        assert_same_rows(hashed, exact)
