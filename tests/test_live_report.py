"""The live monthly report against the batch report of the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from petstar.plans import queries as q
from petstar.plans.star_job import single_report
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore
from petstar.sources.staging import read_staging, to_flat
from petstar.streaming.live_report import start_live_report
from rows import assert_same_rows


def test_report_follows_the_sales_through_restarts(spark, data_dir):
    rows = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001"))
    root = new_run_folder(spark, "live-test")
    store = TableStore(spark, f"{root}/tables")
    # The latest sales come first, then older ones, then all of the first again.
    parts = ["sale_date >= '2023-06-01'", "sale_date < '2023-06-01' OR sale_date IS NULL", "sale_date >= '2023-06-01'"]
    landed = rows.limit(0)
    for number, part in enumerate(parts):
        new = rows.where(part)
        new.repartition(2).write.parquet(f"{root}/landing/part={number}")
        landed = landed.unionByName(new)
        for _ in range(2):  # the second start finds nothing new
            start_live_report(spark, f"{root}/landing", store, f"{root}/progress", max_files_per_trigger=1).awaitTermination()
            expected = single_report(to_flat(landed), "report_time_sales", TableStore(spark, new_run_folder(spark, "expected")))
            assert_same_rows(store.read("report_time_sales").collect(), expected.collect())
    assert store.read("report_time_sales").agg(F.sum("orders_count")).first()[0] == landed.where("sale_date IS NOT NULL").count()
