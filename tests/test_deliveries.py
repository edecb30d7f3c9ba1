"""A star that grows by deliveries, and the ranks before and after one."""

from __future__ import annotations

from pyspark.sql import functions as F

from petstar.operators import fact
from petstar.operators.deliveries import files_since, staging_changes
from petstar.operators.dimensions import HASHED_DIMENSIONS
from petstar.plans import queries as q
from petstar.plans import star_job
from petstar.plans.star_update import add_deliveries, replace_deliveries
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore
from petstar.sources.staging import read_staging, to_flat
from rows import assert_same_rows


def _parts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    flat = to_flat(read_staging(spark, q.staging_path(folder)))
    later = files_since(spark.read.parquet(q.arrivals_path(folder)), q.SECOND_DELIVERY)
    return folder, flat, flat.join(later, "source_file", "left_anti"), flat.join(later, "source_file", "left_semi")


def _without_ids(df) -> list:
    ids = ("customer_id", "store_id", "supplier_id", "product_id", "seller_id", "product_category_id", "sale_id")
    return df.drop(*ids).collect()


def test_update_equals_a_whole_run_and_keeps_what_is_stored(spark, data_dir):
    folder, flat, old, new = _parts(spark, data_dir)
    whole = star_job.run_star_job(spark.read.parquet(q.staging_path(folder)), TableStore(spark, new_run_folder(spark, "whole"))).store
    store = TableStore(spark, new_run_folder(spark, "grown"))
    star_job.build_and_write_star(old, store)
    before = {name: store.read(name).collect() for name in star_job.STAR_TABLES}
    assert before["fact_sales"] and not new.isEmpty()
    for _ in range(2):  # the second time adds nothing
        add_deliveries(new, store)
        for name in star_job.RUN_TABLES:
            assert_same_rows(_without_ids(store.read(name)), _without_ids(whole.read(name)))
        for name, rows in before.items():
            assert set(rows) <= set(store.read(name).collect())
    for table, number in [("fact_sales", "sale_id"), ("dim_customer", "customer_id"), ("dim_product", "product_id")]:
        numbers = sorted(r[0] for r in store.read(table).select(number).collect())
        assert numbers == list(range(1, len(numbers) + 1))


def test_ranks_equal_those_of_the_product_reports(spark, data_dir):
    folder, flat, old, _ = _parts(spark, data_dir)
    ranks = q.report_rank_stability(spark, folder).collect()
    for rows, when in ((old, "before"), (flat, "after")):
        report = star_job.single_report(rows, "report_product_sales", TableStore(spark, new_run_folder(spark, when)))
        wanted = report.select("product_name", "total_quantity", "sales_rank").collect()
        assert_same_rows([(r.product_name, r[f"quantity_{when}"], r[f"rank_{when}"]) for r in ranks if r[f"rank_{when}"]], wanted)


def test_replaced_files_equal_a_whole_run_over_the_corrected_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first, second = (read_staging(spark, path(folder)) for path in (q.staging_path, q.redeliveries_path))
    # Also a file that is not stored yet, and one that loses all its dated sales.
    one = second.select("source_file").distinct().sort("source_file").first()[0]
    gone = first.join(second.select("source_file"), "source_file", "left_anti").sort("source_file").first()["source_file"]
    more = second.where(F.col("source_file") == one).withColumn("source_file", F.lit("made up for the test.csv"))
    empty = first.where(F.col("source_file") == gone).limit(3).withColumn("sale_date", F.lit(None).cast("date"))
    second = second.unionByName(more).unionByName(empty)
    corrected = first.join(second.select("source_file").distinct(), "source_file", "left_anti").unionByName(second)
    whole = star_job.run_star_job(corrected, TableStore(spark, new_run_folder(spark, "whole"))).store

    store = TableStore(spark, new_run_folder(spark, "replaced"))
    star_job.build_and_write_star(to_flat(first), store)
    kept = store.read("fact_sales").join(second.select("source_file").distinct(), "source_file", "left_anti").collect()
    seen = []
    for _ in range(2):
        replace_deliveries(to_flat(second), store)
        seen.append({name: sorted(map(repr, store.read(name).collect())) for name in star_job.RUN_TABLES})
    assert seen[0] == seen[1]
    for name in ["fact_sales", *star_job.REPORT_TABLES]:
        assert_same_rows(_without_ids(store.read(name)), _without_ids(whole.read(name)))
    fact = store.read("fact_sales").collect()
    assert set(kept) <= set(fact) and len({r.sale_id for r in fact}) == len(fact)


def test_delivered_sales_are_joined_to_each_dimension_once(spark, data_dir, monkeypatch):
    first = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001"))
    name = first.where("sale_date IS NOT NULL").agg(F.min("source_file")).first()[0]
    one = first.where((F.col("source_file") == name) & F.col("sale_date").isNotNull()).limit(5)
    # Made up for the test: the file comes again with repeated rows that name nobody.
    unnamed = one.withColumns({c: F.lit(None).cast(first.schema[c].dataType) for c in ("id", "customer_email", "store_name", "sale_total_price")})
    store = TableStore(spark, new_run_folder(spark, "joined-once"))
    stored = star_job.build_and_write_star(to_flat(first), store).fact
    highest = stored.count()

    joined, lookup = [], fact.member_lookup
    monkeypatch.setattr(fact, "member_lookup", lambda dim, spec: joined.append(spec.name) or lookup(dim, spec))
    after = replace_deliveries(to_flat(unnamed.unionByName(unnamed)), store).fact
    assert sorted(joined) == sorted(spec.name for spec in HASHED_DIMENSIONS)
    sales = after.where(F.col("source_file") == name).collect()
    assert sorted(r.sale_id for r in sales) == list(range(highest + 1, highest + 11))
    assert {(r.source_row_id, r.sale_total_price) for r in sales} == {(None, None)}


def test_equal_deliveries_have_no_changes(spark, data_dir):
    rows = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001"))
    assert staging_changes(rows, rows.repartition(5)).count() == 0
    files = rows.select("source_file").distinct().limit(2)
    twice = rows.join(files, "source_file", "left_semi").select(*rows.columns)
    doubled = staging_changes(rows, twice.unionByName(twice)).agg(F.sum(F.col("copies_after") - F.col("copies_before"))).first()[0]
    assert doubled == twice.count()
