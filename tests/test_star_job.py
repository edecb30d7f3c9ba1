"""The star job on an empty staging table, and reports built by themselves."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from petstar.operators.checks import totals_reconciliation
from petstar.operators.dimensions import PRODUCT_CATEGORY, SUPPLIER
from petstar.operators.reports import flat_sales_correlation, rating_sales_correlation, supplied_product_totals, supplier_sales
from petstar.plans import queries as q
from petstar.plans import star_job
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore, written
from petstar.sources.staging import read_staging, to_flat
from petstar.streaming.csv_ingest import start_ingest
from rows import assert_same_rows


def _store(spark) -> TableStore:
    return TableStore(spark, new_run_folder(spark, f"job-test-{uuid.uuid4().hex[:6]}"))


def test_empty_staging_table(spark, data_dir):
    staging = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001")).limit(0)
    summary = star_job.run_star_job(staging, _store(spark)).summary.collect()
    assert len(summary) == 15 and {r.row_count for r in summary} == {0}


def test_single_reports_equal_those_of_the_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = star_job.run_star_job(spark.read.parquet(q.staging_path(folder)), _store(spark))
    flat = to_flat(read_staging(spark, q.staging_path(folder)))
    for name in star_job.REPORT_TABLES:
        assert_same_rows(star_job.single_report(flat, name, _store(spark)).collect(), run.store.read(name).collect())
    star = star_job.read_star(run.store)
    assert_same_rows(flat_sales_correlation(flat).collect(), rating_sales_correlation(star).collect())
    # Totals of over ten billion still add up.
    reports = {name: run.store.read(name) for name in star_job.REPORT_TABLES}
    reports["report_time_sales"] = reports["report_time_sales"].withColumn("total_revenue", F.lit(12_345_678_901.25))
    totals = {r.table_name: r.total_revenue for r in totals_reconciliation(star, reports).collect()}
    assert totals["report_time_sales"] == 12_345_678_901.25 * reports["report_time_sales"].count()


def test_suppliers_and_categories_come_from_products(spark, data_dir, monkeypatch):
    staging = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001"))
    unnamed = staging.limit(20).withColumns({c: F.lit(None).cast("string") for c in ("supplier_name", "supplier_email", "pet_category")})
    flat, store = to_flat(staging.unionByName(unnamed).unionByName(unnamed)), _store(spark)
    read, build = {}, star_job.build_dimension
    monkeypatch.setattr(star_job, "build_dimension", lambda rows, spec: read.update({spec.name: rows.inputFiles()}) or build(rows, spec))
    star = star_job.build_and_write_star(flat, store)
    for spec, dim in ((SUPPLIER, star.supplier), (PRODUCT_CATEGORY, star.product_category)):
        assert all("/dim_product/" in file for file in read[spec.name])
        assert_same_rows(dim.collect(), build(flat, spec).collect())

    totals = written(supplied_product_totals(star.fact), "totals")
    report = supplier_sales(star, totals)
    assert not any("/fact_sales/" in file for file in report.inputFiles())
    assert_same_rows(report.collect(), supplier_sales(star).collect())


def test_null_file_name_fails_whatever_is_read(spark, data_dir):
    staging = read_staging(spark, q.staging_path(f"{data_dir}/sf0.001"))
    flat = to_flat(staging.withColumn("source_file", F.lit(None).cast("string")))
    with pytest.raises(Exception, match="null source_file"):
        flat.select("id").collect()


def test_two_streams_feed_one_table(spark, data_dir):
    records = spark.read.parquet(q.records_path(f"{data_dir}/sf0.001"))
    store, folder = _store(spark), new_run_folder(spark, "two-streams")
    whole = {r.source_file for r in star_job.load_staging(q._csv_load(spark, f"{data_dir}/sf0.001"), _store(spark)).select("source_file").distinct().collect()}
    for part in (0, 1):
        landing = f"{folder}/landing-{part}"
        records.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == part).repartition(1).write.parquet(landing)
        start_ingest(spark, landing, store, f"{folder}/checkpoint-{part}").awaitTermination()
    got = store.read("staging_sales")
    assert {r.source_file for r in got.select("source_file").distinct().collect()} == whole
