"""Queries against their plain-SQL statements, run by DuckDB over the same
input tables: the smallest scale and the odd tables (nulls, repeated rows,
repeated keys). The star job runs once per folder; its stored tables are
compared one by one."""

from __future__ import annotations

import pytest

from duck import duck_over
from petstar.plans import queries as q
from petstar.plans import star_job
from petstar.plans.reference_sql import reference_sql
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore
from rows import assert_same_rows

FOLDERS = ["sf0.001", "odd"]

STORED = [
    "dim_customer",
    "dim_seller",
    "dim_supplier",
    "dim_store",
    "dim_product_category",
    "dim_product",
    "dim_date",
    "fact_sales",
    "report_product_sales",
    "report_customer_sales",
    "report_time_sales",
    "report_store_sales",
    "report_supplier_sales",
    "report_product_quality",
]

# queries that read the input tables without building the whole star
DIRECT = {
    "flat_sales": q.flat_sales,
    "content_keys": q.content_keys,
    "dim_key_uniqueness": q.dim_key_uniqueness,
    "key_collision_members": q.key_collision_members,
    "natural_id_conflicts": q.natural_id_conflicts,
    "staging_repeated_rows": q.staging_repeated_rows,
    "undated_sales_rows": q.undated_sales_rows,
    "late_sales_rows": q.late_sales_rows,
    "file_delivery_audit": q.file_delivery_audit,
    "staging_overwrite_reload": q.staging_overwrite_reload,
    "monthly_revenue_trend": q.monthly_revenue_trend,
    "category_sales_rollup": q.category_sales_rollup,
    "customer_return_intervals": q.customer_return_intervals,
    "customer_cohorts": q.customer_cohorts,
    "revenue_outliers": q.revenue_outliers,
    "bought_together": q.bought_together,
    "staging_changes": q.staging_changes,
    "customer_history": q.customer_history,
    "star_redelivery_update": q.star_redelivery_update,
}


def _check(df, con, name):
    cur = con.execute(reference_sql(name))
    expected = cur.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.fixture(scope="module", params=FOLDERS)
def star_run(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    store = TableStore(spark, new_run_folder(spark, "sql-check"))
    run = star_job.run_star_job(spark.read.parquet(q.staging_path(folder)), store)
    return folder, run


def test_stored_tables_match_sql(star_run):
    folder, run = star_run
    con = duck_over(folder)
    for name in STORED:
        _check(run.store.read(name), con, name)


def test_run_summary_matches_sql(star_run):
    folder, run = star_run
    con = duck_over(folder)
    _check(run.summary, con, "sales_star_etl")
    _check(run.violations, con, "report_contract_violations")


def test_star_checks_match_sql(star_run):
    from petstar.operators import checks

    folder, run = star_run
    con = duck_over(folder)
    star = star_job.read_star(run.store)
    _check(checks.fact_orphan_check(star), con, "fact_orphan_check")
    _check(checks.surrogate_id_check(star), con, "surrogate_id_check")
    reports = {name: run.store.read(name) for name in star_job.REPORT_TABLES}
    _check(checks.totals_reconciliation(star, reports), con, "report_totals_reconciliation")
