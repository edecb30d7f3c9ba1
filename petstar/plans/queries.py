"""Entry points: one function per query, each taking a session and the folder
holding the input tables (``staging_sales.parquet``, ``sales_csv_records.parquet``,
``file_arrivals.parquet``) and returning a DataFrame.

Queries that write tables (the star, reports, staging) write them into a
fresh run folder under the session's shared ``spark.checkpoint.dir`` and
return what was written, read back.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.functions.calendar import date_of
from petstar.functions.keys import content_key
from petstar.operators import baskets, checks, customers, deliveries, outliers, profiles, sketches, trends
from petstar.operators.deliveries import files_since, rank_stability
from petstar.operators.dimensions import BY_NAME, CUSTOMER, HASHED_DIMENSIONS, PRODUCT, STORE, DimensionSpec, build_dimension, date_dimension, members
from petstar.operators.mart import build_mart
from petstar.operators.reports import flat_sales_correlation
from petstar.plans import star_job, table_jobs
from petstar.plans.star_update import add_deliveries, replace_deliveries
from petstar.schemas import REPORT_BY_NAME, REPORT_TIME_SALES
from petstar.session import new_run_folder
from petstar.sinks.tables import TableStore
from petstar.sources.csv_records import each_record_once, load_csv_records
from petstar.sources.staging import read_staging, to_flat

#: When the second delivery begins that updates and comparisons look at.
SECOND_DELIVERY = "2023-01-01T00:00:00Z"


def staging_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/staging_sales.parquet"


def records_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/sales_csv_records.parquet"


def arrivals_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/file_arrivals.parquet"


def redeliveries_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/sales_redeliveries.parquet"


def profiles_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/customer_profiles.parquet"


def _staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_staging(spark, staging_path(sf_dir))


def _flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_flat(_staging(spark, sf_dir))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def _star_run(spark: SparkSession, sf_dir: str, label: str) -> star_job.StarRun:
    raw = spark.read.parquet(staging_path(sf_dir))
    return star_job.run_star_job(raw, _store(spark, label))


def _built_star(spark: SparkSession, sf_dir: str, label: str):
    store = _store(spark, label)
    flat = to_flat(star_job.checked_staging(spark.read.parquet(staging_path(sf_dir))))
    return star_job.build_and_write_star(flat, store), store


# -- staging ------------------------------------------------------------------

def flat_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows with the declared schema and the job's casts."""
    return _flat(spark, sf_dir)


def staging_schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged table against the declared 51-column schema."""
    return checks.staging_schema_check(spark.read.parquet(staging_path(sf_dir)))


def staging_repeated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.staging_repeated_rows(_staging(spark, sf_dir))


def undated_sales_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.undated_sales_rows(_flat(spark, sf_dir))


def late_sales_rows(spark: SparkSession, sf_dir: str, days: int = 45) -> DataFrame:
    arrivals = spark.read.parquet(arrivals_path(sf_dir))
    return checks.late_sales_rows(_staging(spark, sf_dir), arrivals, days)


def file_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.file_delivery_audit(
        _staging(spark, sf_dir),
        spark.read.parquet(records_path(sf_dir)),
        spark.read.parquet(arrivals_path(sf_dir)),
    )


def staging_overwrite_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    namespace = TableStore(spark, new_run_folder(spark, "reload") + "/staging")
    return table_jobs.reload_staging(_flat(spark, sf_dir), namespace)


# -- keys and dimensions ------------------------------------------------------

def content_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five content keys of every staged row."""
    flat = _flat(spark, sf_dir)
    return flat.select(
        "source_file",
        "id",
        *[content_key(spec.columns).alias(spec.key) for spec in HASHED_DIMENSIONS],
    )


def _dimension(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    store = _store(spark, f"dim_{name}")
    flat = _flat(spark, sf_dir)
    if name == "date":
        store.replace(date_dimension(flat), "dim_date")
        return store.read("dim_date")
    spec = BY_NAME[name]
    store.replace(build_dimension(flat, spec), spec.table)
    return store.read(spec.table)


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "customer")


def dim_seller(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "seller")


def dim_supplier(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "supplier")


def dim_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "store")


def dim_product_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "product_category")


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "product")


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dimension(spark, sf_dir, "date")


def dim_key_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniqueness of content keys per hashed dimension; the keys are computed
    on the distinct members only, no numbering needed."""
    flat = _flat(spark, sf_dir)
    parts = []
    for spec in HASHED_DIMENSIONS:
        keyed = members(flat, spec).select(content_key(spec.columns).alias(spec.key), *spec.columns)
        parts.append(checks.key_uniqueness(keyed, spec))
    return reduce(DataFrame.unionByName, parts)


def key_collision_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    flat = _flat(spark, sf_dir)
    parts = [checks.key_collision_members(build_dimension(flat, spec), flat, spec) for spec in HASHED_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def natural_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.natural_id_conflicts(_flat(spark, sf_dir))


# -- star ---------------------------------------------------------------------

def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    star, _ = _built_star(spark, sf_dir, "fact_sales")
    return star.fact


def sales_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    star, _ = _built_star(spark, sf_dir, "sales_mart")
    return build_mart(star)


def sales_star_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole batch job; returns its run summary."""
    return _star_run(spark, sf_dir, "star").summary


def star_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    summary = _star_run(spark, sf_dir, "star").summary
    wanted = ["staging_sales", "fact_sales", "dim_customer", "dim_product", "dim_date"]
    return summary.where(F.col("table_name").isin(wanted))


def report_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Written tables whose name starts with ``report_``, with row counts."""
    store = _star_run(spark, sf_dir, "star").store
    names = [t for t in store.tables() if t.startswith("report_")]
    return star_job.row_counts(store, names)


def fact_orphan_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _star_run(spark, sf_dir, "star").store
    return checks.fact_orphan_check(star_job.read_star(store))


def surrogate_id_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _star_run(spark, sf_dir, "star").store
    return checks.surrogate_id_check(star_job.read_star(store))


def reports_from_stored_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _star_run(spark, sf_dir, "star").store
    return star_job.rebuild_reports(store)


def report_totals_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _star_run(spark, sf_dir, "star").store
    reports = {name: store.read(name) for name in star_job.REPORT_TABLES}
    return checks.totals_reconciliation(star_job.read_star(store), reports)


def report_contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null counts in required report columns, as recorded by the run before
    each report was written."""
    return _star_run(spark, sf_dir, "star").violations


# -- reports ------------------------------------------------------------------

def _report(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    store = _store(spark, name)
    report = star_job.single_report(_flat(spark, sf_dir), name, store)
    store.replace(report, name, sort_key=REPORT_BY_NAME[name].sort_key)
    return store.read(name)


def report_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_product_sales")


def report_customer_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_customer_sales")


def report_time_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_time_sales")


def report_store_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_store_sales")


def report_supplier_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_supplier_sales")


def report_product_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(spark, sf_dir, "report_product_quality")


def rating_sales_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flat_sales_correlation(_flat(spark, sf_dir))


def monthly_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.monthly_revenue_trend(report_time_sales(spark, sf_dir))


def category_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.category_sales_rollup(_flat(spark, sf_dir))


def report_rank_stability(spark: SparkSession, sf_dir: str, cut: str = SECOND_DELIVERY) -> DataFrame:
    """Each product's sales rank before and after the files that arrived since
    ``cut``."""
    later = files_since(spark.read.parquet(arrivals_path(sf_dir)), cut)
    sales, dims = star_job.sales_with_members(_flat(spark, sf_dir), [PRODUCT], _store(spark, "rank_stability"))
    return rank_stability(sales, dims["product"], later)


def star_incremental_update(spark: SparkSession, sf_dir: str, cut: str = SECOND_DELIVERY) -> DataFrame:
    """The fact after the files that arrived since ``cut`` were added to a stored
    star of all others."""
    store, flat = _store(spark, "update"), _flat(spark, sf_dir)
    later = files_since(spark.read.parquet(arrivals_path(sf_dir)), cut)
    star_job.build_and_write_star(flat.join(later, "source_file", "left_anti"), store)
    return add_deliveries(flat.join(later, "source_file", "left_semi"), store).fact


def _fact(spark: SparkSession, sf_dir: str, specs: list[DimensionSpec], columns: list[str], label: str) -> DataFrame:
    """Columns of the sales fact, stored, with the ids of the given dimensions only."""
    store = _store(spark, label)
    sales, _ = star_job.sales_with_members(_flat(spark, sf_dir), specs, store)
    store.replace(sales.select(*columns), "sales")
    return store.read("sales")


def customer_return_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days between each customer's sales, beside the days since the last one."""
    sales = _fact(spark, sf_dir, [CUSTOMER], ["customer_id", "date_id"], "intervals")
    return customers.return_intervals(sales, _flat(spark, sf_dir).agg(F.max("sale_date")))


def customer_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return customers.cohorts(_fact(spark, sf_dir, [CUSTOMER], ["customer_id", "date_id"], "cohorts"))


def revenue_outliers(spark: SparkSession, sf_dir: str, factor: Decimal | int = 5) -> DataFrame:
    """Days on which a store's revenue leaves its usual range."""
    return outliers.revenue_outliers(_fact(spark, sf_dir, [STORE], ["store_id", "date_id", "sale_total_price"], "outliers"), factor)


def bought_together(spark: SparkSession, sf_dir: str, min_customers: int = 3) -> DataFrame:
    """Pairs of products that the same customers buy more often than by chance."""
    store = _store(spark, "baskets")
    sales, _ = star_job.sales_with_members(_flat(spark, sf_dir), [CUSTOMER, PRODUCT], store)
    store.replace(sales.select("customer_id", "product_id").distinct(), "baskets")
    return baskets.bought_together(store.read("baskets"), min_customers)


def sales_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures of every month, every year and all, from stored daily summaries."""
    store = _store(spark, "sketches")
    sales, _ = star_job.sales_with_members(_flat(spark, sf_dir), [CUSTOMER], store)
    store.replace(sketches.daily_summaries(sales.withColumn("sale_date", date_of(F.col("date_id")))), "daily_summaries")
    return sketches.period_figures(store.read("daily_summaries"))


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer's profile over time, with the sales made under each version. The
    history and the sales with their profiles are stored."""
    store = _store(spark, "customer_history")
    store.replace(profiles.profile_history(spark.read.parquet(profiles_path(sf_dir))), "profile_history")
    history = store.read("profile_history")
    sales = _staging(spark, sf_dir).select("source_file", "id", "customer_email", "sale_date", "sale_quantity", "sale_total_price")
    store.replace(profiles.sales_with_profiles(sales, history), "sales_with_profiles")
    return profiles.history_with_sales(history, store.read("sales_with_profiles"))


def customer_matches(spark: SparkSession, sf_dir: str, max_edits: int = 2) -> DataFrame:
    """Web-shop accounts that belong to one person under several spellings."""
    return profiles.customer_matches(spark.read.parquet(profiles_path(sf_dir)), max_edits)


def staging_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows that the second delivery of their files adds, removes or repeats."""
    return deliveries.staging_changes(_staging(spark, sf_dir), read_staging(spark, redeliveries_path(sf_dir)))


def star_redelivery_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each month's figures move when files of a stored star are replaced by their
    corrected second delivery."""
    store = _store(spark, "redelivery")
    star_job.write_reports(star_job.build_and_write_star(_flat(spark, sf_dir), store), store)
    before = store.read(REPORT_TIME_SALES.name)
    replace_deliveries(to_flat(read_staging(spark, redeliveries_path(sf_dir))), store)
    return deliveries.monthly_movement(before, store.read(REPORT_TIME_SALES.name))


def report_sorted_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _store(spark, "layout")
    return table_jobs.sorted_layout(star_job.single_report(_flat(spark, sf_dir), REPORT_TIME_SALES.name, store), store)


def report_append_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _store(spark, "append")
    return table_jobs.append_twice(star_job.single_report(_flat(spark, sf_dir), REPORT_TIME_SALES.name, store), store)


# -- delivered CSV files ------------------------------------------------------

def _csv_load(spark: SparkSession, sf_dir: str):
    return load_csv_records(each_record_once(spark.read.parquet(records_path(sf_dir))))


def csv_rejected_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _csv_load(spark, sf_dir).rejected


def csv_staging_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load delivered CSV records into a replaced staging table; rejected
    files are written to a quarantine table beside it."""
    store = _store(spark, "csv_load")
    star_job.load_staging(_csv_load(spark, sf_dir), store)
    return store.read(star_job.STAGING_TABLE)


def csv_to_reports_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = _store(spark, "csv_refresh")
    staging = star_job.load_staging(_csv_load(spark, sf_dir), store)
    return star_job.run_star_job(staging, store).summary
