"""The batch job: typed staging rows -> star tables -> six reports.

Order of work, each step reading what the previous one wrote (a written table
cuts lineage, so a lost executor never recomputes the star from staging):

1. validate the staging schema (stop on any mismatch);
2. seven dimensions from distinct member tuples, each numbered 1..N in a
   distributed way and written;
3. the fact: staged rows joined to the written dimensions on 128-bit member
   hashes, numbered by file and row, written;
4. per-product totals of the written fact (persisted, shared by the product and
   supplier reports and the correlation), the six reports, each checked against its
   nullability contract before it is written in its sort order;
5. a run summary of row counts of everything the run holds.

Every table is replaced atomically (see ``TableStore``), so a rerun after a
stop leaves exactly the tables of one uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.operators.checks import contract_violations
from petstar.operators.dimensions import CUSTOMER, DIMENSIONS, PRODUCT, PRODUCT_CATEGORY, STORE, SUPPLIER, DimensionSpec, build_dimension, date_dimension, shared_member_hashes
from petstar.operators.fact import build_fact, fact_rows
from petstar.operators.mart import Star
from petstar.operators.reports import REPORT_OF, all_reports, supplied_product_totals
from petstar.schemas import REPORT_BY_NAME, REPORTS, STAGING_COLUMNS, STAGING_NAMES
from petstar.sinks.tables import TableStore
from petstar.sources.csv_records import LOADED_TABLE, CsvLoad, accepted_rows, file_names
from petstar.sources.staging import to_flat

DIMENSION_TABLES = [d.table for d in DIMENSIONS] + ["dim_date"]
STAR_TABLES = DIMENSION_TABLES + ["fact_sales"]
REPORT_TABLES = [r.name for r in REPORTS]
RUN_TABLES = STAR_TABLES + REPORT_TABLES
SUMMARY_TABLE = "run_summary"
STAGING_TABLE = "staging_sales"
QUARANTINE_TABLE = "quarantine_files"
VIOLATIONS_TABLE = "run_contract_violations"


class StagingRejected(ValueError):
    """The staged table does not match its declared schema."""


@dataclass
class StarRun:
    store: TableStore
    summary: DataFrame
    violations: DataFrame


def check_staging(staging: DataFrame) -> None:
    """Types are compared by the schema; only ``source_file`` is read, which must
    have no nulls."""
    found = {f.name: f.dataType for f in staging.schema.fields}
    bad = [name for name, declared in STAGING_COLUMNS if found.get(name) != declared]
    if "source_file" not in bad and not staging.where(F.col("source_file").isNull()).select("source_file").isEmpty():
        bad.append("source_file")
    if bad:
        raise StagingRejected("staging schema check failed for: " + ", ".join(bad))


def checked_staging(raw: DataFrame) -> DataFrame:
    """The staged table after its schema check, columns in staging order."""
    check_staging(raw)
    return raw.select(*STAGING_NAMES)


def load_staging(load: CsvLoad, store: TableStore) -> DataFrame:
    """Write a CSV load: rejected files to the quarantine table, accepted rows
    to the staging table (replacing both); returns the staging table. Records are
    parsed twice, which is cheaper than keeping all of them on the executors."""
    store.replace(load.rejected, QUARANTINE_TABLE)
    store.replace(accepted_rows(load.parsed, store.read(QUARANTINE_TABLE)), STAGING_TABLE)
    # A stream that goes on with this table must know what it holds now.
    store.replace(file_names(store.read(STAGING_TABLE)), LOADED_TABLE)
    return store.read(STAGING_TABLE)


# Independent tables are built by concurrent Spark jobs submitted from driver
# threads, so their many short stages overlap instead of queueing.
PARALLEL_TABLES = 8


def _in_parallel(tasks: dict[str, object]) -> dict[str, object]:
    """Run the zero-argument callables concurrently; results by name. The
    first failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=min(PARALLEL_TABLES, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _write_dimension(flat: DataFrame, spec, store: TableStore) -> tuple[DataFrame, bool]:
    """Write one dimension; also tells whether its member hashes collide (the
    fact then joins it on its columns)."""
    store.replace(build_dimension(flat, spec), spec.table)
    dim = store.read(spec.table)
    return dim, spec.hashed and not shared_member_hashes(dim, spec).isEmpty()


def _write_date_dimension(flat: DataFrame, store: TableStore) -> tuple[DataFrame, bool]:
    store.replace(date_dimension(flat), "dim_date")
    return store.read("dim_date"), False


#: The hashed dimensions that each report shows.
SHOWN = {
    "report_product_sales": [PRODUCT],
    "report_customer_sales": [CUSTOMER],
    "report_time_sales": [],
    "report_store_sales": [STORE],
    "report_supplier_sales": [SUPPLIER, PRODUCT],
    "report_product_quality": [PRODUCT],
}


def sales_with_members(flat: DataFrame, specs: list[DimensionSpec], store: TableStore) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Dated sales with the ids of the given dimensions only, not numbered, and
    these dimensions as written."""
    built = _in_parallel({spec.name: (lambda spec=spec: _write_dimension(flat, spec, store)) for spec in specs})
    dims = {member: dim for member, (dim, _) in built.items()}
    return fact_rows(flat, dims, [member for member, (_, collides) in built.items() if collides]), dims


def single_report(flat: DataFrame, name: str, store: TableStore) -> DataFrame:
    """One report as the whole job gives it, building only the dimensions that it
    shows and no numbered fact."""
    rows, dims = sales_with_members(flat, SHOWN[name], store)
    return REPORT_OF[name](Star(fact=rows, date=date_dimension(flat), **dims))


#: Dimensions whose columns all are columns of a product.
NAMED_BY_PRODUCTS = [SUPPLIER, PRODUCT_CATEGORY]


def build_and_write_star(flat: DataFrame, store: TableStore) -> Star:
    """Build the seven dimensions (concurrently) and then the fact, writing
    each; returns the star as stored. Suppliers and categories are found among
    the written products, which are far fewer than the sales."""
    tasks = {spec.name: (lambda spec=spec: _write_dimension(flat, spec, store)) for spec in DIMENSIONS if spec not in NAMED_BY_PRODUCTS}
    tasks["date"] = lambda: _write_date_dimension(flat, store)
    built = _in_parallel(tasks)
    products, _ = built["product"]
    built |= _in_parallel({spec.name: (lambda spec=spec: _write_dimension(products, spec, store)) for spec in NAMED_BY_PRODUCTS})
    dims: dict[str, DataFrame] = {name: dim for name, (dim, _) in built.items()}
    exact = sorted(name for name, (_, collides) in built.items() if collides)
    store.replace(build_fact(flat, dims, exact), "fact_sales")
    return read_star(store)


def read_star(store: TableStore) -> Star:
    return Star(
        fact=store.read("fact_sales"),
        customer=store.read("dim_customer"),
        seller=store.read("dim_seller"),
        supplier=store.read("dim_supplier"),
        store=store.read("dim_store"),
        product_category=store.read("dim_product_category"),
        product=store.read("dim_product"),
        date=store.read("dim_date"),
    )


def write_reports(star: Star, store: TableStore) -> DataFrame:
    """Compute, contract-check and write the six reports; returns the
    recorded violation counts as stored."""
    totals = supplied_product_totals(star.fact).persist(StorageLevel.MEMORY_AND_DISK)

    def checked_write(name: str, report: DataFrame):
        spec = REPORT_BY_NAME[name]
        report = report.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            violations = contract_violations(report, spec).first()
            store.replace(report, name, sort_key=spec.sort_key)
            return violations
        finally:
            report.unpersist()

    try:
        reports = all_reports(star, totals)
        done = _in_parallel({name: (lambda n=name, r=report: checked_write(n, r)) for name, report in reports.items()})
        counts = [done[name] for name in reports]
    finally:
        totals.unpersist()
    spark = star.fact.sparkSession
    store.replace(spark.createDataFrame(counts, "report_name string, null_cells bigint, bad_rows bigint").coalesce(1), VIOLATIONS_TABLE)
    return store.read(VIOLATIONS_TABLE)


def row_counts(store: TableStore, tables: list[str], extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, row_count) of stored tables, as one lazy union of counts."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in (extra or {}).items()]
    parts += [store.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def run_star_job(raw_staging: DataFrame, store: TableStore) -> StarRun:
    """Run the whole job over the staged table (checked against the declared
    51-column schema first)."""
    staging = checked_staging(raw_staging)
    flat = to_flat(staging)
    star = build_and_write_star(flat, store)
    violations = write_reports(star, store)
    summary = row_counts(store, RUN_TABLES, {"staging_sales": staging})
    store.replace(summary.coalesce(1), SUMMARY_TABLE)
    return StarRun(store=store, summary=store.read(SUMMARY_TABLE), violations=violations)


def rebuild_reports(store: TableStore) -> DataFrame:
    """Replace the six reports from the star tables as stored; returns their
    row counts."""
    write_reports(read_star(store), store)
    return row_counts(store, REPORT_TABLES)


def new_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root)
