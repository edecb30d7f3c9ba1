"""Table-level jobs: idempotent staging reload, append-mode report writes and
the sorted storage layout of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.numbering import dense_number
from petstar.schemas import REPORT_TIME_SALES, ReportSpec
from petstar.sinks.tables import TableStore

STAGING_TABLE = "staging_sales"


def reload_staging(rows: DataFrame, namespace: TableStore, times: int = 2) -> DataFrame:
    """Write ``rows`` to the namespace's staging table ``times`` times in
    replace mode (creating the namespace if missing) and summarise the table
    read back: one row with its row count and distinct files."""
    namespace.ensure()
    for _ in range(times):
        namespace.replace(rows, STAGING_TABLE)
    table = namespace.read(STAGING_TABLE)
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("source_file").alias("distinct_files"),
    )


def append_twice(report: DataFrame, store: TableStore, spec: ReportSpec = REPORT_TIME_SALES) -> DataFrame:
    """Create the typed empty report table, append the report's rows twice
    and count the copies of each month read back."""
    store.create_empty(spec.name, spec.schema)
    typed = report.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])
    store.append(typed, spec.name)
    store.append(typed, spec.name)
    table = store.read(spec.name)
    return table.groupBy("year_number", "month_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("orders_count").alias("orders_count"),
    )


def storage_order(table: DataFrame, position: str = "row_position") -> DataFrame:
    """Number a stored table's rows in storage order: part files in name
    order, rows in file order (Parquet row index)."""
    located = table.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    numbered = dense_number(located, position, [F.col("__file").asc(), F.col("__row").asc()])
    return numbered.drop("__file", "__row")


def sorted_layout(report: DataFrame, store: TableStore, spec: ReportSpec = REPORT_TIME_SALES) -> DataFrame:
    """Write the report in its declared sort order and read it back with each
    row's position in storage order."""
    store.replace(report, spec.name, sort_key=spec.sort_key)
    numbered = storage_order(store.read(spec.name))
    return numbered.select("row_position", *spec.names)
