"""Reading the staging table from a relational database over JDBC.

The read is split into ``partitions`` ranges of a numeric column, so every
executor reads its own slice in parallel instead of one task pulling the whole
table. The range bounds come from the database itself (one pushed-down
``min``/``max`` query, a single row), so they follow the data as it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.schemas import STAGING_NAMES


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    if bounds is None or bounds.lo is None:
        return 0, 0
    return int(bounds.lo), int(bounds.hi)


def read_staging_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "id",
    partitions: int = 200,
    fetch_size: int = 10000,
) -> DataFrame:
    """The staging table in ``partitions`` parallel range reads, staging
    columns in staging order. Rows with a null ``partition_column`` are read
    by the first range, as Spark's JDBC source does."""
    lo, hi = column_bounds(spark, url, table, partition_column, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    return df.select(*STAGING_NAMES)
