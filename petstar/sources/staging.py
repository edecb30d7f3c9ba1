"""Reading the staged sale rows.

The staging table is read with its declared schema (Parquet, columns by name),
so a projection only scans the columns it uses. ``flat_sales`` applies the
job's casts: money, weight and rating as double, dates as date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.schemas import DATE_COLUMNS, DOUBLE_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA


class StagingSchemaError(ValueError):
    """The staged table does not match the declared staging schema."""


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table at ``path`` (Parquet) with its 51 declared columns in
    staging order, each cast to its declared type."""
    raw = spark.read.parquet(path)
    missing = [n for n, _ in STAGING_COLUMNS if n not in raw.columns]
    if missing:
        raise StagingSchemaError(f"staging table lacks columns: {missing}")
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in STAGING_COLUMNS])


def to_flat(staging: DataFrame) -> DataFrame:
    """Typed staging rows -> the job's flat rows. ``source_file`` must never
    be null: a null makes the row fail at execution with an error naming the
    column (``assert_true``), so no partial result is ever produced."""
    out = []
    for field in STAGING_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in DOUBLE_COLUMNS:
            out.append(c.cast("double").alias(field.name))
        elif field.name in DATE_COLUMNS:
            out.append(F.to_date(c).alias(field.name))
        elif field.name == "sale_quantity":
            out.append(c.cast("int").alias(field.name))
        else:
            out.append(c)
    # As a filter, the check holds whichever columns are read.
    named = F.assert_true(F.col("source_file").isNotNull(), F.lit("staging row with null source_file")).isNull()
    return staging.where(named).select(*out)


def flat_sales(spark: SparkSession, staging_path: str) -> DataFrame:
    return to_flat(read_staging(spark, staging_path))
