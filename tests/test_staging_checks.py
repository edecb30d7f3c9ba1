"""The staging schema check on the real staged table and on damaged copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petstar.operators.checks import staging_schema_check
from petstar.plans.star_job import StagingRejected, check_staging
from petstar.schemas import STAGING_COLUMNS


def _staging(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/staging_sales.parquet")


def test_staged_table_conforms(spark, data_dir):
    staging = _staging(spark, data_dir)
    rows = staging_schema_check(staging).orderBy("position").collect()
    assert [r.column_name for r in rows] == [n for n, _ in STAGING_COLUMNS]
    assert all(r.ok for r in rows)
    counts = staging.agg(*[F.count(F.when(F.col(n).isNull(), 1)).alias(n) for n, _ in STAGING_COLUMNS]).first()
    assert {r.column_name: r.null_count for r in rows} == counts.asDict()


def test_wrong_type_missing_column_and_null_file_are_reported(spark, data_dir):
    staging = _staging(spark, data_dir)
    damaged = (
        staging.withColumn("customer_age", F.col("customer_age").cast("string"))
        .drop("store_phone")
        .withColumn("source_file", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("source_file")))
    )
    bad = {r.column_name: r for r in staging_schema_check(damaged).where(~F.col("ok")).collect()}
    assert set(bad) == {"customer_age", "store_phone", "source_file"}
    assert bad["store_phone"].found_type is None
    assert bad["customer_age"].found_type == "string"
    with pytest.raises(StagingRejected):
        check_staging(damaged)
