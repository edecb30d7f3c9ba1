"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from petstar.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read
    again: later steps start from the files, also after an executor is lost."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
