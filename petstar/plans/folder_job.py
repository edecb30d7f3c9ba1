"""A program that turns a folder of CSV files into the star and its reports.

    spark-submit petstar/plans/folder_job.py INPUT_FOLDER OUTPUT_FOLDER

The output folder then holds the staging table, the refused files with their first
bad record, the star, the six reports, the run's row counts and a line for each
file. A second run replaces the tables. A failure ends the program with an error
status.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.functions.money import exact_sum
from petstar.plans.star_job import QUARANTINE_TABLE, STAGING_TABLE, load_staging, run_star_job
from petstar.session import build_session
from petstar.sinks.tables import TableStore
from petstar.sources.csv_folder import folder_files, read_csv_folder
from petstar.sources.csv_records import load_csv_records

FILES_TABLE = "delivered_files"


def delivered_files(files: DataFrame, store: TableStore) -> DataFrame:
    """What became of each file: whether it was accepted, its rows in staging and
    in the fact, and their revenue."""
    refused = store.read(QUARANTINE_TABLE).select("file_name", F.lit(False).alias("fine"))
    staged = store.read(STAGING_TABLE).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("staged"))
    sales = store.read("fact_sales").groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("sales"), exact_sum(F.col("sale_total_price")).cast("double").alias("revenue")
    )
    joined = files.join(refused, "file_name", "left").join(staged, "file_name", "left").join(sales, "file_name", "left")
    return joined.select(
        "file_name",
        F.coalesce("fine", F.lit(True)).alias("accepted"),
        F.coalesce("staged", F.lit(0)).alias("staged_rows"),
        F.coalesce("sales", F.lit(0)).alias("sales_rows"),
        "revenue",
    )


def run_folder_job(spark: SparkSession, folder: str, output: str) -> TableStore:
    store = TableStore(spark, output)
    staging = load_staging(load_csv_records(read_csv_folder(spark, folder)), store)
    run_star_job(staging, store)
    store.replace(delivered_files(folder_files(spark, folder), store), FILES_TABLE)
    return store


def main(arguments: list[str]) -> None:
    if len(arguments) != 2:
        sys.exit("usage: folder_job.py INPUT_FOLDER OUTPUT_FOLDER")
    store = run_folder_job(build_session("petstar-folder-job"), *arguments)
    for row in store.read("run_summary").where(F.col("table_name").isin(STAGING_TABLE, "fact_sales")).collect():
        print(f"{row.table_name}: {row.row_count} rows")


if __name__ == "__main__":
    main(sys.argv[1:])
