"""Continuous ingest of delivered CSV files into the staging table.

Delivered files land in a folder as Parquet files of their CSV records
(``file_name``, ``record_no``, ``record``), each delivered file whole in one
landing file. A Structured Streaming file source picks up new landing files;
each micro-batch goes through the same parsing and whole-file rejection as the
batch load and is appended to the staging table, rejected files to the
quarantine table.

Exactly once: the stream's checkpoint assigns every landing file to one batch,
replayed unchanged after a restart, and the table store keeps only the first
committed output of each batch of each stream. The names of loaded files are kept
in a small table of their own; a file named there is not loaded again, even if it
lands a second time or comes by another stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petstar.sinks.tables import TableNotFound, TableStore
from petstar.sources.csv_records import LOADED_TABLE, accepted_rows, file_names, parse_records, record_parser, rejected_files

RECORDS_SCHEMA = "file_name string, record_no bigint, record string"
STAGING_TABLE = "staging_sales"
QUARANTINE_TABLE = "quarantine_files"


def _loaded_files(store: TableStore) -> DataFrame | None:
    try:
        return store.read(LOADED_TABLE)
    except TableNotFound:
        return None


def stream_id(spark: SparkSession, checkpoint_location: str) -> str:
    """The id that a started stream keeps in its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint_location}/metadata").first()[0])["id"].replace("-", "")


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    store: TableStore,
    stream: str,
    parse: Callable[[DataFrame], DataFrame] = parse_records,
) -> None:
    """Load one micro-batch of records; files loaded before are skipped. Of a file
    that landed twice in this batch (``landed`` names the landing file) one copy
    counts."""
    copies = batch.groupBy("file_name").agg(F.min("landed").alias("landed"), F.max("landed").alias("last")).where("landed != last")
    if not copies.isEmpty():
        others = batch.select("file_name", "landed").distinct().join(copies.select("file_name", F.col("landed").alias("first")), "file_name")
        batch = batch.join(others.where("landed != first"), ["file_name", "landed"], "left_anti")
    loaded = _loaded_files(store)
    if loaded is not None:
        batch = batch.join(loaded, "file_name", "left_anti")
    parsed = parse(batch).persist()
    try:
        # Not persisted: found from the parsed records at hand they take few tasks, while
        # Spark keeps a persisted result in as many parts as there are shuffle partitions.
        rejected = rejected_files(parsed)
        store.append_batch(rejected, QUARANTINE_TABLE, stream, batch_id)
        accepted = accepted_rows(parsed, rejected)
        store.append_batch(accepted, STAGING_TABLE, stream, batch_id)
        # Last, so that a batch stopped before is not taken for loaded.
        store.append_batch(file_names(accepted), LOADED_TABLE, stream, batch_id)
    finally:
        parsed.unpersist()


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream. With ``available_now`` it processes what has
    landed and stops (a scheduled run); otherwise it keeps running."""
    reader = spark.readStream.schema(RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("landed"))

    parse = record_parser()
    # Known once the stream has started, and the same for all of its batches.
    started_id = cache(lambda: stream_id(spark, checkpoint_location))

    def load(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, batch_id, store, started_id(), parse)

    writer = stream.writeStream.foreachBatch(load).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
