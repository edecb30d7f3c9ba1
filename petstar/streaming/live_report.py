"""The monthly sales report, kept up to date by a stream of sales.

The stream keeps each month's exact totals as its state: a few numbers a month, however
many sales have come. A late sale changes the totals of its own month, even years later,
so nothing is ever too late and there is no watermark. After each batch the stored report
is replaced by one made from the totals of all months.

Totals and read files are both kept in the stream's checkpoint. A batch that is repeated
after a stop starts from the totals before it, and replaces the report by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from petstar.operators.reports import finished_months, month_totals
from petstar.schemas import REPORT_TIME_SALES, STAGING_SCHEMA
from petstar.sinks.tables import TableStore
from petstar.sources.staging import to_flat


def start_live_report(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over staged rows that land as Parquet files in any order. With
    ``available_now`` it processes what has landed and stops; otherwise it keeps running."""
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def replace(totals: DataFrame, batch_id: int) -> None:
        store.replace(finished_months(totals), REPORT_TIME_SALES.name, sort_key=REPORT_TIME_SALES.sort_key)

    totals = month_totals(to_flat(reader.parquet(landing)))
    writer = totals.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
