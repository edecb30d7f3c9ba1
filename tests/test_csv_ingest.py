"""The stream that loads landed files."""

from __future__ import annotations

from petstar.schemas import CSV_COLUMNS
from petstar.sinks.tables import TableStore
from petstar.streaming.csv_ingest import RECORDS_SCHEMA, start_ingest


def test_small_batches_take_few_tasks(spark, tmp_path):
    # Records made up for the test: files of a header and one sale, every third with a bad id.
    rows = [(f"{i}.csv", n, ("abc" if i % 3 == 0 else "") + "," * (len(CSV_COLUMNS) - 1)) for i in range(6) for n in (0, 1)]
    spark.createDataFrame(rows, RECORDS_SCHEMA).repartition(2, "file_name").write.parquet(f"{tmp_path}/landing")
    store = TableStore(spark, f"{tmp_path}/tables")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = start_ingest(spark, f"{tmp_path}/landing", store, f"{tmp_path}/checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(r.source_file for r in store.read("staging_sales").collect()) == ["1.csv", "2.csv", "4.csv", "5.csv"]
    assert sorted(r.file_name for r in store.read("quarantine_files").collect()) == ["0.csv", "3.csv"]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) < 50
