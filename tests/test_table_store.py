"""Atomic replace, append and exactly-once batch writes of the table store."""

from __future__ import annotations

import uuid

from petstar.session import new_run_folder
from petstar.sinks.tables import TableNotFound, TableStore


def _store(spark):
    return TableStore(spark, new_run_folder(spark, f"store-test-{uuid.uuid4().hex[:6]}"))


def test_replace_then_append(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1,), (2,)], "v int")
    store.replace(df, "t")
    store.replace(df, "t")
    assert store.read("t").count() == 2
    store.append(df, "t")
    assert sorted(r.v for r in store.read("t").collect()) == [1, 1, 2, 2]
    store.replace(df, "t")
    assert store.read("t").count() == 2
    assert store.tables() == ["t"]


def test_uncommitted_version_is_never_read(spark):
    store = _store(spark)
    store.replace(spark.createDataFrame([(1,)], "v int"), "t")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(9,)], "v int").write.parquet(store.table_path("t") + "/000000000099-r-halfdone")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert [r.v for r in store.read("t").collect()] == [1]


def test_batches_written_once_for_each_stream(spark):
    store = _store(spark)
    row = lambda v: spark.createDataFrame([(v,)], "v int")
    assert store.append_batch(row(1), "s", "one", 0)
    assert not store.append_batch(row(1), "s", "one", 0)
    assert store.append_batch(row(2), "s", "one", 1)
    assert store.append_batch(row(3), "s", "two", 0)
    assert sorted(r.v for r in store.read("s").collect()) == [1, 2, 3]


def test_replace_supersedes_stream_batches(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1,)], "v int")
    store.append_batch(df, "s", "one", 0)
    store.replace(df, "s")
    assert store.read("s").count() == 1
    assert not store.append_batch(df, "s", "one", 0)
    store.append_batch(df, "s", "one", 1)
    assert store.read("s").count() == 2


def test_missing_table(spark):
    store = _store(spark)
    try:
        store.read("nothing")
    except TableNotFound:
        return
    raise AssertionError("expected TableNotFound")


def test_sorted_replace_keeps_order_in_files(spark):
    store = _store(spark)
    df = spark.range(0, 500).selectExpr("cast((id * 7919) % 500 as int) as k").repartition(5)
    store.replace(df, "sorted", sort_key=["k"])
    got = [r.k for r in spark.read.parquet(*store.current_paths("sorted")).selectExpr("k", "_metadata.file_name as f", "_metadata.row_index as i").orderBy("f", "i").collect()]
    assert got == sorted(got)
