"""Reading a folder of CSV files record by record.

A quoted field may hold line breaks, so where a record ends depends on all quotes
before it in the file. Files are read in blocks of lines, as Spark deals them out.
Each block tells whether its quotes change if one is inside a quoted field, and how
many records start in it either way. Running totals over a file's blocks, one row
for each, then say where every record starts, and no task holds a whole file. Only the
lines of records with more than one are brought together; all others stay in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.session import new_run_folder

BLOCK = ["file_name", "block"]
#: Stands before the names of copies, so that Spark reads them.
COPY = "copy-of-"


def _file_name() -> Column:
    """The exact name. Spark gives it as in a URL, where a plus stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _hidden_files(spark: SparkSession, folder: str) -> list:
    """Paths of the files that Spark's readers skip because their names start with
    ``_`` or ``.``. Files that Hadoop is still copying there are not meant."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [x.getPath() for at in fs.globStatus(path) or [] for x in fs.listStatus(at.getPath()) if x.isFile()]
    skipped = lambda name: name.startswith(".") or (name.startswith("_") and "=" not in name)
    return [x for x in files if skipped(x.getName()) and not x.getName().endswith("._COPYING_")]


def _copied(spark: SparkSession, files: list) -> str:
    """A new folder with copies of the files under names that Spark reads."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    folder = new_run_folder(spark, "csv-copies")
    for file in files:
        copy = hadoop.Path(folder, COPY + file.getName())
        hadoop.FileUtil.copy(file.getFileSystem(conf), file, copy.getFileSystem(conf), copy, False, conf)
    return folder


def _lines(spark: SparkSession, folder: str, file_name: Column) -> DataFrame:
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("of"),
        "value",
        (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))).cast("long").alias("quotes"),
    )
    return lines.mapInArrow(_in_order, "file_name string, block long, value string, quotes long, line long, turned long, outside long, inside long")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task reads whole blocks, line by line. Each line gets its number in the block,
    whether an odd number of quotes stands before it there, and how many lines up to it
    have an even and an odd one."""
    last, before = None, np.zeros(4, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        block, quotes = (batch.column(name).to_numpy() for name in ("of", "quotes"))
        starts = np.flatnonzero(np.diff(block, prepend=block[0] if block[0] == last else ~block[0]))
        run = np.searchsorted(starts, np.arange(len(block)), side="right")
        # What was counted before each block of this batch is taken off again.

        def counted(values: np.ndarray, carried: int) -> np.ndarray:
            sums = np.cumsum(values)
            off = np.concatenate([[-carried], (sums - values)[starts]])
            return sums - off[run]

        line = counted(np.ones(len(block), np.int64), before[0])
        all_quotes = counted(quotes, before[1])
        turned = (all_quotes - quotes) % 2
        outside, inside = counted(1 - turned, before[2]), counted(turned, before[3])
        last, before = block[-1], np.array([line[-1], all_quotes[-1], outside[-1], inside[-1]])
        columns = [*(batch.column(name) for name in ("file_name", "block", "value", "quotes")), *map(pa.array, (line, turned, outside, inside))]
        yield pa.RecordBatch.from_arrays(columns, ["file_name", "block", "value", "quotes", "line", "turned", "outside", "inside"])


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder's files as (``file_name``, ``record_no``,
    ``record``), record 0 being the header. Records end in LF or CRLF. If a quote is
    never closed, its record ends with its first line, which is no whole record.
    Files whose names start with ``_`` or ``.`` are read from copies, since Spark
    skips such names."""
    lines = _lines(spark, folder, _file_name())
    hidden = _hidden_files(spark, folder)
    if hidden:
        lines = lines.union(_lines(spark, _copied(spark, hidden), F.regexp_replace(_file_name(), f"^{COPY}", "")))
    # As a table its size is known, so that the lines stay where they are.
    starts = new_run_folder(spark, "csv-blocks")
    _block_starts(lines).write.parquet(starts)
    placed = lines.join(spark.read.parquet(starts), BLOCK)
    begins = F.col("turned") == F.col("quoted")
    started = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    numbered = placed.withColumn("record_no", F.col("records_before") + started - 1)
    open_end = F.col("record_no") == F.col("never_closed")
    whole = begins & ((F.col("quotes") % 2 == 0) | F.coalesce(open_end, F.lit(False)))
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    text = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    joined = numbered.where(~whole & ~F.coalesce(open_end, F.lit(False))).groupBy("file_name", "record_no").agg(text.alias("value"))
    records = numbered.where(whole).select("file_name", "record_no", "value").union(joined)
    return records.select("file_name", "record_no", F.regexp_replace("value", r"\r\z", "").alias("record"))


def _block_starts(lines: DataFrame) -> DataFrame:
    """For each block, whether it starts inside a quoted field (1 or 0), how many
    records start before it, and the number of the file's record that is never
    closed, if there is one: the last."""
    blocks = lines.groupBy(*BLOCK).agg(
        (F.sum("quotes") % 2).alias("turns"),
        F.max("outside").alias("outside"),
        F.max("inside").alias("inside"),
    )
    of_file = Window.partitionBy("file_name")
    before = of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("quoted", F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2)
    records = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    blocks = blocks.withColumn("records", records)
    never_closed = F.when(F.sum("turns").over(of_file) % 2 == 1, F.sum("records").over(of_file) - 1)
    return blocks.select(*BLOCK, "quoted", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("records_before"), never_closed.alias("never_closed"))


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The names of the folder's files, empty ones included, from the lists that
    Spark and Hadoop make of them; no file is opened."""
    names = {unquote(path.rsplit("/", 1)[-1]) for path in spark.read.text(folder).inputFiles()}
    names |= {file.getName() for file in _hidden_files(spark, folder)}
    return spark.createDataFrame([(name,) for name in sorted(names)], "file_name string")
