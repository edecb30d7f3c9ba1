"""Loading delivered CSV files into typed staging rows.

Input is the raw text of delivered files as one row per CSV record
(``file_name``, ``record_no``, ``record``; record 0 is the header). The load
is all-or-nothing per file: a file with any field that does not parse for its
column contributes no rows, other files are unaffected, and the rejected files
are listed with their first bad record.

Records are parsed where they lie (no per-file grouping), failures are reduced
to one row per file with a partial aggregate, and the accepted rows are the
parsed records minus the rejected files (an anti join the planner broadcasts
while the rejected list is small).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.csv_fields import field_count, first_failure, split_record, typed_fields
from petstar.schemas import STAGING_NAMES

_RAW, _FIELDS = "__raw", "__fields"
#: Names of the files that the staging table holds.
LOADED_TABLE = "loaded_files"


@dataclass
class CsvLoad:
    """Parsed records, accepted typed staging rows and the rejected files."""

    parsed: DataFrame
    rows: DataFrame
    rejected: DataFrame


def record_parser() -> Callable[[DataFrame], DataFrame]:
    """``parse_records`` for many tables, whose hundreds of column expressions are
    built only once."""
    raw, fields = split_record(F.col("record")).alias(_RAW), field_count(F.col("record")).alias(_FIELDS)
    bad_column, bad_value = first_failure(_RAW, _FIELDS)
    typed = [*typed_fields(_RAW), bad_column.alias("bad_column"), bad_value.alias("bad_value")]

    def parse(records: DataFrame) -> DataFrame:
        split = records.where(F.col("record_no") > 0).select(F.col("file_name").alias("source_file"), "record_no", raw, fields)
        return split.select("source_file", "record_no", *typed)

    return parse


def parse_records(records: DataFrame) -> DataFrame:
    """Data records (header skipped) with their raw fields split, the typed
    staging columns and the first failing field (null when clean)."""
    return record_parser()(records)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per file with a failing record: the smallest failing record
    number, and that record's first failing column and its text."""
    first = F.min(F.struct("record_no", "bad_column", "bad_value")).alias("first_bad")
    return (
        parsed.where(F.col("bad_column").isNotNull())
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(first)
        .select(
            "file_name",
            F.col("first_bad.record_no").cast("long").alias("bad_record_no"),
            F.col("first_bad.bad_column").alias("bad_column"),
            F.col("first_bad.bad_value").alias("bad_value"),
        )
    )


def accepted_rows(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Typed staging rows (51 columns, staging order) of accepted files."""
    kept = parsed.join(rejected.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
    return kept.select(*STAGING_NAMES)


def file_names(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("source_file").alias("file_name")).distinct()


def each_record_once(records: DataFrame) -> DataFrame:
    """Rows equal in (file_name, record_no) are copies of one record. Their numbers
    tell whether there are any; only then is the text itself shuffled."""
    key = ["file_name", "record_no"]
    repeated = records.groupBy(*key).count().where("count > 1")
    return records if repeated.isEmpty() else records.dropDuplicates(key)


def load_csv_records(records: DataFrame) -> CsvLoad:
    """``records``: each once, see ``each_record_once``."""
    parsed = parse_records(records)
    rejected = rejected_files(parsed)
    return CsvLoad(parsed=parsed, rows=accepted_rows(parsed, rejected), rejected=rejected)
