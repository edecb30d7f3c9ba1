"""Whole-file acceptance of delivered CSV records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petstar.schemas import CSV_COLUMNS, STAGING_NAMES
from petstar.sources.csv_records import each_record_once, load_csv_records


def _one_file(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/sales_csv_records.parquet")
    first = records.agg(F.min("file_name")).first()[0]
    return records.where(F.col("file_name") == first), first


def test_a_file_with_one_bad_record_is_rejected_whole(spark, data_dir):
    good, name = _one_file(spark, data_dir)
    # Made-up damaged delivery for the test: a copy of a real file whose third
    # data record carries one field too many.
    damaged = good.select(
        F.lit("damaged_copy.csv").alias("file_name"),
        "record_no",
        F.when(F.col("record_no") == 3, F.concat("record", F.lit(",surplus"))).otherwise(F.col("record")).alias("record"),
    )
    load = load_csv_records(good.unionByName(damaged))
    rejected = load.rejected.collect()
    assert [(r.file_name, r.bad_record_no, r.bad_column) for r in rejected] == [("damaged_copy.csv", 3, "supplier_country")]
    assert rejected[0].bad_value == "surplus"
    files = {r.source_file for r in load.rows.select("source_file").distinct().collect()}
    assert files == {name}
    data_records = good.where("record_no > 0").select("record_no").distinct().count()
    assert load.rows.count() == data_records
    assert load.rows.columns == STAGING_NAMES


def test_unparseable_number_names_its_column(spark, data_dir):
    good, _ = _one_file(spark, data_dir)
    header = good.where("record_no = 0").first().record.split(",")
    row = good.where("record_no = 1").first().record
    # Made-up damaged record: a letter in place of the first integer field.
    loaded = load_csv_records(good.where("record_no <= 1")).rows.first()
    position = next(i for i, c in enumerate(header) if isinstance(loaded[c], int) and loaded[c] is not None)
    fields = row.split(",")
    if len(fields) != len(header):
        pytest.skip("first record has quoted commas")
    fields[position] = "x1"
    bad = spark.createDataFrame([("bad.csv", 0, ",".join(header)), ("bad.csv", 1, ",".join(fields))], "file_name string, record_no long, record string")
    rejected = load_csv_records(bad).rejected.first()
    assert rejected.bad_column == header[position]
    assert rejected.bad_value == "x1"


def test_repeated_records_load_once(spark, data_dir):
    good, _ = _one_file(spark, data_dir)
    once = load_csv_records(good).rows.count()
    twice = load_csv_records(each_record_once(good.unionByName(good))).rows.count()
    assert once == twice


def test_whole_load_keeps_every_record_of_accepted_files(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/sales_csv_records.parquet")
    load = load_csv_records(records)
    bad = {r.file_name for r in load.rejected.collect()}
    per_file = {
        r.file_name: r.n
        for r in records.where("record_no > 0").dropDuplicates(["file_name", "record_no"]).groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    loaded = {r.source_file: r.n for r in load.rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert loaded == {f: n for f, n in per_file.items() if f not in bad}


def test_records_with_too_few_or_too_many_fields(spark, data_dir):
    good, _ = _one_file(spark, data_dir)
    header = good.where("record_no = 0").first().record
    # Made-up damaged records: cut short, empty, and with a surplus empty field.
    full = ",".join([""] * 50)
    records = {"short.csv": "1,Ann", "empty.csv": "", "surplus.csv": full + ",", "fine.csv": full, "quoted.csv": '1,"a, ""b""\nc"' + "," * 48}
    rows = [row for name, record in records.items() for row in ((name, 0, header), (name, 1, record))]
    load = load_csv_records(spark.createDataFrame(rows, "file_name string, record_no long, record string"))
    columns = header.split(",")
    found = {r.file_name: (r.bad_column, r.bad_value) for r in load.rejected.collect()}
    assert found == {"short.csv": (columns[2], None), "empty.csv": (columns[1], None), "surplus.csv": (columns[-1], "")}
    assert {r.source_file: r.customer_first_name for r in load.rows.collect()} == {"fine.csv": None, "quoted.csv": 'a, "b"\nc'}


def test_text_is_not_shuffled(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/sales_csv_records.parquet")
    plan = load_csv_records(each_record_once(records)).parsed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "column, value, loaded",
    [
        ("sale_date", "1/5/2022", "2022-01-05"),
        ("sale_date", "2022-01-05", "2022-01-05"),
        ("sale_date", "2022-1-5", None),
        ("sale_date", "2022-02-30", None),
        ("sale_date", " 2022-01-05", None),
        ("sale_quantity", "-7", "-7"),
        ("sale_quantity", "+7", None),
        ("sale_quantity", " 7", None),
        ("sale_quantity", "7.0", None),
        ("sale_total_price", "1.230", "1.23"),
        ("sale_total_price", "1.239", None),
        ("sale_total_price", "99999999999", None),
        ("product_rating", "4.55", None),
        ("customer_first_name", "\u0001", "\u0001"),
    ],
)
def test_rules_for_values(spark, column, value, loaded):
    record = ",".join(value if c == column else "" for c in CSV_COLUMNS)
    load = load_csv_records(spark.createDataFrame([("a.csv", 1, record)], "file_name string, record_no long, record string"))
    assert [str(r[column]) for r in load.rows.collect()] == ([] if loaded is None else [loaded])
    assert [(r.bad_column, r.bad_value) for r in load.rejected.collect()] == ([(column, value)] if loaded is None else [])
