"""Distributed numbering against brute force on small built rows, including
nulls, repeated rows and one value holding a third of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from petstar.operators.numbering import dense_number, dense_rank_desc


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            value = "hot"  # a third of the rows share one value
        elif rnd.random() < 0.1:
            value = None
        else:
            value = f"v{rnd.randint(0, 40):02d}"
        rows.append((value, rnd.randint(0, 5), i))
    return rows


def test_dense_number_is_one_to_n_in_order(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "name string, grp int, payload int").repartition(7)
    numbered = dense_number(df, "row_id", ["name", "grp"]).collect()
    ids = sorted(r.row_id for r in numbered)
    assert ids == list(range(1, len(rows) + 1))
    # names ascending with nulls last, then grp ascending
    ordered = sorted(numbered, key=lambda r: r.row_id)
    keys = [((r.name is None), r.name or "", r.grp) for r in ordered]
    assert keys == sorted(keys)
    assert sorted(r.payload for r in numbered) == list(range(len(rows)))


def test_dense_number_of_identical_rows(spark):
    df = spark.createDataFrame([("same", 1)] * 250 + [(None, 1)] * 50, "name string, grp int")
    numbered = dense_number(df, "row_id", ["name"]).collect()
    assert sorted(r.row_id for r in numbered) == list(range(1, 301))
    assert all(r.name is None for r in numbered if r.row_id > 250)


def test_dense_number_of_empty_frame(spark):
    df = spark.createDataFrame([], "name string")
    assert dense_number(df, "row_id", ["name"]).count() == 0


def test_numbered_rows_are_stored_as_a_table(spark):
    numbered = dense_number(spark.createDataFrame(_rows(50), "name string, grp int, payload int"), "row_id", ["name"])
    assert all(path.endswith(".parquet") for path in numbered.inputFiles()) and numbered.inputFiles()


def test_dense_rank_desc_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, 1, 2, 2, 5, 9, 9, 9, 40]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, qty int")
    got = {r.k: r.rnk for r in dense_rank_desc(df, "qty", "rnk").collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    expected_rank = {v: i + 1 for i, v in enumerate(distinct)}
    null_rank = len(distinct) + 1
    for i, v in enumerate(values):
        assert got[i] == (null_rank if v is None else expected_rank[v])


def test_dense_rank_column_type(spark):
    df = spark.createDataFrame([(1,), (2,)], "qty int")
    ranked = dense_rank_desc(df, "qty", "rnk")
    assert dict(ranked.dtypes)["rnk"] == "int"
    assert ranked.where(F.col("qty") == 2).first().rnk == 1
