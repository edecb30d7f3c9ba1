from __future__ import annotations

import math
from collections import Counter

import pytest

from petstar.llm.source_mixing import mix_sources, source_weights, word_count


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i, s, "one two three", i) for i, s in enumerate(x for s, n in sizes.items() for x in [s] * n)]


SCHEMA = "doc_id long, source string, text string, block int"


def test_weights_meet_the_repetition_limit(spark):
    tokens = spark.createDataFrame([("a", 8000), ("b", 1000), (None, 500), ("none", 0)], "source string, tokens long")
    got = {r.source: r for r in source_weights(tokens, max_repeats=3).collect()}
    assert got["a"].repeats == pytest.approx(1) and got[None].repeats == pytest.approx(3, abs=1e-4)
    exponent = 1 - math.log(3) / math.log(16)
    powers = {"a": 8000**exponent, "b": 1000**exponent, None: 500**exponent}
    for source, power in powers.items():
        assert got[source].weight == pytest.approx(power / sum(powers.values()), abs=1e-4)
    assert got["none"].weight == 0 and got["none"].repeats == 1


def test_weights_meet_the_entropy_and_budget(spark):
    tokens = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100)], "source string, tokens long")
    got = {r.source: r for r in source_weights(tokens, min_entropy=0.9, budget=5000).collect()}
    assert -sum(r.weight * math.log(r.weight) for r in got.values()) == pytest.approx(0.9, abs=1e-4)
    assert sum(r.repeats * r.tokens for r in got.values()) == pytest.approx(5000)
    natural = source_weights(tokens, max_repeats=1).collect()
    assert all(r.weight == pytest.approx(r.tokens / 10000) for r in natural)


def test_mix_repeats_small_sources_and_keeps_every_row(spark):
    docs = spark.createDataFrame(rows_of({"big": 3000, "small": 600, None: 1200}), SCHEMA)
    got = mix_sources(docs, max_repeats=2.5).collect()
    copies = Counter((r.source, r.doc_id) for r in got)
    assert len(copies) == 4800
    assert {copies[k] for k in copies if k[0] == "big"} == {1}
    assert {copies[k] for k in copies if k[0] == "small"} == {2, 3}
    share = Counter(r.source for r in got)
    assert share["small"] == pytest.approx(1500, rel=0.02)
    assert all(r.block == r.doc_id for r in got)
    turns = {p: [r.doc_id for r in sorted(got, key=lambda r: r.mix_turn) if r.source == "small" and r.mix_pass == p] for p in (0, 1)}
    assert turns[0] != turns[1] and sorted(turns[0]) == sorted(turns[1])


def test_mix_leaves_rows_out_for_a_small_budget(spark):
    docs = spark.createDataFrame(rows_of({"big": 3000, "small": 600}), SCHEMA)
    got = mix_sources(docs, max_repeats=1, budget=5400).collect()
    share = Counter(r.source for r in got)
    assert share["small"] == pytest.approx(600, rel=0.02)
    assert share["big"] == pytest.approx(1200, rel=0.02)
    assert len({r.doc_id for r in got}) == len(got)


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), max_repeats=2).count() == 0
    rows = [(1, None, None, 1), (1, None, None, 1), (2, "a", "", 1), (3, "b", "x y", 1), (None, "b", "z", 1)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=2).select("doc_id", "source", "text", "block").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
    words = spark.createDataFrame([(None,), ("",), (" a\tb\n c ",)], "t string").select(word_count("t")).collect()
    assert [r[0] for r in words] == [0, 0, 3]
