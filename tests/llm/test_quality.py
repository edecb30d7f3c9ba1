from __future__ import annotations

import random

import numpy as np

from petstar.llm import quality
from petstar.llm.quality import QualityModel, add_quality, labelled_sample, learn_quality


def rows(seed: int, n: int) -> list[tuple]:
    """Made-up texts, every third of them shouted or full of signs."""
    draw = random.Random(seed)
    found = []
    for i in range(n):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(40)]
        bad = i % 3 == 0
        text = " ".join(w.upper() if i % 2 else w + "&&&" for w in words) if bad else " ".join(words)
        found.append((i, text, int(not bad)))
    return found


def test_new_texts_are_told_apart(spark):
    model = learn_quality(spark.createDataFrame(rows(1, 600), "doc_id long, text string, quality int"))
    got = add_quality(spark.createDataFrame(rows(2, 300), "doc_id long, text string, quality int"), model).collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in got) > 290


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = QualityModel(x, y)
    assert (0, 1) in model.pairs
    assert ((model.score(x) > 0.5) == y).mean() > 0.9


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality int"
    odd = spark.createDataFrame([(1, None, 1), (2, "", None), (None, " \n", 0), (None, " \n", 0)], schema)
    for model in (learn_quality(odd), learn_quality(odd.limit(0))):
        assert all(0 <= r.quality_score <= 1 for r in add_quality(odd, model).collect())
    assert add_quality(odd.limit(0), model).count() == 0


def test_the_sample_is_bounded_with_equal_texts_and_ids(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 200)
    made = [(i, None if i % 2 else f"text {i}", i % 3 % 2) for i in range(20000)]
    sample = labelled_sample(spark.createDataFrame(made, "doc_id long, text string, quality int"))
    assert 130 < sample.count() < 280 and 50 < sample.where("text IS NULL").count() < 150
    same = spark.createDataFrame([(1, None, 1)] * 3000, "doc_id long, text string, quality int")
    assert labelled_sample(same).count() <= 400
