from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from petstar.llm import ranked_search
from petstar.llm.ranked_search import ranked_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]


def score_all(docs: list, items: list, k: int) -> list[tuple]:
    """Every item against every document."""
    found = {i: split(text) for i, text in docs}
    n_docs, words = sum(map(bool, found.values())), sum(map(len, found.values()))
    holding = Counter(term for x in found.values() for term in set(x))
    rows = []
    for item in {i for i, _ in items}:
        scores = []
        wanted = {term for i, text in items if i == item for term in split(text)}
        for doc, of_doc in found.items():
            score = 0
            for term in wanted & set(of_doc):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                length = 10 + 90 * len(of_doc) * n_docs // words
                score += weight * (10**9 * of_doc.count(term) // (1000 * of_doc.count(term) + 8 * length))
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("cells, block", [(1 << 23, 1 << 15), (640, 100)])
def test_equals_scoring_all_pairs(spark, monkeypatch, cells, block):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "naïve", "A1", "the", "The", "x_y", "a-b"]

    def text(n: int) -> str:
        return " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))

    docs = [(i, text(draw.randrange(1, 60))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "the " * 50000)]
    items = [(i, text(draw.randrange(1, 20))) for i in range(40)] + [(50, None), (51, ""), (52, "unseen"), (53, docs[7][1]), (0, "w50 w51")]
    got = ranked_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect())) == score_all(docs, items, 5)


def test_whole_batches_are_left_out():
    import numpy as np

    rng = np.random.default_rng(1)
    weight = np.full(400, 1000)
    of_item = [np.arange(i * 10, i * 10 + 10) for i in range(40)]
    search = ranked_search.Search(ranked_search.ItemNode(np.arange(40), of_item, weight), 3, 4000, 40000, weight)
    for start in range(0, 4000, 1000):
        ids = np.arange(start, start + 1000)
        terms = (rng.integers(0, 40, 1000)[:, None] * 10 + np.arange(10)).ravel()
        search.add(ids, np.full(1000, 10), np.arange(10, 10001, 10), terms, rng.integers(1, 9, 10000))
    assert search.pairs < 4000 * 40 / 5


def test_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (2, None, None)], "doc_id long, text string, rank string")
    items = odd.withColumnRenamed("doc_id", "item_id")
    got = [(r.item_id, r.rank, r.doc_id) for r in ranked_matches(odd, items).collect()]
    assert got == [] or sorted(got) == [(1, 1, 1), (1, 2, 1)]
    assert ranked_matches(odd.limit(0), items).count() == ranked_matches(odd, items.limit(0)).count() == 0
