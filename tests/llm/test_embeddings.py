from __future__ import annotations

import numpy as np
import pytest

from petstar.llm import embedding_dedup, top_matches
from petstar.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"
ODD = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, []]


def vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    base = rng.normal(size=(n, 8))
    base[n // 2 :] = base[rng.integers(0, 6, n - n // 2)] + rng.normal(size=(n - n // 2, 8)) * 0.12
    base[:20] = base[0]
    return base.astype(np.float32).astype(float)


@pytest.mark.parametrize("cell", [1000, 20])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", cell)
    x = vectors(300)
    label = np.arange(300) % 2
    rows = [(i, v.tolist(), int(label[i]), 1) for i, v in enumerate(x)] + [(1000 + i, v, 0, 1) for i, v in enumerate(ODD)] + [(2000, x[0].tolist(), None, 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    group = np.arange(300)
    for _ in range(300):
        group = np.array([group[near[i]].min() for i in range(300)])
    expected = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(300)}
    assert got == expected | {1000 + i: (0, 1000 + i) for i in range(len(ODD))} | {2000: (0, 2000)}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("blocks", [(8192, 512), (50, 7)])
def test_top_matches_equal_sorting_all(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_matches, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(top_matches, "PART_QUERIES", blocks[1])
    x = np.floor(vectors(200) * 256).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(7000, [1, 2])], "vec_id long, vector array<long>")
    got = top_matches.top_matches(table, table.where("vec_id % 10 = 0"), 5).collect()
    expected = []
    for q in range(0, 200, 10):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        expected += [(q, n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    few = table.where("vec_id < 3")
    assert top_matches.top_matches(few, few.where("vec_id = 0"), 5).count() == 2
    assert top_matches.top_matches(few.limit(0), few.limit(0), 5).count() == 0


def test_few_sums_are_resolved():
    x = np.floor(vectors(2000) * 256)
    scores = x[:50] @ x.T
    cutoff = np.sort(scores, axis=1)[:, -6]
    i, j, sums = top_matches.reaching(x[:50], x, cutoff)
    assert len(i) < scores.size / 20
    assert np.array_equal(sums, scores[i, j])
    assert (scores[i, j] >= cutoff[i]).sum() == (scores >= cutoff[:, None]).sum()
