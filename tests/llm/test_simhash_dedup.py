from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from petstar.llm import simhash_dedup
from petstar.llm.components import connected_components, spanning_links
from petstar.llm.simhash_dedup import near_duplicate_groups


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for x in prints:
            for y in prints:
                if (prints[x] ^ prints[y]).bit_count() <= bits and group[x] != group[y]:
                    group[x] = group[y] = min(group[x], group[y])
                    changed = True
    return group


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows: list[str | None] = [None, "", " \n ", "One", "one", "ONE two", "Éa b", "éa b", "a b c d e"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(300)]
        rows += [" ".join(base)] * 2
        for _ in range(6):
            base[draw.randrange(300)] = draw.choice(words)
            rows.append(" ".join(base))
    return rows


@pytest.mark.parametrize("cell_points", [4096, 4])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(simhash_dedup, "CELL_POINTS", cell_points)
    rows = [(i + 3, t, "x", 1, 2) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, fp int, node int")
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    expected = plain_groups(prints, 4)
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {d: (prints[d], expected[d]) for d in prints}
    assert len(set(expected.values())) < len(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    got = near_duplicate_groups(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], schema))
    assert sorted(map(str, (r.component_id for r in got.collect()))) == ["1", "1", "1", "None"]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    a, b = np.array([x for x, _ in chain]), np.array([y for _, y in chain])
    assert dict(zip(*spanning_links(a[::-1], b[::-1]))) == {i: 0 for i in range(1, 41)}
