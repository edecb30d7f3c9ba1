from __future__ import annotations

import pickle
import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest

from petstar.llm import mixing_lm
from petstar.llm.mixing_lm import score_texts

SCHEMA = "doc_id long, text string, held_out boolean, score int"


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.mark.parametrize("common", [1_000_000, 20])
def test_counts_and_scores(spark, monkeypatch, common):
    monkeypatch.setattr(mixing_lm, "COMMON", common)
    draw = random.Random(4)
    words = ["".join(draw.choice(["Ka", "to", "é", "mu"]) for _ in range(draw.randrange(1, 4))) for _ in range(60)]
    rows = [(i, " ".join(draw.choice(words) for _ in range(20)), i % 4 == 0, i) for i in range(80)]
    noise = "".join(chr(draw.randrange(33, 120)) for _ in range(60))
    rows += [(100, None, False, 1), (101, "", True, 1), (102, " \n", None, 1), (None, "Ka to", True, 1), (103, noise, True, 1), (104, "x" * 3000, True, 1)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = Counter(t for _, text, out, _ in rows if not out for t in tokens(text))
    total = sum(seen.values())
    for doc_id, text, out, _ in rows:
        own, r = tokens(text), got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert isclose(r.base_score, sum(log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0
    assert got[0].bits_per_byte < 3 < got[103].bits_per_byte


def test_words_before_count(spark):
    pairs = ["north pole", "south gate"]
    rows = [(i, pairs[i % 2], False, 0) for i in range(200)]
    rows += [(1000, "north pole", True, 0), (1001, "north gate", True, 0), (1002, "south gate", True, 0), (1003, "south pole", True, 0)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert score[1000] > score[1001] + 1
    assert score[1002] > score[1003] + 1


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_guesses_equal_going_word_by_word():
    draw = random.Random(9)
    texts = [[draw.randrange(1, 6) for _ in range(size - 1)] * 2 + [0] for size in (1, 2, 30, 1, 400, 3)]
    found, totals = [], []
    for words in texts:
        hits, tries, follows = list(mixing_lm.HITS), list(mixing_lm.TRIES), {}
        total, run, before = 0.0, 0, 0
        for word in words:
            hit = follows.get(before) == word
            if before in follows:
                total += log10(hits[run] / tries[run] if hit else 1 - hits[run] / tries[run])
                hits[run] += hit
                tries[run] += 1
            run = min(run + 1, 4) if hit else 0
            found.append(hit)
            follows[before] = word
            before = word
        totals.append(total)
    got, chances = mixing_lm._repeats(np.concatenate(texts), np.array([len(x) for x in texts]), 0)
    assert got.tolist() == found and np.allclose(chances, totals, atol=1e-9)


def test_borders_are_the_bytes_after_a_space():
    words = [b"north", b"a", b"", b"x" * 9]
    text = b" " * mixing_lm.REACH + b" ".join(words) + b" "
    windows = [(i, text[i : i + mixing_lm.REACH + 1]) for i in range(len(text) - mixing_lm.REACH)]
    near = [(int.from_bytes(x), text[mixing_lm.REACH : i + mixing_lm.REACH].count(b" ")) for i, x in windows if b" " in x[:-1]]
    codes, of = mixing_lm._borders(words)
    assert list(zip(codes.tolist(), of.tolist())) == near


def test_every_unit_teaches_the_weights():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 50, (1 << 12, 2)).astype(np.float16)
    units, times = [b"north", b"southern", b"a pol"], np.array([7.0, 1.0, 2.0])
    weights = np.full((mixing_lm.GATES, mixing_lm.PREDICTORS), mixing_lm.FIRST_WEIGHT)
    alone = [mixing_lm._lessons(counts, weights, [unit], times[i : i + 1]) for i, unit in enumerate(units)]
    assert all(np.abs(lessons).sum() > 0 for lessons in alone)
    assert np.allclose(sum(alone), mixing_lm._lessons(counts, weights, units, times), rtol=1e-4, atol=1e-3)


def test_model_of_few_texts_is_small_when_sent():
    counts = np.zeros((1 << 20, 2), np.float16)
    counts[::1000] = 3, 5
    weights = np.full((mixing_lm.GATES, mixing_lm.PREDICTORS), mixing_lm.FIRST_WEIGHT)
    model = mixing_lm.MixingModel(counts, weights)
    sent = pickle.dumps(model)
    assert len(sent) < counts.nbytes / 20
    units = [b"north", b"southern", b"a pol"]
    assert pickle.loads(sent).log10(units).tolist() == model.log10(units).tolist()
    assert np.array_equal(mixing_lm._unpacked(*mixing_lm._packed(counts)), counts)


def test_units_are_counted_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing_lm, "TOGETHER", 5)
    monkeypatch.setattr(mixing_lm, "HELD", 20)
    draw = random.Random(5)
    rows = [(i, " ".join(str(draw.randrange(60)) for _ in range(9)), i % 3 == 0, 0) for i in range(90)]
    seen, everywhere, borders = Counter(), Counter(), Counter()
    for _, text, out, _ in rows:
        words = [x.encode() for x in tokens(text)]
        everywhere.update(words)
        if not out:
            seen.update(words)
            borders.update(int(code).to_bytes(mixing_lm.REACH + 1) for code in mixing_lm._borders(words)[0])
    got = mixing_lm.corpus_units(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {bytes(r.unit): (r.trained, r.everywhere) for r in got if r.is_word} == {x: (seen[x], n) for x, n in everywhere.items()}
    assert {bytes(r.unit): r.trained for r in got if not r.is_word} == borders
