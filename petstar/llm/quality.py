"""A text quality classifier that adds up what each feature says.

The model is a generalised additive one with pairwise interactions. Each feature
is cut into bins, and boosting goes round the features again and again: each turn
fits a shallow tree on one feature to what is still unexplained and adds a small
part of it to the feature's table of bins. Afterwards the pairs of features that
explain most of the rest get tables of their own. Scoring a text is adding one
entry from each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.language_id import held_out

FEATURES = [
    "capitals", "digits", "signs", "bars", "exclamations", "other_bytes", "spaces", "log_words",
    "word_length", "distinct_words", "repeated_next", "distinct_lines", "line_words", "short_words",
]
#: Labelled rows to learn from, on average, chosen by hash.
SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
TURNS, RATE, LEAST = 200, 0.1, 20


def text_features(text: str | None) -> list[float]:
    """Numbers that describe the whole text; null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    of = np.bincount(raw, minlength=256) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    signs = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()
    return [
        of[65:91].sum(), of[48:58].sum(), signs, of[ord("|")], of[ord("!")], of[128:].sum(), of[32], np.log1p(len(words)),
        sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log(n / len(lines)),
        sum(len(w) < 4 for w in words) / n,
    ]


def _cuts(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The tree's value at each bin: bins in order are cut where that explains
    most, then each side again."""
    g, h = gradient.cumsum(), weight.cumsum()
    if depth and len(g) > 1:
        left, right = g[:-1] ** 2 / (h[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
        gain = np.where((h[:-1] > LEAST / 4) & (h[-1] - h[:-1] > LEAST / 4), left + right, -1)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > g[-1] ** 2 / (h[-1] + 1):
            return np.concatenate([_cuts(gradient[:at], weight[:at], depth - 1), _cuts(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(g), g[-1] / (h[-1] + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """How much the best cut of a table of bins along both axes explains, and
    the values of its four parts at each bin."""
    best, values = 0.0, np.zeros_like(gradient)
    for i in range(1, len(gradient)):
        for j in range(1, len(gradient)):
            parts = [(slice(None, i), slice(None, j)), (slice(None, i), slice(j, None)), (slice(i, None), slice(None, j)), (slice(i, None), slice(j, None))]
            sums = [(gradient[p].sum(), weight[p].sum() + 1) for p in parts]
            gain = sum(g * g / h for g, h in sums)
            if gain > best:
                best, values = gain, np.zeros_like(gradient)
                for p, (g, h) in zip(parts, sums):
                    values[p] = g / h
    return best, values


class QualityModel:
    """Tables learned from features ``x`` (rows by features) and labels 0 or 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(share / (1 - share)))
        self.pairs: list[tuple[int, int]] = []
        many = range(1, BINS)
        self.edges = [np.unique(np.quantile(f, [i / BINS for i in many])) if len(f) else np.zeros(0) for f in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pair_tables: list[np.ndarray] = []
        if len(y) == 0 or y.min() == y.max():
            return
        bins = self._bins(x)
        total = np.full(len(y), self.base)
        self._boost(bins, self.tables, total, y, lambda g, h: _cuts(g, h, 2))
        coarse = self._coarse(bins)
        residual, weight = self._rest(total, y)
        gains = {}
        for i, j in combinations(range(x.shape[1]), 2):
            cell = coarse[i] * PAIR_BINS + coarse[j]
            g, h = (np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, -1) for v in (residual, weight))
            gains[i, j] = _quadrants(g, h)[0]
        self.pairs = sorted(gains, key=gains.get)[-PAIRS:]
        self.pair_tables = [np.zeros(PAIR_BINS**2) for _ in self.pairs]
        cells = [coarse[i] * PAIR_BINS + coarse[j] for i, j in self.pairs]
        tree = lambda g, h: _quadrants(g.reshape(PAIR_BINS, -1), h.reshape(PAIR_BINS, -1))[1].ravel()
        self._boost(cells, self.pair_tables, total, y, tree, TURNS // 10)

    @staticmethod
    def _rest(total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def _boost(self, bins: list[np.ndarray], tables: list[np.ndarray], total: np.ndarray, y: np.ndarray, tree, turns: int = TURNS) -> None:
        for _ in range(turns):
            for own, table in zip(bins, tables):
                g, h = (np.bincount(own, v, len(table)) for v in self._rest(total, y))
                step = RATE * tree(g, h)
                table += step
                total += step[own]

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, f, side="right") for e, f in zip(self.edges, x.T)]

    def _coarse(self, bins: list[np.ndarray]) -> list[np.ndarray]:
        return [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self._bins(x)
        coarse = self._coarse(bins)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        total = total + sum(t[coarse[i] * PAIR_BINS + coarse[j]] for t, (i, j) in zip(self.pair_tables, self.pairs))
        return 1 / (1 + np.exp(-total))


def add_features(docs: DataFrame) -> DataFrame:
    """``docs`` with one column more, ``__features``."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: np.array(text_features(x)))

    return docs.withColumn("__features", of(F.col("text")))


def labelled_sample(labelled: DataFrame) -> DataFrame:
    """About ``SAMPLE`` of the rows with a label, chosen by hash of their id, so that
    equal texts are drawn one by one; never more than twice as many."""
    rows = labelled.where("quality IS NOT NULL").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    chance = SAMPLE / max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)).limit(2 * SAMPLE)


def learn_quality(labelled: DataFrame) -> QualityModel:
    """A model from a sample of rows (doc_id, text, quality), quality 1 or 0; null labels
    are left out."""
    learned = add_features(labelled_sample(labelled)).select("__features", "quality").toPandas()
    x = np.stack(learned["__features"].to_list()) if len(learned) else np.zeros((0, len(FEATURES)))
    return QualityModel(x, learned["quality"].to_numpy(float))


def add_quality(docs: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """``docs`` with a column for the probability, from 0 to 1, that ``text`` is good,
    in place of one of that name. Null and empty texts have one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(x))

    return docs.withColumn(score, of(F.col("text")))


def quality_of_documents(spark, folder: str, good_from: float = 0.3) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones;
    ``held_out`` marks the last fifth of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(docs.where("NOT held_out").join(labels, "doc_id"))
    scored = add_quality(docs, model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= good_from).cast("int").alias("predicted"))
