"""The documents that match items best by the words they share.

Items and documents are vectors over terms: an item has the weight of each of its
terms, a document a value for each of its own, and a score is their inner product.
Both are put into trees whose nodes hold the highest value that anything below them
has in each coordinate. The product of two nodes is therefore an upper bound for all
pairs below them. If it is lower than the weakest score that each of the node's items
has in its list so far, the whole batch of pairs is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.llm.stored import stored

#: Terms are runs of ASCII letters and digits and of all other characters beyond
#: ASCII; only A to Z are lower-cased.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Pairs of an item and a term that are searched for at once.
BLOCK = 1 << 15
#: Children of a node, and the numbers that a batch of documents may hold.
FAN = 8
CELLS = 1 << 23


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split()


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for items in batches:
        found = pd.DataFrame({"item_id": items["item_id"], "term": [list(set(terms(text))) for text in items["text"]]})
        yield found.explode("term").dropna()


def _vectors(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """How many terms each document has, and how often those in ``number``."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for docs in batches:
            rows = []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                found = terms(text)
                times = {known[term]: n for term, n in Counter(found).items() if term in known}
                rows.append((doc_id, len(found), list(times), list(times.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    return docs.mapInPandas(of, "doc_id long, n long, terms array<int>, times array<int>")


class ItemNode:
    """Items (by number) and, for the terms that any of them has, the highest
    weight. The lowest nodes also hold the single weights."""

    def __init__(self, items: np.ndarray, of_item: list[np.ndarray], weight: np.ndarray) -> None:
        self.items = items
        self.terms = np.unique(np.concatenate([of_item[i] for i in items]))
        self.highest = weight[self.terms]
        self.below: list[ItemNode] = []
        if len(items) > FAN:
            self.below = [ItemNode(part, of_item, weight) for part in np.array_split(items, FAN) if len(part)]
        else:
            self.weights = np.array([np.where(np.isin(self.terms, of_item[i]), self.highest, 0.0) for i in items])


class Search:
    """Keeps the ``k`` best documents of each item among those added."""

    def __init__(self, tree: ItemNode, k: int, docs: int, words: int, weight: np.ndarray) -> None:
        self.tree, self.k, self.docs, self.words, self.weight = tree, k, docs, words, weight
        self.scores = [np.empty(0) for _ in tree.items]
        self.ids = [np.empty(0, np.int64) for _ in tree.items]
        self.weakest = np.zeros(len(tree.items))  # 0 while the list is not full
        self.pairs = 0  # that were scored

    def add(self, ids: np.ndarray, n: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Documents whose terms follow each other in ``terms``, up to ``ends``."""
        doc = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        length = 100 - 90 + 90 * n * self.docs // self.words
        values = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
        # Documents with the same telling term come next to each other.
        telling = np.zeros(len(ids), np.int64)
        best = np.lexsort((values * self.weight[terms], doc))
        telling[doc[best]] = terms[best]
        place = np.empty(len(ids), np.int64)
        order = np.lexsort((ids, telling))
        place[order] = np.arange(len(ids))
        size = -(-len(ids) // FAN**2) * FAN**2
        single = np.zeros((len(self.weight), size))
        single[terms, place[doc]] = values
        self.levels = [single]
        for _ in range(2):
            self.levels.append(self.levels[-1].reshape(len(single), -1, FAN).max(axis=2))
        self.order = ids[order]
        self._compare(self.tree, 2, np.arange(size // FAN**2))

    def _compare(self, node: ItemNode, level: int, batches: np.ndarray) -> None:
        """Items below a node with the documents below nodes of a level; on level 0
        these are the documents themselves."""
        bound = node.highest @ self.levels[level][np.ix_(node.terms, batches)]
        batches = batches[(bound > 0) & (bound >= self.weakest[node.items].min())]
        if not len(batches):
            return
        if level:
            batches = (batches[:, None] * FAN + np.arange(FAN)).ravel()
            level -= 1
        elif not node.below:
            self._score(node, batches)
            return
        for part in node.below or [node]:
            self._compare(part, level, batches)

    def _score(self, node: ItemNode, docs: np.ndarray) -> None:
        """Sums of whole numbers below 2^53, which doubles hold exactly."""
        self.pairs += len(node.items) * len(docs)
        for item, scores in zip(node.items, node.weights @ self.levels[0][np.ix_(node.terms, docs)]):
            found = np.flatnonzero((scores > 0) & (scores >= self.weakest[item]))
            if len(found):
                scores = np.concatenate([self.scores[item], scores[found]])
                ids = np.concatenate([self.ids[item], self.order[docs[found]]])
                best = np.lexsort((ids, -scores))[: self.k]
                self.scores[item], self.ids[item] = scores[best], ids[best]
                if len(best) == self.k:
                    self.weakest[item] = scores[best[-1]]


def _matches(vectors: DataFrame, items: dict, number: dict[bytes, int], k: int) -> DataFrame:
    """Each task's best documents for the items, given by their term numbers."""
    spark = vectors.sparkSession
    docs, words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([floor(1000 * log((2 * docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(number))], np.int64)
    of_item = [np.array(found) for found in items.values()]
    # Items whose most common term is the same come next to each other.
    common = [int(found[np.argmin(weight[found])]) for found in of_item]
    tree = ItemNode(np.argsort(common, kind="stable"), of_item, weight)
    names = np.array(list(items), np.int64)
    shared = spark.sparkContext.broadcast((tree, names, weight))
    rows_at_once = max(FAN**2, CELLS // len(number))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, names, weight = shared.value
        search = Search(tree, k, docs, words, weight)
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                part = batch.slice(at, rows_at_once)
                ids, n, found, times = (part.column(name) for name in ("doc_id", "n", "terms", "times"))
                ends = np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))
                search.add(*(x.to_numpy(zero_copy_only=False) for x in (ids, n)), ends, found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
        sizes = [len(x) for x in search.ids]
        columns = {"item_id": np.repeat(names, sizes), "doc_id": np.concatenate(search.ids), "score": np.concatenate(search.scores).astype(np.int64)}
        yield pa.RecordBatch.from_pydict(columns)

    return vectors.where(F.size("terms") > 0).mapInArrow(of, "item_id long, doc_id long, score long")


def ranked_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) of each item (item_id,
    text), as item_id, rank, doc_id and score; equal scores by ascending doc_id.

    Rows without an id take no part. A null text has no terms. Items of one id are one
    item with the terms of all. Repeated documents are ranked one by one. Items are
    searched for in blocks of about ``BLOCK`` terms, each in one pass over all
    documents."""
    texts = [table.select(name, F.coalesce("text", F.lit("")).alias("text")).dropna() for table, name in ((docs, "doc_id"), (items, "item_id"))]
    pairs = stored(texts[1].mapInPandas(_item_terms, "item_id long, term binary").distinct(), "item-terms")
    blocks = -(-pairs.count() // BLOCK)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        number: dict[bytes, int] = {}
        of_items: dict[int, list[int]] = {}
        for item, term in pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            of_items.setdefault(item, []).append(number.setdefault(bytes(term), len(number)))
        if of_items:
            found = found.union(_matches(stored(_vectors(texts[0], number), "term-vectors"), of_items, number, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
