"""The rows with the highest inner products for each query vector, exactly.

The vectors' axes are cut into segments, and each segment gives a list of partial
scores for a query. Three phases find the best sums. First, each block of rows
gives the sums of those rows that lead one of their lists; the k-th highest of
them all is a safe cutoff, as k rows reach it. Then the cutoff goes to every
block, which collects the rows that can still reach it: one list at least has to
give an even share of it, and lists not yet read can't give more than the product
of the vectors' lengths there. Last, only the sums of these rows are resolved.

Rows are dealt into blocks once. The queries go to every block and pass by in
small parts, so a task holds one block whatever the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.stored import stored

SEGMENTS = 4
#: Rows of a block, and queries compared with it in one go.
BLOCK_ROWS, PART_QUERIES = 8192, 512
#: Lists are read for all rows until no more than one pair in so many is left.
FEW = 64


def usable(vector: str) -> F.Column:
    """Whether an array is there, and all of its components are finite."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole numbers, as floats where inner products stay exact."""
    x = np.stack(vectors.to_list())
    return x.astype(float) if float(np.abs(x).max()) ** 2 * x.shape[1] < 2**53 else x


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (a, b) if a.dtype == b.dtype else (a.astype(np.int64), b.astype(np.int64))


def leading_sums(a: np.ndarray, b: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``a`` the k highest sums, falling, of those rows of ``b`` that lead
    one of its lists. Where ``own`` is true, or nothing is left, the lowest number stands."""
    lowest, leaders = np.iinfo(np.int64).min, []
    for axes in np.array_split(np.arange(a.shape[1]), SEGMENTS):
        part = a[:, axes] @ b[:, axes].T
        part[own] = lowest
        leaders.append(np.argpartition(part, -min(k, len(b)), axis=1)[:, -k:])
    at = np.sort(np.concatenate(leaders, axis=1), axis=1)
    out = np.take_along_axis(own, at, axis=1)
    out[:, 1:] |= at[:, 1:] == at[:, :-1]
    sums = np.stack([b[rows] @ query for query, rows in zip(a, at)]).astype(np.int64)
    return np.sort(np.where(out, lowest, sums), axis=1)[:, ::-1][:, :k]


def reaching(a: np.ndarray, b: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of all pairs that can reach the cutoff for that row of
    ``a``, and their sums. Sums are computed for these pairs only."""
    share, known, enough = cutoff[:, None] / SEGMENTS, 0, False
    for axes in np.array_split(np.arange(a.shape[1]), SEGMENTS):
        part = a[:, axes] @ b[:, axes].T
        known, enough = known + part, enough | (part >= share)
        later = slice(axes[-1] + 1 if len(axes) else a.shape[1], None)
        lengths = [np.linalg.norm(x[:, later].astype(float), axis=1) * (1 + 1e-9) for x in (a, b)]
        most = np.outer(*lengths)
        i, j = np.nonzero((enough | (most >= share)) & (known + most >= cutoff[:, None]))
        if len(i) * FEW <= known.size:
            break
    return i, j, known[i, j] + np.einsum("ij,ij->i", a[i, later], b[j, later])


def _meet(rows: DataFrame, queries: DataFrame, blocks: int, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` returns for each block of rows and each part of the queries."""
    key = ["length", "block"]
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    both = rows.withColumns({"asks": F.lit(False), "cutoff": F.lit(None).cast("long")}).unionByName(
        queries.withColumns({"asks": F.lit(True), "block": each})
    )

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, block = None, [], None
        for batch in batches:
            for place, some in batch.groupby(key):
                if place != at:
                    at, held, block = place, [], None
                own, asking = some[~some["asks"]], some[some["asks"]]
                if len(own):  # a block's rows come before the queries
                    held.append(own)
                if len(asking) and held:
                    if block is None:
                        whole = pd.concat(held)
                        block = _matrix(whole["vector"]), whole["vec_id"].to_numpy()
                    for start in range(0, len(asking), PART_QUERIES):
                        part = asking.iloc[start : start + PART_QUERIES]
                        yield compare(part, *_alike(_matrix(part["vector"]), block[0]), block[1])

    # More partitions than blocks, so that few blocks share one.
    dealt = both.repartition(4 * blocks, *key).sortWithinPartitions(*key, "asks")
    return dealt.mapInPandas(walk, schema)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each query the ``k`` rows of
    ``vectors`` with the highest inner products, equal ones by vec_id; fewer if
    there are no more. Both tables have columns vec_id (long) and vector (array
    of long); a query's own vec_id doesn't count. Vectors of another length than
    the query's take no part."""
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    block = F.monotonically_increasing_id() % blocks
    rows = vectors.select("vec_id", "vector", F.size("vector").alias("length"), block.alias("block"))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("length"))

    def lead(part: pd.DataFrame, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        sums = leading_sums(a, b, part["vec_id"].to_numpy()[:, None] == ids, k)
        found = pd.DataFrame({"vec_id": np.repeat(part["vec_id"].to_numpy(), sums.shape[1]), "score": sums.ravel()})
        return found[found["score"] > np.iinfo(np.int64).min]

    def resolve(part: pd.DataFrame, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        i, j, sums = reaching(a, b, part["cutoff"].to_numpy(float, na_value=-np.inf))
        found = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[i], "vec_id": ids[j], "score": sums.astype(np.int64)})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    unknown = asked.withColumn("cutoff", F.lit(None).cast("long"))
    leading = _meet(rows, unknown, blocks, lead, "vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score")))
    best = leading.withColumn("place", place).where(F.col("place") <= k).groupBy("vec_id")
    safe = stored(best.agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")), "cutoffs")
    found = _meet(rows, asked.join(safe, "vec_id", "left"), blocks, resolve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with
    the highest inner products of components in whole 256ths, rounded down.
    Vectors that are null or have null or infinite components take no part."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = table.select("vec_id", whole.alias("vector"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
