"""Near-duplicate vectors by cosine, one of each group being kept.

Spherical k-means cuts the sphere into cells. A vector's home is the cell of its
nearest centre. Where a vector is so close to another cell that a partner could
have its home there, it visits that cell as well. So each pair within the limit
meets in one cell, where blocks of vectors are multiplied with each other.

For unit vectors a and b with homes o and c, b is at least as close to c as to o.
Then a * (o - c) <= |a - b| * |o - c|, which says where a has to go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.components import connected_components, spanning_links
from petstar.llm.stored import stored
from petstar.llm.top_matches import usable

#: Vectors of a label for each cell, the most cells, and vectors for each from which
#: the centres are learned.
CELL, MOST_CELLS, LEARNED = 1000, 4096, 16
#: Vectors of a cell in one block.
BLOCK = 2048
#: Vectors compared with all centres in one go.
PLACED = 1024
ROUNDS = 8


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_centres(units: np.ndarray, cells: int) -> np.ndarray:
    """Centres of spherical k-means."""
    centres = units[np.random.default_rng(0).permutation(len(units))[:cells]]
    for _ in range(ROUNDS):
        home = np.concatenate([(units[i : i + PLACED] @ centres.T).argmax(axis=1) for i in range(0, len(units), PLACED)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between a cell's blocks i and j: how many rows each vector is linked
    with, and links that connect the same groups as all of them."""
    units = _units(rows["vector"])
    node, copies, home, block = (rows[c].to_numpy() for c in ("node", "copies", "home", "block"))
    i, j = rows["i"].iloc[0], rows["j"].iloc[0]
    near = units @ units.T >= least
    # A pair belongs to these two blocks, and has its cell as home once at least.
    near &= (home[:, None] | home) & np.triu(np.ones_like(near), 1)
    if i != j:
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    some = links > 0
    x, y = spanning_links(node[a], node[b])
    counts = pd.DataFrame({"a": node[some], "n": links[some]})
    return pd.concat([counts, pd.DataFrame({"a": x, "b": y})]).astype({"a": "int64", "b": "Int64", "n": "Int64"})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for each row of ``vectors`` (vec_id,
    embedding, label). Two vectors are linked if their labels are equal and not
    null and their cosine is at least ``least``. n_links is the number of others
    linked with the row, component_id the smallest vec_id reachable by links.
    Vectors that are null, zero or hold null or infinite components have no links."""
    valid = usable("embedding") & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    # Copies are linked anyway: one stands for all.
    copies = vectors.where(valid).groupBy("label", F.col("embedding").alias("vector"))
    nodes = stored(copies.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    # Only vectors of one label meet, so the largest label says how many cells are needed.
    total, largest = nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    cells = min(MOST_CELLS, (largest or 0) // CELL + 1)
    # With a seed, the sample is the same whenever the files are.
    share = min(1.0, cells * LEARNED * 4 / (total or 1))
    length = F.size("vector")
    lengths = [r[0] for r in nodes.select(length).distinct().limit(1000).collect()]
    centres = {}
    for n in lengths:
        sample = nodes.where(length == n).sample(share, 0).select("vector").limit(MOST_CELLS * LEARNED).toPandas()
        units = _units(sample["vector"]) if len(sample) else np.eye(1, n)
        centres[n] = learn_centres(units, cells)
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    apart = np.sqrt(2 - 2 * least) + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        between = {}
        for batch in batches:
            for (n, _), rows in batch.groupby([batch["vector"].map(len), np.arange(len(batch)) // PLACED]):
                own_centres = shared.value.get(n, np.eye(1, n))
                if n not in between:
                    between = {n: np.sqrt(np.maximum(0, 2 - 2 * own_centres @ own_centres.T))}
                close = _units(rows["vector"]) @ own_centres.T
                home = close.argmax(axis=1)
                # Of two homes only the lower one's vectors go visiting.
                visits = close[np.arange(len(rows)), home][:, None] - close <= apart * between[n][home] + 1e-9
                visits &= np.arange(len(own_centres)) >= home[:, None]
                row, cell = np.nonzero(visits)
                yield rows.iloc[row].assign(length=n, cell=cell, home=cell == home[row])

    kind = vectors.schema["embedding"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    columns = f"label {label}, vector {kind}, node long, copies long"
    placed = stored(nodes.mapInPandas(place, f"{columns}, length int, cell int, home boolean"), "cells")
    cell = ["label", "length", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (
        placed.join(sizes, cell)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", other)
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
    )
    compared = paired.groupBy(*cell, "i", "j").applyInPandas(lambda rows: _compare(rows, least), "a long, b long, n long")
    found = stored(compared, "vector-links")
    counts = found.where("n IS NOT NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    named = nodes.join(counts, "node", "left").join(groups, "node", "left")
    of_copies = named.select(
        F.col("label").alias("__label"),
        F.col("vector").alias("__vector"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    both = (F.col("label") == F.col("__label")) & (F.col("embedding") == F.col("__vector"))
    return vectors.select("vec_id", "embedding", "label").join(of_copies, both, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def deduplicated_embeddings(spark, folder: str) -> DataFrame:
    """Every vector with its links and its group; the group's first is kept."""
    groups = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
