"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it. To find fingerprints that differ in few bits without comparing
all pairs, each fingerprint becomes a point: its bits are cut into 32 segments
of two and each coordinate is the number of set bits in a segment. The Manhattan
distance of two points never exceeds the number of differing bits, so it can
rule pairs out. The points' 32 axes are dealt into groups; two points within
distance d agree on all but d groups, so they meet in a grid cell of at least
one choice of the other groups. Pairs that meet are checked by Manhattan
distance and then by the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petstar.llm.components import connected_components, spanning_links
from petstar.llm.stored import stored

HASH_SEED = 42
EVEN_BITS = 0x5555555555555555
#: Cells with more points than this are cut into blocks compared two by two.
CELL_POINTS = 4096
LINKS = "a long, b long, choice int, cell long, fp long, node long"


def _fingerprint(text: str | None, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The text's SimHash as a long: words without white space, A-Z lower-cased,
    shingles with repeats. Fewer words than a shingle: the whole sequence counts
    as one. No words or null: zero."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows (doc_id, fp, component_id) for every row of ``docs`` (doc_id, text;
    other columns are ignored). component_id is the smallest doc_id reachable
    over links between fingerprints with at most ``max_bits`` differing bits.
    Texts without words link with each other. Repeated rows stay repeated; a
    null doc_id gets its group's component_id but never names one."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    # Copies share a fingerprint: only one of each goes into the search.
    points = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "points")
    groups = connected_components(_links(points.where("node IS NOT NULL"), max_bits))
    named = points.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest
    doc_id stays. Documents with a null doc_id stay if no other one is in their
    group. Rows with the same doc_id are one document and stay or go together."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["__kept"]), "left_semi")


def _cell_masks(max_bits: int) -> list[int]:
    """Bit masks that keep half of the axis groups, for each choice of them."""
    groups = 2 * max_bits or 1
    bounds = [2 * round(32 * i / groups) for i in range(groups + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    return [sum(kept) for kept in combinations(masks, groups - max_bits)] if max_bits else masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(points: DataFrame, max_bits: int) -> DataFrame:
    fp, even = F.col("fp"), F.lit(EVEN_BITS)
    upper = F.shiftrightunsigned(fp, 1)
    # Two bits 00, 01 or 11 for zero, one or two set bits: codes of two points
    # differ in as many bits as their Manhattan distance.
    code = fp.bitwiseOR(upper).bitwiseAND(even).bitwiseOR(F.shiftleft(fp.bitwiseAND(upper).bitwiseAND(even), 1))
    masks = F.array(*[F.lit(_signed(m)).cast("long") for m in _cell_masks(max_bits)])
    cells = points.select("fp", "node", code.alias("code"), F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("code").bitwiseAND(F.col("mask")).alias("cell"), "fp", "node"
    )
    found = stored(
        cells.repartition("choice", "cell")
        .sortWithinPartitions("choice", "cell")
        .mapInPandas(lambda batches: _compare(batches, ["choice", "cell"], max_bits, CELL_POINTS), LINKS),
        "near-fingerprints",
    )
    crowded = found.where("cell IS NOT NULL").select("choice", "cell", "fp", "node")
    blocks = crowded.groupBy("choice", "cell").agg(F.ceil(2 * F.count("*") / CELL_POINTS).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    paired = (
        crowded.join(blocks, ["choice", "cell"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("choice", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp", "node")
    )
    keys = ["choice", "cell", "i", "j"]
    rest = (
        paired.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(lambda batches: _compare(batches, keys, max_bits, None), LINKS)
    )
    return found.where("a IS NOT NULL").select("a", "b").union(rest.select("a", "b"))


def _compare(batches: Iterator[pd.DataFrame], keys: list[str], max_bits: int, most: int | None) -> Iterator[pd.DataFrame]:
    """Links between points of equal keys, rows being sorted by key. Points of
    cells with over ``most`` rows come back as they are."""
    held = None
    crowded_key = None
    for batch in batches:
        if crowded_key is not None:
            same = (batch[keys] == crowded_key).all(axis=1)
            if same.any():
                yield _as_found(batch[same])
            if same.all():
                continue
            batch, crowded_key = batch[~same], None
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        # The last key may go on in the next batch.
        tail = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
        held = rows[tail]
        yield from _compare_rows(rows[~tail], keys, max_bits, most)
        if most and len(held) > most:
            crowded_key = held[keys].iloc[0]
            yield _as_found(held)
            held = None
    if held is not None:
        yield from _compare_rows(held, keys, max_bits, most)


def _as_found(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"a": None, "b": None} | {c: rows[c] for c in ("choice", "cell", "fp", "node")})


def _compare_rows(rows: pd.DataFrame, keys: list[str], max_bits: int, most: int | None) -> Iterator[pd.DataFrame]:
    if len(rows) < 2:
        return
    key = [rows[k].to_numpy() for k in keys]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in key], axis=0)])
    run = np.cumsum(new) - 1
    if most:
        over = np.bincount(run)[run] > most
        if over.any():
            yield _as_found(rows[over])
            yield from _compare_rows(rows[~over], keys, max_bits, most)
            return
    fp, node = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    even, one = np.uint64(EVEN_BITS), np.uint64(1)
    code = ((fp | fp >> one) & even) | ((fp & fp >> one & even) << one)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    at, step = np.arange(len(rows)), 0
    while True:  # every row against the next one of its cell, the one after, ...
        step += 1
        at = at[at + step < len(rows)]
        at = at[run[at] == run[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(code[at] ^ code[at + step]) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        a, b = np.concatenate([a, node[near]]), np.concatenate([b, node[near + step]])
        if len(a) > 1 << 20:
            a, b = spanning_links(a, b)
    if len(a):
        a, b = spanning_links(a, b)
        yield pd.DataFrame({"a": a, "b": b, "choice": None, "cell": None, "fp": None, "node": None})


def simhash_documents(spark, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and the smallest
    doc_id of its group of near copies."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
