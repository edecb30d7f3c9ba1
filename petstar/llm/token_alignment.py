"""Which tokens of one tokenizer stand for which tokens of another.

Both write the same bytes. Where a token of each ends at the same byte, the text can
be cut for both. Such a cut is looked for near the middle of a text by bisecting the
other tokenizer's ends, and each half is then cut in the same way. What has no cut is
a group: its tokens belong together only as a whole. This is done for many texts side
by side.

Two tokens are linked where they share bytes. How often a pair of ids is linked in all
texts tells whether a link is usual: see ``add_link_counts``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petstar.llm.stored import stored

#: How byte-level tokenizers cut texts before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library can't take runs of white space of about a million characters.
LONG_SPACE = re.compile(r"\s{10000}")
#: Characters of the texts that are aligned side by side.
SLICE = 1 << 20
#: Ends tried one after another before all of a part are.
TRIED = 6
#: Pairs of ids whose counts every task holds. The others are joined.
HELD = 1 << 20


class TwoTokenizers:
    """A byte-level byte-pair tokenizer, given by its JSON text, and a SentencePiece
    model, given by its bytes."""

    def __init__(self, first: str, second: bytes) -> None:
        self.first, self.second = first, second
        held = json.loads(first)
        vocabulary = held["model"]["vocab"]
        if [vocabulary[x if isinstance(x, str) else x[0] + x[1]] for x in self._merged(held)] != sorted(vocabulary.values())[256 : 256 + len(held["model"]["merges"])]:
            raise ValueError("only tokenizers whose ids are in the order of their merges are supported")
        # Printable bytes are written as themselves, the others in turn from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        special = {x["content"] for x in held["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        numbers = range(self.pieces.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, self.pieces.id_to_piece(i)) for i in numbers)]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(x) for x in self.bytes])
        self.sizes[0][list(ranks.values())] = [len(x) for x in ranks]
        # Each id as text, followed by what can stand after it.
        self.written = [f"{i}{after}" for size, marks in zip(map(len, self.sizes), (",|", ",;")) for after in marks for i in range(size)]

    @staticmethod
    def _merged(held: dict) -> list[str]:
        return ["".join(x if isinstance(x, list) else x.split(" ")) for x in held["model"]["merges"]]

    def __reduce__(self) -> tuple:
        return TwoTokenizers, (self.first, self.second)

    @cached_property
    def thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.first)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both; none if the second doesn't write the text's bytes."""
        if not text:
            return [], []
        spaced, second = " " + text, self.pieces.encode(text)
        if b"".join(map(self.bytes.__getitem__, second)) != spaced.encode():
            return [], []
        if len(text) > 10000 and LONG_SPACE.search(text):
            return self.thorough.encode(spaced, add_special_tokens=False).ids, second
        return self.fast.encode_ordinary(spaced), second


def _each(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` to below its ``high``."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def common_ends(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rising ends of tokens ``a`` and ``b``: which of ``a`` are in ``b``, and for
    each the first of ``b`` that is not before it. ``texts``: where in ``a`` each
    text's last end is; it must be in ``b``."""
    place = np.zeros(len(a), np.int64)
    common = np.zeros(len(a), bool)

    def look(at: np.ndarray) -> np.ndarray:
        place[at] = found = np.searchsorted(b, a[at])
        common[at] = hit = b[found] == a[at]
        return hit

    look(texts)
    low, high = np.concatenate([[0], texts[:-1] + 1]), texts
    tried = np.zeros(len(texts), np.int64)
    while True:
        some = tried < high - low  # otherwise it is a group
        low, high, tried = low[some], high[some], tried[some]
        if not len(low):
            return common, place
        # The middle one, then in turn those before and after it.
        at = (low + high) // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        hit = look(at)
        tried = tried + 1
        left = ~hit & (tried == TRIED)
        look(_each(low[left], high[left]))
        more = ~hit & ~left
        starts, ends = (low[hit], at[hit] + 1, low[more]), (at[hit], high[hit], high[more])
        low, high = np.concatenate(starts), np.concatenate(ends)
        tried = np.concatenate([np.zeros(2 * hit.sum(), np.int64), tried[more]])


def align(tokens: TwoTokenizers, texts: list[str | None]) -> tuple[list, ...]:
    """For each text: its tokens by either, its groups, their text, its links, and
    its different pairs of ids with how often each is linked."""
    ids = [tokens.encode(text) for text in texts]
    n = np.array([[len(x) for x in both] for both in ids])
    full = np.flatnonzero(n[:, 0])
    counts = np.zeros((len(texts), 4), np.int64)
    counts[:, :2] = n
    groups = [""] * len(texts)
    if not len(full):
        return counts, groups, np.zeros(len(texts), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.fromiter((i for both in ids for i in both[side]), np.int64, n[:, side].sum()) for side in (0, 1))
    end_a, end_b = (np.cumsum(size[x]) for size, x in zip(tokens.sizes, (a, b)))
    last_a = np.cumsum(n[full, 0]) - 1
    common, place = common_ends(end_a, end_b, last_a)

    # Tokens in the order in which groups are written, those of a first.
    cut_b = np.zeros(len(b), bool)
    cut_b[place[common]] = True
    group_a, group_b = np.cumsum(common) - common, np.cumsum(cut_b) - cut_b
    before_b = np.concatenate([[0], np.flatnonzero(cut_b) + 1])
    upto_a = np.flatnonzero(common) + 1
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = a + len(tokens.sizes[0]) * common
    order[np.arange(len(b)) + upto_a[group_b]] = b + 2 * len(tokens.sizes[0]) + len(tokens.sizes[1]) * cut_b
    written = list(map(tokens.written.__getitem__, order.tolist()))
    at = 0
    for text, size in zip(full, n[full].sum(axis=1).tolist()):
        groups[text] = "".join(written[at : at + size])[:-1]
        at += size

    # Where any token ends, one of each was linked.
    inner_b = np.flatnonzero(~cut_b)
    over_b = np.cumsum(np.bincount(place, minlength=len(b)))[inner_b]
    owner = np.repeat(full, n[full, 0])
    pair = np.concatenate([a * len(tokens.sizes[1]) + b[place], a[over_b] * len(tokens.sizes[1]) + b[inner_b]])
    text = np.concatenate([owner, owner[over_b]])
    most = len(tokens.sizes[0]) * len(tokens.sizes[1])
    keys, times = np.unique(text * most + pair, return_counts=True)
    counts[:, 2] = np.bincount(owner[common], minlength=len(texts))
    counts[:, 3] = np.bincount(text, minlength=len(texts))
    return counts, groups, np.bincount(keys // most, minlength=len(texts)), keys % most, times


def _lists(sizes: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def align_texts(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, the ``groups`` as text (ids of the first, a bar, ids of the second;
    semicolons between groups), and the linked ``pairs`` of ids with their ``times``.
    A pair is a * (ids of the second) + b. Texts that are null or empty, or that the
    second tokenizer doesn't write byte by byte, have no tokens."""
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        tokens = TwoTokenizers(first.read(), second.read())
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    wide = len(tokens.sizes[0]) * len(tokens.sizes[1]) > 1 << 31
    kind = pa.int64() if wide else pa.int32()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // SLICE
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(part):
                    rows = batch.slice(part[0], len(part))
                    counts, groups, n_pairs, pairs, times = align(shared.value, rows.column("text").to_pylist())
                    found = [pa.array(np.ascontiguousarray(x)) for x in counts.T]
                    lists = [_lists(n_pairs, pairs, kind), _lists(n_pairs, times, pa.int32())]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *found, pa.array(groups, pa.string()), *lists], NAMES)

    types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string"
    texts = docs.select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(of, f"{types}, pairs array<{'long' if wide else 'int'}>, times array<int>")


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]


def _held_counts(counts: DataFrame) -> tuple[tuple[np.ndarray, ...], int]:
    """The counts of the most frequent pairs, at most ``HELD``, and the count from
    which pairs are among them."""
    least = 1
    by_size = counts.groupBy(F.length(F.bin("n")).alias("bits")).count()
    total = 0
    for bits, pairs in sorted(by_size.collect(), reverse=True):
        total += pairs
        if total > HELD:
            least = 2**bits
            break
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    # A first entry below all others, so that every pair has one not above it.
    return tuple(np.concatenate([[first], table[name].to_numpy()]) for name, first in (("pair", -1), ("n", 0), ("best", 0))), least


def add_link_counts(aligned: DataFrame, second_ids: int) -> DataFrame:
    """``aligned`` (with ``pairs`` and ``times`` as ``align_texts`` gives them, as
    stored) with two columns in their place: ``count_sum``, over all links how often
    their pair is linked in all texts, and ``n_best``, the links whose pair is the most
    frequent one of its second id."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.pairs", "link.times")
    summed = stored(linked.groupBy(F.col("pairs").cast("long").alias("pair")).agg(F.sum("times").alias("n")), "link-counts")
    of_second = (F.col("pair") % second_ids).alias("second")
    highest = summed.groupBy(of_second).agg(F.max("n").alias("highest"))
    counts = summed.withColumn("second", of_second).join(F.broadcast(highest), "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    held, least = _held_counts(counts)
    shared = aligned.sparkSession.sparkContext.broadcast(held)
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            sizes = batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False)
            pairs, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("pairs", "times"))
            ends = np.cumsum(sizes)
            at = np.searchsorted(pair, pairs, side="right") - 1
            known = pair[at] == pairs

            def sums(values: np.ndarray) -> np.ndarray:
                upto = np.concatenate([[0], np.cumsum(values * known)])
                return upto[ends] - upto[ends - sizes]

            lists = [_lists(sizes - sums(known), x[~known], pa.int64()) for x in (pairs, times)]
            columns = [batch.column(name) for name in kept] + [pa.array(sums(times * x[at])) for x in (n, best)] + lists
            yield pa.RecordBatch.from_arrays(columns, [*kept, "count_sum", "n_best", "pairs", "times"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    found = aligned.mapInArrow(of, f"{types}, count_sum long, n_best long, pairs array<long>, times array<long>")
    if least == 1:
        return found.drop("pairs", "times")
    found = stored(found.withColumn("__row", F.monotonically_increasing_id()), "link-sums")
    rest = found.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", F.col("link.pairs").alias("pair"), "link.times")
    rare = rest.join(counts.where(F.col("n") < least), "pair").groupBy("__row").agg(
        F.sum(F.col("times") * F.col("n")).alias("__sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best")
    )
    both = found.join(rare, "__row", "left")
    total = {"count_sum": "__sum", "n_best": "__best"}
    return both.select(*kept, *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in total.items()))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    second = os.path.join(files, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_texts(docs, os.path.join(files, "byte_bpe_50k.json"), second)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    found = add_link_counts(kept, sentencepiece.SentencePieceProcessor(model_file=second).get_piece_size())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
