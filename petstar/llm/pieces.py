"""Encoding texts as SentencePiece ids, and decoding them.

An Aho-Corasick automaton over all pieces reads a word once. At each position it
names, by its output links, every piece that ends there, and each such piece may
improve the best segmentation up to there. For unigram models the best one has
the highest sum of scores. For byte-pair models it is the one whose pieces can
stand next to each other, since summed scores don't give their encoding.
Characters without a piece are written as bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from petstar.llm.bpe_pairs import Neighbours

MARK = "▁"  # stands for a space
#: Words whose ids are kept, and the most characters of such a word.
MOST_WORDS, KEPT = 1 << 19, 64
#: Texts whose ids are held at once.
ROWS = 500
#: What a byte costs in a unigram model, below all of its pieces.
UNKNOWN = -10.0


class _Pairs(Neighbours):
    def _apart(self, left: str, right: str) -> bool:
        """Runs of spaces have one rank for all lengths: try it out."""
        if left.strip(MARK) or right.strip(MARK):
            return super()._apart(left, right)
        return self.encoded(left + right) == [left, right]


def _ranked(pieces: dict[str, tuple[int, float]]) -> _Pairs:
    return _Pairs({p: -score for p, (_, score) in pieces.items() if len(p) > 1})


class PieceEncoder(dict):
    """From a word to its ids as bytes of 32-bit numbers. It grows with use up
    to a limit. ``pieces`` has the id and the score of each piece."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool) -> None:
        self.made_of = (pieces, byte_ids, merges)
        self.pieces, self.byte_ids, self.merges = self.made_of
        self.lowest = min((score for _, score in pieces.values()), default=0.0) + UNKNOWN
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs = _ranked(pieces)
        self.text_of = {i: p.replace(MARK, " ").encode() for p, (i, _) in pieces.items()}
        self.text_of |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Words are apart where no piece has a space after something else, and
        # at line breaks that no piece has.
        inside = any(MARK in p.lstrip(MARK) for p in pieces)
        breaks = "" if inside or any("\n" in p for p in pieces) else "\n"
        self.words = re.compile(".+" if inside else f"{MARK}*[^{MARK}{breaks}]+|{MARK}+|\n", re.DOTALL)

    def __reduce__(self) -> tuple:
        return PieceEncoder, self.made_of

    def __missing__(self, word: str) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
            self.pairs.forget(MOST_WORDS)
        ids = array("i", self._best(word)).tobytes()
        if len(word) <= KEPT:
            self[word] = ids
        return ids

    def _best(self, word: str) -> list[int]:
        last = self._merged(word) if self.merges else self._scored(word)
        ids: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            if piece:
                ids.append(self.pieces[piece][0])
                end -= len(piece)
            else:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(word[end].encode("utf-8", "surrogatepass"))]
        return ids[::-1]

    def _merged(self, word: str) -> list[str | None]:
        """The last piece of the encoding up to each position, None after a
        character that has to be written as bytes."""
        last: list[str | None] = [None] * (len(word) + 1)
        known, apart = self.pairs.known, self.pairs.apart
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                fits = before is None or known.get((before, piece))
                if apart(before, piece) if fits is None else fits:
                    last[end + 1] = piece
        return last

    def _scored(self, word: str) -> list[str | None]:
        """The same by the highest sum of scores."""
        last: list[str | None] = [None] * (len(word) + 1)
        score = [0.0] + [-inf] * len(word)
        filled = 0
        for end, piece in self.automaton.iter(word):
            for at in range(filled + 1, end + 1):
                if score[at] == -inf:
                    score[at] = score[at - 1] + self.lowest
            filled = end
            reached = score[end + 1 - len(piece)] + self.pieces[piece][1]
            if reached > max(score[end + 1], score[end] + self.lowest):
                score[end + 1], last[end + 1] = reached, piece
        return last

    def encode(self, text: str | None) -> np.ndarray | None:
        """The text's ids; none for an empty text, null for null."""
        if text is None:
            return None
        words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray | None) -> str | None:
        if ids is None:
            return None
        text = b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def read_pieces(path: str) -> PieceEncoder:
    """From a SentencePiece model file that leaves texts as they are but for a
    space put before, and writes unknown characters as bytes."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    how, kind = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    if how.precompiled_charsmap or how.remove_extra_whitespaces or not how.add_dummy_prefix or not model.trainer_spec.byte_fallback:
        raise ValueError("only models without normalisation, with a first space and with bytes are supported")
    pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE]
    merges = model.trainer_spec.model_type == model.trainer_spec.BPE
    if merges:  # some pieces never come about
        pairs = _ranked(pieces)
        pieces = {p: x for p, x in pieces.items() if pairs.reachable(p)}
    return PieceEncoder(pieces, byte_ids, merges)


def encoded(spark: SparkSession, text: Column, model_file: str) -> Column:
    """A struct of the text's ``ids`` and whether it is ``restored`` by decoding
    them. The file is read by the session's own process only."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    @F.pandas_udf("ids array<int>, restored boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                texts = batch.iloc[at : at + ROWS]
                ids = [codec.encode(x) for x in texts]
                yield pd.DataFrame({"ids": ids, "restored": [codec.decode(i) == x for i, x in zip(ids, texts)]})

    return of(text)


def decoded(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text of an array of ids."""
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(shared.value.decode)

    return of(ids)


def add_pieces(docs: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with one column more, the ids of ``text``: an empty array for
    an empty text, null for null."""
    return docs.withColumn(ids, encoded(docs.sparkSession, F.col("text"), model_file)["ids"])


def model_path(model_file: str | None = None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's ids, their number, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", encoded(spark, F.col("text"), model_path(model_file)).alias("pieces"))
    n_pieces = F.coalesce(F.size("pieces.ids"), F.lit(0)).cast("long")
    return found.select("doc_id", F.col("pieces.ids").alias("piece_ids"), n_pieces.alias("n_pieces"), "pieces.restored")
