"""Token counts of texts under a byte-level byte-pair tokenizer.

Two deterministic transducers do the work. The first cuts texts into words and
has ten states. Each character stands for a function from states to states;
chunks of text are mapped to the composition of their characters' functions, and
a parallel prefix scan over the chunks gives the state everywhere at once. The
second reads a word's bytes; each of its transitions says by how much the number
of tokens changes. Its states are made when first needed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petstar.llm.bpe_pairs import Neighbours

# -- cutting texts into words ---------------------------------------------------
# Words are runs of letters, digits or signs, each with the space before it; the
# endings 's 't 'm 'd 're 've 'll; and white space that goes with nothing.

START, LETTER, NUMBER, SIGN, SPACE, BLANK, QUOTE, QUOTE_RV, QUOTE_L, ENDING = range(10)
#: Character classes: letters by their part in the endings, then the others.
ANY, STMD, RV, L, E, DIGIT, SP, WHITE, APOSTROPHE, OTHER, END = range(11)
#: A word begins with this character, or with the one before.
HERE, BEFORE = 1, 2
CHUNK = 256
#: Characters scanned together, but for longer texts.
SCANNED = 1 << 22
#: Words and states kept. Further states are made anew each time, and so are the counts
#: of words with more characters than the last number.
MOST_WORDS, MOST_STATES, KEPT = 1 << 20, 3 << 17, 64


def _step(state: int, char: int) -> tuple[int, int]:
    if state == QUOTE and char in (STMD, RV, L):
        return {STMD: ENDING, RV: QUOTE_RV, L: QUOTE_L}[char], 0
    if (state, char) in ((QUOTE_RV, E), (QUOTE_L, L)):
        return ENDING, 0
    # After ' and r, v or l without the rest, that letter began a word.
    undone = BEFORE if state in (QUOTE_RV, QUOTE_L) else 0
    if char == END:
        return START, HERE | undone
    if char in (SP, WHITE):
        return (SPACE if char == SP else BLANK), 0 if state in (SPACE, BLANK) else HERE | undone
    kind = LETTER if char <= E else NUMBER if char == DIGIT else SIGN
    joins = {LETTER: (LETTER, QUOTE_RV, QUOTE_L), NUMBER: (NUMBER,), SIGN: (SIGN, QUOTE)}[kind]
    cut = 0 if state in joins or state == SPACE else HERE
    if state in (SPACE, BLANK):
        cut |= BEFORE
    if char == APOSTROPHE and state not in (SPACE, SIGN, QUOTE):
        kind = QUOTE
    return kind, cut | undone


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that texts can stand for, numbered from the identity:
    the function after one more character, the composition of two, the state
    that each gives; and the cuts by state and character."""
    table = np.array([[_step(s, c) for c in range(END + 1)] for s in range(ENDING + 1)])
    number = {tuple(range(ENDING + 1)): 0}
    after = []
    for f in (known := list(number)):
        row = [tuple(int(table[s, c, 0]) for s in f) for c in range(END + 1)]
        for g in row:
            if g not in number:
                number[g] = len(number)
                known.append(g)
        after.append([number[g] for g in row])
    gives = np.array(known)
    both = np.array([[number[tuple(gives[g][gives[f]].tolist())] for g in range(len(known))] for f in range(len(known))])
    return np.array(after, np.uint16).ravel(), both.astype(np.uint16), gives.astype(np.uint8), table[:, :, 1].astype(np.uint8)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Each code point's character class."""
    table = np.full(0x110000, OTHER, np.uint8)
    chars = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    for pattern, kind in ((r"\p{L}+", ANY), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", WHITE)):
        for run in regex.finditer(pattern, chars):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    for some, kind in (("stmd", STMD), ("rv", RV), ("l", L), ("e", E), (" ", SP), ("'", APOSTROPHE)):
        table[[ord(c) for c in some]] = kind
    return table


def _word_starts(chars: np.ndarray) -> np.ndarray:
    """Where words begin among characters given by class."""
    after, both, gives, cuts = _functions()
    lanes = -(-len(chars) // CHUNK)
    grid = np.full(lanes * CHUNK, END, np.uint8)
    grid[: len(chars)] = chars
    grid = np.ascontiguousarray(grid.reshape(lanes, CHUNK).T)
    upto, f = np.empty((CHUNK, lanes), np.uint16), np.zeros(lanes, np.uint16)
    for i in range(CHUNK):
        upto[i] = f = after[f * np.uint16(END + 1) + grid[i]]
    chunks, reach = f.copy(), 1
    while reach < lanes:
        chunks[reach:] = both[chunks[:-reach], chunks[reach:]]
        reach *= 2
    first = np.concatenate([[START], gives[chunks[:-1], START]]).astype(np.uint8)
    states = np.concatenate([first[None], gives[upto[:-1], first]])
    found = cuts[states, grid].T.ravel()[: len(chars)]
    begins = (found & HERE).astype(bool)
    begins[:-1] |= (found[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


# -- counting the tokens of words ------------------------------------------------


class _State(dict):
    """From a byte to the next state and the change in the number of tokens.

    ``open`` has an entry for each place from which a token may still go on: the
    bytes since, the token that ends there, and how many tokens there were then
    against now."""

    __slots__ = ("machine", "open")

    def __missing__(self, byte: int) -> tuple[_State, int]:
        found = self.machine.transition(self.open, bytes([byte]))
        if len(self.machine.states) < MOST_STATES:
            self[byte] = found
        return found


class TokenCounter(dict):
    """From a word to its number of tokens. It grows with use up to a limit."""

    def __init__(self, ranks: dict[bytes, int], special: str, tokens: set[bytes] | None = None) -> None:
        """``special``: a pattern of texts that are one token by themselves."""
        self.ranks, self.special = ranks, regex.compile(special)
        self.neighbours = Neighbours(ranks)
        self.tokens = tokens or {bytes([b]) for b in range(256)} | set(filter(self.neighbours.reachable, ranks))
        self.begun = {token[:i] for token in self.tokens for i in range(1, len(token))}
        self.states: dict[tuple, _State] = {}
        self.start = self._state(((b"", None, 0),))

    def __reduce__(self) -> tuple:
        return TokenCounter, (self.ranks, self.special.pattern, self.tokens)

    def _state(self, open_: tuple) -> _State:
        state = self.states.get(open_)
        if state is None:
            state = _State()
            state.machine, state.open = self, open_
            if len(self.states) < MOST_STATES:
                self.states[open_] = state
        return state

    def transition(self, open_: tuple, byte: bytes) -> tuple[_State, int]:
        tokens, begun, known = self.tokens, self.begun, self.neighbours.known
        for since, last, count in open_:
            token = since + byte
            if token in tokens and (last is None or known.get((last, token)) or self.neighbours.apart(last, token)):
                break
        change = count + 1
        still = [(s + byte, before, n - change) for s, before, n in open_ if s + byte in begun]
        return self._state((*still, (b"", token, 0))), change

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
            self.neighbours.forget(MOST_WORDS)
        state, count = self.start, 0
        for byte in word.encode("utf-8", "surrogatepass"):
            state, change = state[byte]
            count += change
        if len(word) <= KEPT:
            self[word] = count
        return count

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; special tokens in texts count as one."""
        result = np.zeros(len(texts), np.int64)
        parts, owner, size = [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special.split(text or "")
            result[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
            size += len(text or "")
            if size > SCANNED or i == len(texts) - 1:
                np.add.at(result, owner, self._counts(parts))
                parts, owner, size = [], [], 0
        return result

    def _counts(self, parts: list[str]) -> np.ndarray:
        joined = "\n".join(parts) + "\n"
        chars = _classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        chars[ends] = END
        starts = _word_starts(chars)
        at = starts.tolist()
        words = map(joined.__getitem__, map(slice, at, [*at[1:], len(joined)]))
        tokens = np.fromiter(map(self.__getitem__, words), np.int64, len(at))
        last = np.searchsorted(starts, ends)
        tokens[last] = 0
        return np.add.reduceat(tokens, np.concatenate([[0], last[:-1] + 1]))


def read_tokenizer(path: str) -> TokenCounter:
    """From the JSON file of a byte-level byte-pair tokenizer that leaves texts as they
    are and cuts them into words as above. Other files are refused."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    cut, model = held.get("pre_tokenizer") or {}, held["model"]
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    changed = held.get("normalizer") or any(model.get(x) for x in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "dropout"))
    if model.get("type") != "BPE" or not plain or changed:
        raise ValueError(f"{path} is no plain byte-level byte-pair tokenizer")
    # The file writes bytes as characters: printable ones as themselves, the
    # others in turn as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    pairs = [x if isinstance(x, list) else x.split(" ") for x in held["model"]["merges"]]
    ranks = {bytes(byte[c] for c in a + b): i for i, (a, b) in enumerate(pairs)}
    special = sorted((x["content"] for x in held["added_tokens"]), key=len, reverse=True)
    return TokenCounter(ranks, "|".join(map(regex.escape, special)) or "(?!)")


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text as a long, null counting as empty. The
    file is read by the session's own process only."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.pandas_udf(T.LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.counts(texts.tolist()))

    return of(text)


def token_counted_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it has more
    tokens than ``limit``; null texts count as empty."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(spark, F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
