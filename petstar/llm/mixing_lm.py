"""A language model that mixes bit predictors for several contexts.

Texts are written bit by bit, each word ended by a space and the text by one more.
For each bit there are predictors that know the last 2 and 4 bytes, also those of the
words before, one that knows the last 6 of the word, and one that knows the whole word
so far. Their counts of zeros and
ones over the training texts stand in one table, found by hash. A prediction is a
logistic mix: the predictors' log odds are added with weights. A gate picks their set
by how often the word so far was seen. The weights are learned from all training texts
by Newton's method.

What is known at a byte is the same wherever the same bytes stand before it. So each
different case is predicted once only, and a text's probability is put together from
two kinds of units: borders, which are a byte and the four before it if one of these
is a space; and words, which stand for their bytes from the fifth on. There are few
different borders, and a task scores those that it meets. One more
predictor says for each place in a text whether the word there is the one that
followed last time after the same word. It adapts as it goes along the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.language_id import held_out
from petstar.llm.stored import stored

#: Bytes that the first predictors know, and those of the word that the next one does.
CONTEXTS, OF_WORD = (2, 4), 6
#: The table of counts has so many slots for each different unit, but no more than this
#: power of two, so that a task can hold it.
SLOTS_A_UNIT, MOST_SLOTS = 128, 24
PREDICTORS, GATES = len(CONTEXTS) + 2, 12
#: Bytes before the one that is predicted.
REACH = max(CONTEXTS)
#: Units scored side by side, and bytes after which a longer word is cut. The
#: parts of a word know the bytes before them.
LANES, WIDTH = 1 << 13, 32
#: Different words, and borders, counted before they are handed on; and borders after which
#: equal ones are first counted together.
HELD, BORDERS, TOGETHER = 1 << 19, 1 << 21, 1 << 20
#: Words that make up more than one in so many are looked up where the texts are.
#: There can't be more of them than this number.
COMMON = 1_000_000
#: All weights to begin with, and how many times a task goes over its first units to
#: find better ones to start from.
FIRST_WEIGHT, ROUNDS = 0.3, 5
PART = 1 << 18
#: Characters of the texts that are scored together, but for longer texts.
TEXTS = 1 << 19
#: Hits and tries to begin with for guesses after 0, 1, 2, 3 and more hits in a row.
HITS, TRIES = (0.5, 1.0, 2.0, 4.0, 8.0), (50.0, 2.0, 2.5, 4.5, 8.25)


def _tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, and the end as an empty one. bytes.lower()
    and bytes.split() know ASCII letters and white space only."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]


def _borders(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The borders of a text as numbers of five bytes, and for each the place of
    the word that its last byte belongs to. Four spaces stand before a text."""
    # Eight bytes from each one on are read as a number, of which the first ones count.
    text = b" " * REACH + b" ".join(words) + b" " * (8 - REACH)
    size = len(text) - 7
    eight = np.ndarray(size, ">u8", text, strides=(1,))
    spaces = np.cumsum(np.frombuffer(text, np.uint8, size + REACH - 1) == 32)
    upto = spaces[REACH - 1 :]
    near = np.flatnonzero(upto > np.concatenate([[0], spaces[: size - 1]]))
    return (eight[near].astype(np.uint64) >> np.uint64(8 * (7 - REACH))).astype(np.int64), upto[near] - REACH


def _steps(units: list[bytes], power: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For bytes of the units: which units, the slots of their eight bits for each context
    in a table of that power of two, and the bits. Four bits at a time have their slots
    side by side, so that memory is reached for once."""
    parts = []
    for i, unit in enumerate(units):
        if b" " in unit:
            before = unit[:REACH]
            begun = before.rsplit(b" ", 1)[1]
            parts.append((1, i, int.from_bytes(before), int.from_bytes(begun), xxhash.xxh3_64_intdigest(begun), unit[REACH:]))
            continue
        full = unit + b" "
        for at in range(REACH, len(full), WIDTH):
            before, begun = int.from_bytes(full[at - REACH : at]), int.from_bytes(full[max(0, at - OF_WORD) : at])
            parts.append((len(full[at : at + WIDTH]), i, before, begun, xxhash.xxh3_64_intdigest(full[:at]), full[at : at + WIDTH]))
    parts.sort(key=lambda x: -x[0])
    masks = np.array([[(1 << 8 * n) - 1] for n in CONTEXTS], np.uint64)
    salts = np.array([[n << 58] for n in range(PREDICTORS)], np.uint64)
    spread, again, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(64 - power)
    for start in range(0, len(parts), LANES):
        block = parts[start : start + LANES]
        sizes = np.array([x[0] for x in block])
        owner = np.array([x[1] for x in block])
        known = np.array([x[2] for x in block], np.uint64)
        own = np.array([x[3] for x in block], np.uint64)
        whole = np.array([x[4] for x in block], np.uint64)
        chars = np.frombuffer(b"".join(x[5].ljust(sizes[0], b"\0") for x in block), np.uint8).reshape(len(block), -1)
        for i in range(sizes[0]):
            some = int((sizes > i).sum())  # the longest come first
            known, own, whole, char = known[:some], own[:some], whole[:some], chars[:some, i].astype(np.uint64)
            context = (np.concatenate([known & masks, own[None], whole[None]]) + salts) * spread
            context ^= context >> np.uint64(29)
            slots, bits = np.empty((PREDICTORS, 8, some), np.int64), np.empty((8, some), np.int64)
            for half in (0, 4):
                begun = np.ones(some, np.int64)
                place = (context * again >> shift).view(np.int64)
                for bit in range(half, half + 4):
                    np.bitwise_xor(place, begun, out=slots[:, bit])
                    bits[bit] = char >> np.uint64(7 - bit) & np.uint64(1)
                    begun = begun * 2 + bits[bit]
                context += begun.view(np.uint64) * spread
            yield owner[:some], slots, bits
            known = known << np.uint64(8) | char
            own = (own << np.uint64(8) | char) & np.uint64((1 << 8 * OF_WORD) - 1)
            whole = (whole + char + np.uint64(1)) * again


def _log_odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (zeros + 0.05))


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1).astype(np.int8), GATES - 1)


def _packed(table: np.ndarray) -> tuple[bytes, int, str, tuple[int, ...]]:
    """A table as it is broadcast. Each executor keeps a copy on disk, and a table of few
    texts is mostly zeros, so it is compressed."""
    return pa.compress(np.ascontiguousarray(table).data.cast("B"), "zstd", asbytes=True), table.nbytes, table.dtype.str, table.shape


def _unpacked(data: bytes, size: int, kind: str, shape: tuple[int, ...]) -> np.ndarray:
    # Numpy keeps a table of its own in large pages of memory, where slots are reached faster.
    table = np.empty(size, np.uint8)
    pa.CompressedInputStream(pa.BufferReader(data), "zstd").readinto(table)
    return table.view(kind).reshape(shape)


class MixingModel:
    """``counts``: by slot, of zeros and of ones."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray) -> None:
        self.power, self.weights = len(counts).bit_length() - 1, np.ascontiguousarray(weights.T, np.float32)
        self.odds, self.gates = np.empty(len(counts), np.float16), np.empty(len(counts), np.int8)
        for at in range(0, len(counts), PART):
            zeros, ones = counts[at : at + PART].T.astype(np.float32)
            self.odds[at : at + PART], self.gates[at : at + PART] = _log_odds(ones, zeros), _gate(zeros + ones)

    def __getstate__(self) -> dict:
        return vars(self) | {"odds": _packed(self.odds), "gates": _packed(self.gates)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, odds=_unpacked(*state["odds"]), gates=_unpacked(*state["gates"]))

    def log10(self, units: list[bytes]) -> np.ndarray:
        """The log10 probability of what each unit stands for."""
        total = np.zeros(len(units))
        for owner, slots, bits in _steps(units, self.power):
            weights = self.weights.take(self.gates.take(slots[-1]), axis=1)
            mixed = (weights * self.odds.take(slots)).sum(axis=0, dtype=float)
            np.add.at(total, owner, -np.log((1 + np.exp(mixed * (1 - 2 * bits))).prod(axis=0)))
        return total / np.log(10)


def _lessons(counts: np.ndarray, weights: np.ndarray, units: list[bytes], times: np.ndarray) -> np.ndarray:
    """For each gate the slope of the units' log probability by its weights, and below it
    the curvature. A unit counts as often as it stands in the texts (``times``), and is
    predicted as if it had been seen once less."""
    found = np.zeros((GATES, PREDICTORS + 1, PREDICTORS))
    for owner, slots, bits in _steps(units, len(counts).bit_length() - 1):
        zeros, ones = np.moveaxis(counts.take(slots.reshape(PREDICTORS, -1), axis=0).astype(np.float32), -1, 0)
        bits = bits.ravel()
        zeros, ones = np.maximum(zeros - (1 - bits), 0, dtype=np.float32), np.maximum(ones - bits, 0, dtype=np.float32)
        gate = _gate(zeros[-1] + ones[-1])
        order = np.argsort(gate, kind="stable")
        inputs, bits, often = _log_odds(ones, zeros)[:, order], bits[order], np.tile(times[owner], 8)[order]
        ends = np.cumsum(np.bincount(gate, minlength=GATES))
        for own, of_gate, start, end in zip(weights, found, [0, *ends], ends):
            if start < end:
                x = inputs[:, start:end]
                p = 1 / (1 + np.exp(-(own @ x)))
                of_gate[0] += x @ (often[start:end] * (bits[start:end] - p))
                of_gate[1:] += x * (often[start:end] * p * (1 - p)) @ x.T
    return found


def _best_weights(aims: np.ndarray) -> np.ndarray:
    """The weights that the lessons added up in ``aims`` ask for. Gates with few lessons
    stay near the first weights, and none leaves 0 to 1, so that no step goes too far."""
    found = np.linalg.solve(aims[:, 1:] + np.eye(PREDICTORS), aims[:, 0, :, None] + FIRST_WEIGHT)
    return np.clip(found[..., 0], 0, 1)


def _aims(counts: np.ndarray, batches: Iterator[pd.DataFrame]) -> np.ndarray:
    """What all units of the batches teach: for each gate the curvature and, above it, its
    product with the weights aimed at. These can be added up for units learned apart. The
    weights follow as batches come, so that each is judged near the best ones."""
    total, weights, rounds = np.zeros((GATES, PREDICTORS + 1, PREDICTORS)), np.full((GATES, PREDICTORS), FIRST_WEIGHT), ROUNDS
    for x in batches:
        units, times = x["unit"].to_list(), x["trained"].to_numpy(float)
        for _ in range(rounds):
            found = _lessons(counts, weights, units, times)
            found[:, 0] += (found[:, 1:] @ weights[..., None])[..., 0]
            weights = _best_weights(total + found)
        total, rounds = total + found, 1
    return total


def corpus_units(docs: DataFrame) -> DataFrame:
    """Rows (unit, is_word, trained, everywhere) from rows (text, held_out): how
    often each unit stands in training texts and in all. A text's end is an empty
    word."""

    def rows(units: list[bytes], times: list[int], is_word: bool, out: bool) -> pd.DataFrame:
        found = pd.DataFrame({"unit": units, "is_word": is_word, "trained": 0 if out else times, "everywhere": times})
        return found.astype({"is_word": bool, "trained": "int64", "everywhere": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = {True: Counter(), False: Counter()}
        borders, held, last, size = [], 0, [], 0

        def together(codes: list[np.ndarray], times: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
            at, different = pd.factorize(np.concatenate(codes))
            return different, np.bincount(at, times and np.concatenate(times))

        def handed(out: bool) -> Iterator[pd.DataFrame]:
            yield rows([*words[out]], [*words[out].values()], True, out)
            words[out] = Counter()
            if borders:
                codes, times = together(*map(list, zip(*borders)))
                raw = codes.astype(">i8").tobytes()
                yield rows([raw[i - REACH - 1 : i] for i in range(8, len(raw) + 1, 8)], times, False, False)
                borders.clear()

        for batch in batches:
            for text, out in zip(batch["text"], batch["held_out"].fillna(False).astype(bool)):
                own = _tokens(text)
                words[out].update(own)
                if not out:  # borders only teach the model
                    last.append(_borders(own)[0])
                    size += len(last[-1])
                if size > TOGETHER:
                    borders.append(together(last))
                    held, last, size = held + len(borders[-1][0]), [], 0
                if len(words[out]) > HELD or held > BORDERS:
                    yield from handed(out)
                    held = 0
        if last:
            borders.append(together(last))
        yield from handed(True)
        yield from handed(False)

    found = docs.select("text", "held_out").mapInPandas(count, "unit binary, is_word boolean, trained long, everywhere long")
    return found.groupBy("unit", "is_word").agg(F.sum("trained").alias("trained"), F.sum("everywhere").alias("everywhere"))


def learn_model(units: DataFrame) -> MixingModel:
    """A model from all training units of ``corpus_units``. Its table of counts grows
    with the number of different units. Contexts that share a slot share their counts. The
    weights are learned from all units too: each task adds up what its own ones teach."""
    seen = units.where(f"trained > 0 AND (NOT is_word OR length(unit) >= {REACH})")

    power = min(MOST_SLOTS, max(PART.bit_length(), (seen.count() * SLOTS_A_UNIT).bit_length()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2 << power, np.float32)
        for batch in batches:
            times = batch["trained"].to_numpy(np.float32)
            for owner, slots, bits in _steps(batch["unit"].to_list(), power):
                np.add.at(counts, (2 * slots + bits).ravel(), np.tile(times[owner], PREDICTORS * 8))
        for i in range(0, len(counts), PART):
            at = np.flatnonzero(counts[i : i + PART])
            if len(at):
                yield pd.DataFrame({"part": [i // PART], "places": [at.astype(np.int32).tobytes()], "counts": [counts[i + at].tobytes()]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, np.float32)
        for places, counts in zip(part["places"], part["counts"]):
            total[np.frombuffer(places, np.int32)] += np.frombuffer(counts, np.float32)
        # Both counts of a slot are made smaller together where one is too large for 16 bits.
        pairs = total.reshape(-1, 2)
        pairs /= np.maximum(1, pairs.max(axis=1, keepdims=True) / 60000)
        return pd.DataFrame({"part": part["part"][:1], "counts": [pairs.astype(np.float16).tobytes()]})

    counts = np.zeros(2 << power, np.float16)
    parts = seen.mapInPandas(count, "part int, places binary, counts binary").groupBy("part").applyInPandas(add, "part int, counts binary")
    for row in parts.toLocalIterator():
        counts[row.part * PART : (row.part + 1) * PART] = np.frombuffer(row.counts, np.float16)
    counts = counts.reshape(-1, 2)
    known = seen.sparkSession.sparkContext.broadcast(_packed(counts))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"aims": [_aims(_unpacked(*known.value), batches).ravel()]})

    mixed = seen.sortWithinPartitions(F.xxhash64("unit"))
    aims = np.zeros((GATES, PREDICTORS + 1, PREDICTORS))
    for row in mixed.mapInPandas(learn, "aims array<double>").collect():
        aims += np.reshape(row.aims, aims.shape)
    known.destroy()
    return MixingModel(counts, _best_weights(aims))


class BorderScores:
    """The model's log10 probabilities of borders, each computed when first needed."""

    def __init__(self, model: MixingModel) -> None:
        self.model = model
        self.codes, self.scores = pd.Index([], np.int64), np.zeros(0)

    def of(self, codes: np.ndarray) -> np.ndarray:
        at = self.codes.get_indexer(codes)
        new = np.unique(codes[at < 0])
        if len(new):
            self.scores = np.concatenate([self.scores, self.model.log10([int(code).to_bytes(REACH + 1) for code in new])])
            self.codes = self.codes.append(pd.Index(new))
            at = self.codes.get_indexer(codes)
        return self.scores[at]


def _keys(words: list[bytes]) -> np.ndarray:
    """The words' hashes, the lowest bit free."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64) & -2


def _repeats(words: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For the words of texts with these ``sizes`` as numbers, ``end`` being each text's last:
    which are those that followed last time after the same word of the text, and for each
    text the log10 probability of all these answers. The chance depends on how many such
    words went before, and is refined with each answer."""
    place, text = np.arange(len(words)), np.repeat(np.arange(len(sizes)), sizes)
    before = np.concatenate([[end], words[:-1]])
    order = np.sort(before << 32 | place) & 0xFFFFFFFF  # by the word before, then by place
    again = np.flatnonzero((before[order[1:]] == before[order[:-1]]) & (text[order[1:]] == text[order[:-1]]))
    guessed, source = order[again + 1], order[again]
    hit = np.zeros(len(words), bool)
    hit[guessed] = words[guessed] == words[source]
    missed = np.concatenate([[-1], np.maximum.accumulate(np.where(hit, -1, place))[:-1]])
    missed = np.maximum(missed, np.repeat(np.cumsum(sizes) - sizes, sizes) - 1)
    run = np.minimum(place - 1 - missed, len(HITS) - 1)
    # Answers of one text after equally many hits stand together, in their order.
    guessed.sort()
    kind = text[guessed] * len(HITS) + run[guessed]
    order = np.argsort(kind, kind="stable")
    guessed, kind = guessed[order], kind[order]
    answers, first = hit[guessed], np.searchsorted(kind, kind)
    hits = np.concatenate([[0], np.cumsum(answers)])
    chance = (np.take(HITS, run[guessed]) + hits[:-1] - hits[first]) / (np.take(TRIES, run[guessed]) + np.arange(len(kind)) - first)
    return hit, np.bincount(text[guessed], np.log10(np.where(answers, chance, 1 - chance)), len(sizes))


class WordPlaces(defaultdict):
    """From a word to its number here. ``found`` gives for such numbers the words' places
    among common words, or -1, and their hashes."""

    def __init__(self, at_key: dict[int, int]) -> None:
        super().__init__(count().__next__)
        self.at_key = at_key
        self.known = np.empty((2, 0), np.int64)

    def found(self, numbers: np.ndarray) -> np.ndarray:
        new = len(self) - self.known.shape[1]
        if new:
            keys = _keys([*islice(reversed(self), new)][::-1])
            common = np.fromiter(map(self.at_key.get, keys.tolist(), repeat(-1)), np.int64, new)
            self.known = np.concatenate([self.known, [common, keys]], axis=1)
        return self.known.take(numbers, axis=1)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs`` (doc_id, text, held_out), learned from those
    not held out: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 under single-word frequencies), score (log10
    under the model) and bits_per_byte. Null texts count as empty. Words are told
    apart by 64-bit hashes when their scores are looked up."""
    context = docs.sparkSession.sparkContext
    units = stored(corpus_units(docs), "corpus-units")
    words = units.where("is_word")
    tokens, kinds, everywhere = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("everywhere")).first()
    model = context.broadcast(learn_model(units))
    tokens = tokens or 0
    unit = np.log10(tokens + kinds + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            of = x["unit"].to_list()
            base = np.log10(x["trained"].to_numpy(float) + 1) - unit
            common = x["everywhere"] > (everywhere or 0) / COMMON
            yield pd.DataFrame({"key": _keys(of), "known": x["trained"] > 0, "common": common, "base": base, "model": model.value.log10(of)})

    scored = stored(words.mapInPandas(score, "key long, known boolean, common boolean, base double, model double"), "scored-words")
    common = scored.where("common").toPandas()
    table = context.broadcast(({k: i for i, k in enumerate(common["key"])}, common[["known", "base", "model"]].to_numpy(float)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at_key, values = table.value
        borders, places = BorderScores(model.value), WordPlaces(at_key)
        for batch in batches:
            upto = np.cumsum([len(text or "") for text in batch["text"]]) // TEXTS
            for _, x in batch.groupby(upto):
                if len(places) > HELD:
                    places = WordPlaces(at_key)
                own = [_tokens(text) for text in x["text"]]
                sizes = np.array([len(of) for of in own])
                words = np.fromiter(map(places.__getitem__, chain.from_iterable(own)), np.int64, sizes.sum())
                again, totals = _repeats(words, sizes, places[b""])
                found, keys = places.found(words)
                text, rare = np.repeat(np.arange(len(own)), sizes), found < 0
                known, base, spelled = values.take(found[~rare], axis=0).T
                total = lambda x: np.bincount(text[~rare], x, len(own))
                scored = pd.DataFrame({"n_tokens": sizes, "n_bytes": [sum(map(len, of)) + len(of) for of in own]}, x.index)
                scored["known"], scored["base"], scored["model"] = total(known), total(base), totals + total(spelled * ~again[~rare])
                scored["rest"] = np.split((keys | again)[rare], np.cumsum(np.bincount(text[rare], minlength=len(own)))[:-1])
                codes = []
                for of, repeated in zip(own, np.split(again, np.cumsum(sizes)[:-1])):
                    near, word = _borders(of)
                    codes.append(near[~repeated[word]])
                scores = np.concatenate([[0], np.cumsum(borders.of(np.concatenate(codes)))])
                ends = np.cumsum([len(near) for near in codes])
                scored["model"] += np.diff(scores[ends], prepend=0)
                yield pd.concat([x[["row", "doc_id", "held_out"]], scored], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_bytes long, known double, base double, model double, rest array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    partly = stored(numbered.mapInPandas(look_up, schema), "partly-scored")
    rare = (
        partly.select("row", F.explode("rest").alias("entry"))
        .select("row", F.col("entry").bitwiseAND(F.lit(-2)).alias("key"), (F.col("entry") % 2 == 0).alias("spelled"))
        .join(scored.where("NOT common").select("key", "known", "base", "model"), "key")
        .groupBy("row")
        .agg(F.count_if("known").alias("k"), F.sum("base").alias("b"), F.sum(F.when(F.col("spelled"), F.col("model"))).alias("m"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return partly.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        plus("known", "k").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base", "b").alias("base_score"),
        plus("model", "m").alias("score"),
        (-plus("model", "m") * np.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def scored_documents(spark, folder: str) -> DataFrame:
    """Every document's probability, learned from six sevenths of them;
    ``held_out`` marks the last seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), 7, 2)))
