"""Language identification by words first, then by ever shorter parts of words.

A word seen in training counts with the logarithm of its frequency in each
language. Any other word counts with those of its longest known character
n-grams: those of five characters if one of them is known, else of four, and so
on. A text's language is the one with the highest sum over all of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.stored import stored

WORD = regex.compile(r"\p{L}+")
LONGEST = 5
UNDETERMINED = "und"
#: Sizes of what is learned, for each language: documents read (on average)
#: and words kept.
SAMPLE_DOCS, VOCABULARY = 2000, 20_000
MOST_WORDS = 1 << 18


class LanguageModel(dict):
    """From a word to the row of ``self.found`` with its log frequencies by
    language. It grows with use up to a limit."""

    def __init__(self, languages: list[str], known: list[dict[str, int]], rows: np.ndarray) -> None:
        """``known``: first for whole words, then for n-grams of each length
        from 1, where in ``rows`` their log frequencies are."""
        self.made_of = (languages, known, rows)
        self.languages, self.known, self.rows = self.made_of
        self.clear()

    def __reduce__(self) -> tuple:
        return LanguageModel, self.made_of

    @classmethod
    def of_counts(cls, languages: list[str], words: dict[str, np.ndarray]) -> LanguageModel:
        """``words``: counts of each word by language."""
        counts = np.array(list(words.values()), float).reshape(len(words), len(languages))
        known, rows, size = [], [], 0
        for n in range(LONGEST + 1):
            parts = {w: i for i, w in enumerate(words)} if n == 0 else {}
            of_word, of_part = (range(len(words)),) * 2 if n == 0 else ([], [])
            for i, word in enumerate(words if n else ()):
                for gram in _grams(word, n):
                    of_word.append(i)
                    of_part.append(parts.setdefault(gram, len(parts)))
            sums = np.zeros((len(parts), len(languages)))
            np.add.at(sums, np.array(of_part, int), counts[np.array(of_word, int)])
            rows.append(np.log((sums + 0.1) / (sums.sum(axis=0) + 0.1 * len(parts) + 1)))
            known.append({part: i + size for part, i in parts.items()})
            size += len(parts)
        return cls(languages, known, np.concatenate(rows))

    def clear(self) -> None:
        super().clear()
        self.found = np.zeros((1024, len(self.languages)))

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.found):
            self.found = np.concatenate([self.found, np.zeros_like(self.found)])
        whole = self.known[0].get(word)
        self.found[at] = self._by_parts(word) if whole is None else self.rows[whole]
        self[word] = at
        return at

    def _by_parts(self, word: str) -> np.ndarray | float:
        for n in range(LONGEST, 0, -1):
            known = [self.known[n][g] for g in _grams(word, n) if g in self.known[n]]
            if known:
                return self.rows[known].mean(axis=0)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability among those learned."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self) > MOST_WORDS:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        sums = self.found[at].sum(axis=0)
        best = int(sums.argmax())
        return self.languages[best], float(1 / np.exp(sums - sums[best]).sum())


def _grams(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows (text, lang); rows with a null in either are left out.

    Of each language about ``SAMPLE_DOCS`` documents are read, chosen by hash of
    their text, and the ``VOCABULARY`` most frequent words are kept.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel.of_counts([], {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_DOCS / n)])[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = Counter(w for text in texts for w in WORD.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "word": found.keys(), "n": found.values()})

    found = drawn.mapInPandas(count, "lang string, word string, n long")
    counts = stored(found.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(sizes)
    words: dict[str, np.ndarray] = {}
    for at, lang in enumerate(languages):
        most = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(VOCABULARY)
        for row in most.select("word", "n").collect():
            words.setdefault(row.word, np.zeros(len(languages)))[at] = row.n
    return LanguageModel.of_counts(languages, words)


def add_language(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with two columns more: the language of ``text``, and its
    probability from 0 to 1. Texts that are null or have no letter get ``und``
    and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(x) for x in texts], columns=["lang", "score"])

    with_both = docs.withColumn("__language", predicted(F.col("text")))
    return with_both.select(*[docs[c] for c in docs.columns], F.col("__language.lang").alias(lang), F.col("__language.score").alias(score))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the document is in that part, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def language_of_documents(spark, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of those that
    name theirs; ``held_out`` marks the last quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    found = add_language(docs.select("doc_id", "held_out", "text"), learn_languages(docs.where("NOT held_out")), score="score")
    return found.select("doc_id", "held_out", "lang_pred", "score")
