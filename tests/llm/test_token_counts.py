from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from petstar.llm import token_counts
from petstar.llm.token_counts import read_tokenizer, token_count

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["th", "tion", "ing", "é", "0", "42", "--", "'re", "'s", "''", "'l", " ", "   ", "\n", "\t", "_", "The", "梦", "🙂", " ", "<|endoftext|>", "<|end"]


def texts() -> list[str]:
    draw = random.Random(3)
    mixed = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(30))) for _ in range(3000)]
    return [*mixed, "", " ", "a" * 5000, "'re" * 700, "word " * 4000]


@pytest.mark.parametrize("limits", [(1 << 18, 1 << 17), (50, 200)])
def test_counts_equal_the_library(monkeypatch, limits):
    monkeypatch.setattr(token_counts, "MOST_WORDS", limits[0])
    monkeypatch.setattr(token_counts, "MOST_STATES", limits[1])
    monkeypatch.setattr(token_counts, "SCANNED", 10_000)
    rows = texts()
    expected = [len(x.ids) for x in Tokenizer.from_file(PATH).encode_batch(rows, add_special_tokens=False)]
    assert read_tokenizer(PATH).counts(rows).tolist() == expected


def test_column_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "One two")], "doc_id long, text string")
    got = docs.select("doc_id", token_count(spark, docs["text"], PATH).alias("n")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 0)", "(1, 0)", "(2, 0)", "(None, 2)"]
    assert docs.limit(0).select(token_count(spark, docs["text"], PATH)).count() == 0


def test_other_tokenizers_are_refused(tmp_path):
    with open(PATH, encoding="utf-8") as file:
        held = json.load(file)
    other = tmp_path / "other.json"
    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": None}, {"model": held["model"] | {"end_of_word_suffix": "</w>"}}):
        other.write_text(json.dumps(held | change), encoding="utf-8")
        with pytest.raises(ValueError, match="no plain"):
            read_tokenizer(str(other))
