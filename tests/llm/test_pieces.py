from __future__ import annotations

import random

import numpy as np
import sentencepiece

from petstar.llm.pieces import PieceEncoder, add_pieces, decoded, model_path, read_pieces

PARTS = ["th", "tion", "é", "0", "12", " ", "   ", " " * 17, "\n", "▁", "The", "梦", "🙂", "<s>", "<0x0A>", "ver", "-"]


def test_ids_and_texts_equal_the_library():
    draw = random.Random(3)
    rows = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(30))) for _ in range(3000)] + ["", "a" * 3000, "word " * 3000]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    ours = read_pieces(model_path())
    ids = [ours.encode(x) for x in rows]
    assert [x.tolist() for x in ids] == library.encode(rows)
    assert [ours.decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]


def test_unigram_scores_give_the_best_sum():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.5, "aba": -5.5, "ba": -3.0, "▁ab": -6.5}
    encoder = PieceEncoder({p: (i, s) for i, (p, s) in enumerate(scores.items())}, list(range(100, 356)), merges=False)

    def best(word: str) -> float:
        return max((s + best(word[len(p) :]) for p, s in scores.items() if word.startswith(p)), default=-np.inf) if word else 0.0

    by_id = dict(enumerate(scores.values()))
    for word in ["a", "ab", "abab", "babaab", "aaabbb"]:
        assert np.isclose(sum(by_id[i] for i in encoder.encode(word)), best("▁" + word))
    assert encoder.encode("ac").tolist() == [1, 100 + ord("c")]


def test_odd_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (None, "One", "y"), (None, "One", "y")], "doc_id long, text string, ids string")
    got = add_pieces(docs, model_path())
    assert got.columns == ["doc_id", "text", "ids", "piece_ids"]
    found = {r.text: r.piece_ids for r in got.collect()}
    back = got.where(~decoded(spark, got["piece_ids"], model_path()).eqNullSafe(got["text"]))
    assert back.count() == 0
    assert found[None] is None and found[""] == [] and len(found["One"]) > 0
    assert add_pieces(docs.limit(0), model_path()).count() == 0
