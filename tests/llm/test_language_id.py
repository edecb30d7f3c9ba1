from __future__ import annotations

import random

from petstar.llm.language_id import add_language, learn_languages

SYLLABLES = {"one": ["ka", "to", "ri", "mu"], "two": ["sch", "ein", "ung", "bel"]}
SCHEMA = "doc_id long, text string, lang string, score int"


def rows(seed: int, n: int) -> list[tuple]:
    """Made-up words in two made-up languages."""
    draw = random.Random(seed)
    word = lambda lang: "".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 5)))
    return [(i, " ".join(word(lang) for _ in range(15)).upper(), lang, i) for i in range(n) for lang in [draw.choice(["one", "two"])]]


def test_new_texts_get_their_language(spark):
    model = learn_languages(spark.createDataFrame(rows(1, 200), SCHEMA))
    got = add_language(spark.createDataFrame(rows(2, 200), SCHEMA), model).collect()
    assert all(r.lang_pred == r.lang and r.lang_score > 0.9 for r in got)
    assert model.predict("torimukakakakaka")[0] == "one"


def test_odd_rows(spark):
    model = learn_languages(spark.createDataFrame([*rows(1, 50), (1, None, "one", 1), (2, "kato", None, 1)], SCHEMA))
    odd = [(1, None, None, 1), (2, "", None, 1), (3, "12 !?", "one", 2), (None, "kato", "x", 3), (None, "kato", "x", 3)]
    got = add_language(spark.createDataFrame(odd, SCHEMA), model)
    assert got.columns == ["doc_id", "text", "lang", "score", "lang_pred", "lang_score"]
    assert [r.lang_pred for r in got.collect()] == ["und", "und", "und", "one", "one"]
    nothing = spark.createDataFrame([], SCHEMA)
    assert add_language(nothing, learn_languages(nothing)).count() == 0
