from __future__ import annotations

import sentencepiece

import corpus_pipeline
from petstar.llm.pieces import model_path
from petstar.llm.source_mixing import mix_sources
from petstar.llm.stored import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, mix_pass int"


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    got = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert got.columns == [*docs.columns, "stored_part", "stored_row", "piece_ids"]
    kept = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(kept) <= docs.count()
    assert got.where("text IS NULL OR size(piece_ids) = 0 AND text != ''").count() == 0


def made_up(spark, texts: dict[int, tuple]):
    rows = [(i, text, lang, source, len(text or ""), 7) for i, (text, lang, source) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_language_stage_drops_texts_in_no_language(spark):
    english, german = "the house and the garden are old", "das Haus und der Garten sind alt"
    docs = made_up(spark, {i: (english if i % 2 else german, "en" if i % 2 else "de", "a") for i in range(60)} | {60: ("12 34 !?", None, "a"), 61: (None, None, "a")})
    got = corpus_pipeline.in_some_language(spark, docs, "")
    assert got.columns == docs.columns and ids(got) == list(range(60))


def test_passage_stage_keeps_a_passage_once(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = made_up(spark, {1: (f"One\n{passage}\nend", "en", "a"), 2: (f"Two\n{passage}\nlast", "en", "a"), 3: ("Three", "en", "a")})
    texts = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert sum(passage in text for text in texts.values()) == 1
    assert texts[1].startswith("One") and texts[2].startswith("Two") and texts[3] == "Three"


def test_copy_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(400))
    other = " ".join(f"v{i * i % 89}" for i in range(400))
    docs = made_up(spark, {1: (text, "en", "a"), 2: (text, "en", "b"), 3: (text + " more", "en", "a"), 4: (other, "en", "a")})
    got = corpus_pipeline.without_near_copies(spark, docs, "")
    assert got.columns == docs.columns and ids(got) == [1, 4]


def test_mixing_order_lasts_through_the_encoding(spark):
    docs = made_up(spark, {i: (f"text {i}", "en", "big" if i < 400 else "small") for i in range(500)})
    order = [r.doc_id for r in mix_sources(docs, max_repeats=2, names=("p", "t")).sort("p", "t").collect()]
    assert len(order) == 600 and len(set(order)) == 500
    mixed = stored(corpus_pipeline.mixed(spark, docs, ""), "mixed")
    assert mixed.columns == docs.columns and {r.mix_pass for r in mixed.collect()} == {7}
    got = corpus_pipeline.encoded(spark, mixed, "").sort("stored_part", "stored_row").collect()
    assert [r.doc_id for r in got] == order
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    assert [r.piece_ids for r in got] == library.encode([r.text for r in got])
