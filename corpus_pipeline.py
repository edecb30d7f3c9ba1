"""From raw documents to mixed, encoded training texts.

Each stage takes a session, documents and the folder of input tables, and returns
documents. ``run`` writes what a stage returns before the next one reads it, so
that a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm.language_id import UNDETERMINED, add_language, learn_languages
from petstar.llm.line_dedup import remove_repeated_lines
from petstar.llm.pieces import add_pieces, model_path
from petstar.llm.simhash_dedup import keep_first_of_groups
from petstar.llm.source_mixing import mix_sources
from petstar.llm.stored import stored


def in_some_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that documents name.
    Texts without a letter go, and those that fit no language better than others."""
    found = add_language(docs, learn_languages(docs), "__lang", "__score")
    return found.where((found["__lang"] != UNDETERMINED) & (found["__score"] >= 0.5)).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words or more stay where they stand first."""
    return remove_repeated_lines(docs, min_words=50)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document stays of each group of near copies."""
    return keep_first_of_groups(docs, shingle_words=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Small sources are repeated, at most twice, in the order for training: that of
    the partitions, and of the rows in each."""
    order = ("__mix_pass", "__mix_turn")
    turns = mix_sources(docs, max_repeats=2, names=order)
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, as stored, with their ids in a column ``piece_ids``. Files are read
    in any order; ``stored_part`` and ``stored_row`` give the order for training. Columns
    that have these names already are replaced."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.withColumns({"stored_part": part, "stored_row": F.col("_metadata.row_index")})
    return add_pieces(placed, model_path())


STAGES = [
    ("language", in_some_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """What the last stage returns for all documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
