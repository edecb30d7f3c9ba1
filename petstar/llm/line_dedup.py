"""Removal of runs of lines that occurred before, in the same or another document.

A run counts when it holds at least ``min_words`` words. Around every line two
windows are taken, the shortest run of that many words that starts with the line
and the shortest that ends with it. The smallest line hash in a window, where it
stands first, is its fingerprint: equal windows choose the same one, so a repeated
run always shares fingerprints with its first occurrence. Only windows whose
fingerprint stands at two positions or more go on. They are joined by their whole
content, and the windows forward and backward from each line extend a match to its
full length both ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.stored import stored

WORD, SPACE = r"[^\x20\x09-\x0D]+", " \t\n\v\f\r"
KEY = ["doc_id", "text_hash"]


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with its columns, where ``text`` has lost every line that lies in
    a run of lines of ``min_words`` words or more found earlier. Earlier means a
    smaller doc_id (null first), then an earlier line. Lines are equal if they
    are without white space around them; blank lines don't break a run, and go with it only if they
    lie inside.

    A document whose lines are all repeats stays with what blank lines it had.
    ``n_chars``, if there, follows the text. Null texts stay null. Repeated rows
    (equal doc_id and text) are one document and keep the same lines.
    """
    later = _repeated_windows(_windows(docs, min_words))
    cut = (
        later.select(*KEY, F.explode(F.sequence("first_line", "last_line")).alias("line"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("cut"))
        .select(*[F.col(k).alias(f"__{k}") for k in KEY], _flags(F.col("cut")).alias("__cut"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_hash"))
    kept = F.filter(F.zip_with(F.split("text", "\n"), "__cut", lambda line, gone: F.when(gone.isNull() | ~gone, line)), F.isnotnull)
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    out = docs.join(cut, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(*docs.columns)


def _flags(cut: Column) -> Column:
    """From sorted positions, an array that is true at each of them."""
    before = F.concat(F.array(F.lit(-1)), cut)
    upto = lambda at, last: F.concat(F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True)))
    return F.flatten(F.filter(F.zip_with(cut, before, lambda at, last: F.when(at.isNotNull(), upto(at, last))), F.isnotnull))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    lines = F.transform(
        F.split("text", "\n"), lambda x: F.struct(F.xxhash64(F.trim(x, F.lit(SPACE))).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words"))
    )
    each = (
        docs.where("text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
        .groupBy(*KEY)
        .agg(F.first("lines").alias("lines"))
        .select(*KEY, F.posexplode("lines").alias("line", "of"))
        .select(*KEY, "line", "of.hash", "of.words")
        .where("words > 0")
    )
    doc = Window.partitionBy(*KEY)
    placed = each.withColumn("stop", F.sum("words").over(doc.orderBy("line"))).withColumn("start", F.col("stop") - F.col("words"))
    reach = min_words - 1
    forward = doc.orderBy("start").rangeBetween(0, reach)
    backward = doc.orderBy("stop").rangeBetween(-reach, 0)

    def window(frame) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("first_line"),
            F.max("line").over(frame).alias("last_line"),
            (F.max("stop").over(frame) - F.min("start").over(frame)).alias("words"),
            F.min(F.struct("hash", "line")).over(frame).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
        )

    both = placed.select(*KEY, window(forward).alias("f"), window(backward).alias("b"))
    # Where both windows are the same lines, one is enough.
    twice = (F.col("f.first_line") == F.col("b.first_line")) & (F.col("f.last_line") == F.col("b.last_line"))
    rows = both.select(*KEY, F.explode(F.when(twice, F.array("f")).otherwise(F.array("f", "b"))).alias("w"))
    kept = rows.where(F.col("w.words") >= min_words)
    return stored(kept.select(*KEY, "w.first_line", "w.last_line", "w.fingerprint", "w.content"), "line-windows")


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """Windows whose lines stand earlier too, apart from overlaps with that
    first occurrence."""
    position = F.struct(*KEY, "fingerprint.line")
    shared = windows.groupBy("fingerprint.hash").agg(F.min(position).alias("a"), F.max(position).alias("b")).where("a != b")
    candidates = windows.join(shared.select("hash"), F.col("fingerprint.hash") == F.col("hash"), "left_semi")
    place = F.struct(*KEY, "first_line", "last_line")
    origins = candidates.groupBy("content").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) | (F.col("text_hash") != F.col("origin.text_hash"))
    return candidates.join(origins, "content").where(elsewhere | (F.col("first_line") > F.col("origin.last_line")))


def line_deduplicated_documents(spark, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier
    one has, beside its length before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs.withColumn("chars_before", F.char_length("text"))).select(
        "doc_id", "text", "chars_before", F.char_length("text").alias("chars_after")
    )
