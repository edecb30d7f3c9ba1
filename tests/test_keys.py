"""Content keys against hashlib, and member hashes that tell apart what the
content key cannot."""

from __future__ import annotations

import hashlib

from petstar.functions.keys import NULL_TEXT, SEPARATOR, content_key, member_hash


def _expected(values):
    text = SEPARATOR.join(NULL_TEXT if v is None else str(v) for v in values)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_content_key_is_sha256_of_joined_text(spark):
    rows = [("ann", "a@x.org", 3), (None, "b@x.org", None), ("zoë", "", 0), ("a||b", "c", 1)]
    df = spark.createDataFrame(rows, "name string, email string, n int")
    got = [r.k for r in df.select(content_key(["name", "email", "n"]).alias("k")).collect()]
    assert got == [_expected(r) for r in rows]


def test_member_hash_separates_null_from_sentinel_text(spark):
    df = spark.createDataFrame([(None, "x"), (NULL_TEXT, "x"), ("a||", "b"), ("a", "||b")], "p string, q string")
    keys = df.select(content_key(["p", "q"]).alias("k"), *member_hash(["p", "q"], "m")).collect()
    # the published key collides on both pairs ...
    assert keys[0].k == keys[1].k and keys[2].k == keys[3].k
    # ... the member hash does not
    pairs = {(r.m_h1, r.m_h2) for r in keys}
    assert len(pairs) == 4
