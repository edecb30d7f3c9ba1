"""Row keys over a dimension's natural columns.

``content_key`` is the published member key: the SHA-256 hex digest of the
columns' text joined by ``||`` with ``__NULL__`` standing for a null. It is not
injective (a null against the text ``__NULL__``, or ``||`` moved between
neighbouring values, give one key), which is why the fact is not joined on it.

``member_hash`` is the internal join key of a member: two independent 64-bit
xxhash chains over the typed values plus their null flags, so the separator and
sentinel collisions of ``content_key`` cannot occur. It is cheap enough to be
computed for every staged row; the far costlier SHA-256 is computed only once
per distinct member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "__NULL__"
SEPARATOR = "||"


def content_key(columns: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def member_hash(columns: Sequence[str], name: str) -> list[Column]:
    """A 128-bit hash of the typed tuple as two long columns ``name_h1`` and
    ``name_h2``."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    values = [F.col(c) for c in columns]
    return [
        F.xxhash64(F.lit(1), nulls, *values).alias(f"{name}_h1"),
        F.xxhash64(F.lit(2), nulls, *values).alias(f"{name}_h2"),
    ]


def member_hash_names(name: str) -> list[str]:
    return [f"{name}_h1", f"{name}_h2"]
