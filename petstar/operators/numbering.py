"""Global numbering without a global window.

``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves every
row into one task. Here rows are range-partitioned on the order (plus a unique
per-row tie-break, so even a group of identical rows spreads over partitions),
sorted inside each partition, and tagged with ``monotonically_increasing_id``,
whose high bits are the partition index and low bits the position inside the
partition. The tagged frame is written to the shared checkpoint folder (range
bounds are sampled, so the counting pass and the numbering pass must see the
same tags, and a lost executor must not re-draw them). Written as a table, its
rows take little room, and counting reads the tags only.
Per-partition counts (one row per partition, a bounded table) give running
offsets, which are broadcast back: ``id = offset + position + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.sinks.tables import written

_POS = "__pos"
_PID = "__pid"
_TIE = "__tie"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    cols = []
    for c in order:
        cols.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return cols


def dense_number(df: DataFrame, id_column: str, order: Sequence[Column | str], as_type: str = "long") -> DataFrame:
    """Add ``id_column`` = 1..N in the given order (strings sort ascending with
    nulls last; pass Column sort expressions for other placements). Ties are
    numbered in an arbitrary but fixed order."""
    sort_cols = _sort_columns(order) + [F.col(_TIE).asc()]
    tagged = written(
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE),
        "numbered",
    )
    counts = tagged.groupBy(F.shiftright(F.col(_POS), 33).alias(_PID)).count()
    # One row per partition: the running offset is a small single-task window.
    offsets = counts.select(
        _PID,
        (F.sum("count").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET),
    ).fillna(0, subset=[_OFFSET])
    numbered = tagged.join(F.broadcast(offsets), F.shiftright(F.col(_POS), 33) == F.col(_PID)).select(
        *[F.col(c) for c in df.columns],
        (F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)) + 1).cast(as_type).alias(id_column),
    )
    return numbered


def dense_rank_desc(df: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Dense rank of ``value`` descending (1 = largest, nulls share the rank
    after all others), as an int. The distinct values are numbered with
    ``dense_number`` and joined back null-safely; a hot value is one row of the
    distinct side, and the join is left to adaptive planning, which broadcasts
    the distinct values when they are small and splits skewed partitions when
    they are not."""
    distinct_values = df.select(value).distinct()
    ranks = dense_number(distinct_values, rank_column, [F.col(value).desc_nulls_last()], as_type="int")
    ranks = ranks.withColumnRenamed(value, "__value")
    joined = df.join(ranks, df[value].eqNullSafe(ranks["__value"]))
    return joined.drop("__value")
