"""Exact money arithmetic.

Amounts travel as double (the job's declared output type) but every sum is
taken on the two-decimal values, so totals do not depend on the order in which
partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(12,2)"
# Wide enough for a sum of 10^16 amounts of up to 10^10.
TOTAL = "decimal(38,2)"


def as_cents(col: Column) -> Column:
    return col.cast(CENTS)


def exact_sum(col: Column) -> Column:
    """Sum of two-decimal amounts, exact; null when every value is null."""
    return F.sum(as_cents(col).cast(TOTAL))


def to_double(col: Column) -> Column:
    return col.cast("double")


def exact_mean(total: Column, count: Column) -> Column:
    """Exact ``total`` rounded once to double, divided by ``count``; null when
    ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
