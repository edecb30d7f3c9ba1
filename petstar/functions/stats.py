"""Pearson correlation from exact moment sums.

The rating has one decimal and the quantity is an integer, so with the rating
scaled by ten every moment is an integer and the sums are exact decimals. The
correlation is then formed once from exact numerator and variances; it is 0.0
whenever it is undefined (no pairs, one pair, or a constant side) instead of
null or a division error.

Moments can be summed over pre-aggregated groups (``n``, ``sum_y``, ``sum_yy``
per product, whose rating is constant) as well as over single rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def scaled_rating(rating: Column) -> Column:
    """Rating with one decimal as an exact integer (4.4 -> 44)."""
    return F.round(rating.cast("decimal(4,1)") * 10, 0).cast(WIDE)


def moment_sums(x: Column, n: Column, sum_y: Column, sum_yy: Column) -> list[Column]:
    """Aggregates over groups where ``x`` is constant and (``n``, ``sum_y``,
    ``sum_yy``) are the count, sum and sum of squares of ``y`` in the group.
    Groups with a null ``x`` must be filtered out beforehand."""
    n, sum_y, sum_yy = n.cast(WIDE), sum_y.cast(WIDE), sum_yy.cast(WIDE)
    return [
        F.sum(n).alias("n"),
        F.sum(n * x).alias("sx"),
        F.sum(n * x * x).alias("sxx"),
        F.sum(sum_y).alias("sy"),
        F.sum(sum_yy).alias("syy"),
        F.sum(x * sum_y).alias("sxy"),
    ]


def correlation_from_moments(moments: DataFrame, out: str) -> DataFrame:
    """One-row frame of moment sums -> one-row frame with the correlation."""
    n, sx, sxx, sy, syy, sxy = (F.coalesce(F.col(c), F.lit(0).cast(WIDE)) for c in ("n", "sx", "sxx", "sy", "syy", "sxy"))
    cov = n * sxy - sx * sy
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    value = F.when(
        (var_x > 0) & (var_y > 0),
        cov.cast("double") / (F.sqrt(var_x.cast("double")) * F.sqrt(var_y.cast("double"))),
    ).otherwise(F.lit(0.0))
    # Rounding of the final division may step a hair outside [-1, 1].
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    return moments.select(value.alias(out))
