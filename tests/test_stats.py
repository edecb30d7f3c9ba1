"""Exact-moment Pearson correlation against a direct computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from petstar.functions.stats import correlation_from_moments, moment_sums, scaled_rating


def _pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return 0.0
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    return 0.0 if vx == 0 or vy == 0 else cov / math.sqrt(vx * vy)


def _corr(spark, pairs):
    df = spark.createDataFrame(pairs, "rating decimal(3,1), qty int")
    grouped = df.where(F.col("rating").isNotNull() & F.col("qty").isNotNull()).groupBy("rating").agg(
        F.count("qty").alias("n"), F.sum("qty").alias("sy"), F.sum(F.col("qty") * F.col("qty")).alias("syy")
    )
    moments = grouped.agg(*moment_sums(scaled_rating(F.col("rating")), F.col("n"), F.col("sy"), F.col("syy")))
    return correlation_from_moments(moments, "c").first().c


def test_correlation_matches_direct_formula(spark):
    from decimal import Decimal

    rnd = random.Random(11)
    pairs = [(Decimal(f"{rnd.randint(10, 50) / 10:.1f}"), rnd.randint(1, 10)) for _ in range(300)]
    got = _corr(spark, pairs)
    expected = _pearson([float(x) for x, _ in pairs], [y for _, y in pairs])
    assert math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)


def test_correlation_is_zero_when_undefined(spark):
    from decimal import Decimal

    assert _corr(spark, []) == 0.0
    assert _corr(spark, [(Decimal("4.0"), 3)]) == 0.0
    assert _corr(spark, [(Decimal("4.0"), 3), (Decimal("4.0"), 5)]) == 0.0
