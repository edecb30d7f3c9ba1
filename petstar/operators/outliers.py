"""Days on which a store's revenue leaves its usual range."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.calendar import date_of
from petstar.functions.money import exact_sum

#: Days before a day that tell what is usual; an even number.
USUAL_DAYS = 28


def _middle_two(values: Column) -> Column:
    """The sum of the middle two of ``USUAL_DAYS`` values, twice their median."""
    ordered = F.sort_array(values)
    return F.get(ordered, F.lit(USUAL_DAYS // 2 - 1)) + F.get(ordered, F.lit(USUAL_DAYS // 2))


def revenue_outliers(sales: DataFrame, factor: Decimal | int = 5) -> DataFrame:
    """Days of stores whose revenue differs from the median of the 28 days before by
    more than ``factor`` times the median of those days' own differences from it.

    Sales (store_id, date_id, sale_total_price) are summed by day first, and days
    without sales between a store's first and last count with 0. All is computed in
    whole cents: medians as sums of two values, so that no half is rounded."""
    cents = (F.coalesce(exact_sum(F.col("sale_total_price")), F.lit(0)) * 100).cast("long")
    days = sales.groupBy("store_id", date_of(F.col("date_id")).alias("sale_date")).agg(cents.alias("cents"))
    store = Window.partitionBy("store_id").orderBy("sale_date")
    # Each day brings the days without sales that follow it.
    days = days.withColumn("until", F.coalesce(F.date_sub(F.lead("sale_date").over(store), 1), "sale_date"))
    filled = days.select("store_id", "cents", F.posexplode(F.sequence("sale_date", "until")).alias("later", "sale_date"))
    filled = filled.select("store_id", "sale_date", F.when(F.col("later") == 0, F.col("cents")).otherwise(0).alias("cents"))

    before = F.collect_list("cents").over(store.rowsBetween(-USUAL_DAYS, -1))
    ranged = filled.withColumn("before", before).where(F.size("before") == USUAL_DAYS)
    ranged = ranged.withColumn("usual", _middle_two(F.col("before")))  # in half cents
    # Repeated beside the values, the median is taken once a day. Named inside the function, it would be
    # taken again for each value, as Spark filters before it adds the columns that the filter names.
    away = F.zip_with("before", F.array_repeat("usual", USUAL_DAYS), lambda x, usual: F.abs(2 * x - usual))
    ranged = ranged.withColumn("spread", _middle_two(away))  # in quarters
    far = 2 * F.abs(2 * F.col("cents") - F.col("usual")) > F.lit(Decimal(factor)) * F.col("spread")
    return ranged.where((F.col("spread") > 0) & far).select(
        "store_id",
        "sale_date",
        (F.col("cents") / 100).alias("revenue"),
        (F.col("usual") / 200).alias("usual_revenue"),
        (F.col("spread") / 400).alias("spread"),
    )
