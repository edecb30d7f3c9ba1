"""When customers come back: the days between their sales, and how many of those who
began in one month buy again in later ones.

Sales are first reduced to one row for each customer and day or month. A customer then
has at most as many rows as the calendar has days, however many sales there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.calendar import date_of


def return_intervals(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Per customer of dated ``sales`` (customer_id, date_id): the number of days with
    sales, the last of them, the median and the longest gap in days from one to the
    next, and the days from the last one to the date in ``latest`` (one row and column)."""
    days = sales.select("customer_id", date_of(F.col("date_id")).alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", before))
    return gaps.groupBy("customer_id").agg(
        F.count("*").alias("sale_days"),
        F.max("day").alias("last_sale_date"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
    ).withColumn("days_since_last", F.date_diff(latest.scalar(), "last_sale_date"))


def cohorts(sales: DataFrame) -> DataFrame:
    """How many customers of each first month (a cohort) have sales so many months
    later, up to the month of the latest sale of all; 0 where none came back."""
    month = F.col("date_id").cast("long")
    active = sales.select("customer_id", ((month / 10000).cast("int") * 12 + (month / 100).cast("int") % 100 - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("customers"))
    # One row for each pair of months from here on.
    last = F.max(F.col("first") + F.col("months_later")).over(Window.partitionBy())
    sizes = counts.withColumn("last", last).where("months_later = 0")
    months = sizes.select("first", F.col("customers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("months_later"))
    found = F.coalesce("customers", F.lit(0).cast("long"))
    return months.join(counts, ["first", "months_later"], "left").select(
        F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("first_month"),
        "months_later",
        "cohort_size",
        found.alias("customers"),
        (found / F.col("cohort_size")).alias("share"),
    )
