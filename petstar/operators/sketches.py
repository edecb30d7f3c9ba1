"""Answers for any period from small daily summaries instead of the sales.

A day's summary holds its number of sales, a sketch of its different customers
(HyperLogLog) and one of its order amounts (KLL). Sketches of several days merge into
that of the whole period: a customer who buys on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 % in the number of customers.
CUSTOMER_BITS = 14
#: Amounts are off by at most about 0.4 % of the sales in rank.
AMOUNT_SIZE = 1000


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row for each date of ``sales`` (sale_date, customer_id, sale_total_price)."""
    return sales.groupBy("sale_date").agg(
        F.count("*").alias("sales_count"),
        F.hll_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"),
        F.count("sale_total_price").alias("amounts_count"),
        F.kll_sketch_agg_double("sale_total_price", AMOUNT_SIZE).alias("amounts"),
    )


def period_figures(summaries: DataFrame) -> DataFrame:
    """Sales, different customers, and the median and 95th percentile of the order
    amounts of each month, each year and all, from daily summaries alone."""
    day = F.col("sale_date")
    periods = F.array(
        *(F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (("month", F.trunc(day, "month")), ("year", F.trunc(day, "year")), ("all", F.lit(None).cast("date"))))
    )
    merged = summaries.withColumn("of", F.explode(periods)).groupBy("of.period", "of.start").agg(
        F.min("sale_date").alias("first_sale"),
        F.sum("sales_count").alias("sales_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.sum("amounts_count").alias("amounts_count"),
        F.kll_merge_agg_double("amounts", AMOUNT_SIZE).alias("amounts"),
    )

    def amount(share: float):
        return F.when(F.col("amounts_count") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(share)))

    return merged.where("sales_count > 0").select(
        "period",
        F.coalesce("start", "first_sale").alias("first_day"),
        "sales_count",
        "customers",
        amount(0.5).alias("median_amount"),
        amount(0.95).alias("p95_amount"),
    )
