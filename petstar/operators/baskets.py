"""Pairs of products that the same customers buy more often than chance would have it.

Pairs are not counted customer by customer, as one with very many products would make
the square of their number. Two products with n customers in common also share one
that is not among the n - 1 busiest customers of either. So each product leaves those
out, and only what still meets is counted, going through the customers of the rarer
product of each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.sinks.tables import written


def bought_together(baskets: DataFrame, min_customers: int = 3) -> DataFrame:
    """``baskets``: each customer_id with each product_id once, as stored. Pairs that at
    least ``min_customers`` have both of, with a lift above 1: customers of both times
    all customers, against the product of the customers of each."""
    # What is joined is stored first: a customer with very many products can then be split.
    all_customers = baskets.agg(F.count_distinct("customer_id")).scalar()
    sold = written(baskets.groupBy("product_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= min_customers), "sold-products")
    busy = written(baskets.groupBy("customer_id").agg(F.count("*").alias("products")), "customer-sizes")
    held = baskets.join(sold.select("product_id"), "product_id")

    sized = held.join(busy, "customer_id")
    busiest = Window.partitionBy("product_id").orderBy(F.desc("products"), F.desc("customer_id"))
    left_out = sized.withColumn("place", F.row_number().over(busiest)).where(F.col("place") < min_customers)
    rest = written(held.join(left_out.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti"), "thinned-baskets")

    def side(name: str) -> DataFrame:
        return rest.select("customer_id", F.col("product_id").alias(name))

    def counted(name: str) -> DataFrame:
        return sold.select(F.col("product_id").alias(f"product_{name}"), F.col("customers").alias(f"customers_{name}"))

    met = side("product_a").join(side("product_b"), "customer_id").where("product_a < product_b").select("product_a", "product_b").distinct()
    pairs = met.join(counted("a"), "product_a").join(counted("b"), "product_b")
    rarer = F.col("customers_a") <= F.col("customers_b")
    either = pairs.select(
        "*",
        F.when(rarer, F.col("product_a")).otherwise(F.col("product_b")).alias("rare"),
        F.when(rarer, F.col("product_b")).otherwise(F.col("product_a")).alias("other"),
    )
    of_rare = either.join(held.withColumnRenamed("product_id", "rare"), "rare")
    both = of_rare.join(held.withColumnRenamed("product_id", "other"), ["other", "customer_id"])
    found = both.groupBy("product_a", "product_b", "customers_a", "customers_b").agg(F.count("*").alias("customers_both"))
    # Whole numbers of up to 38 digits: whether the lift is above 1 isn't rounded.
    whole = "decimal(19,0)"
    met_by_chance = F.col("customers_a").cast(whole) * F.col("customers_b").cast(whole)
    seen = F.col("customers_both").cast(whole) * all_customers.cast(whole)
    return found.where((F.col("customers_both") >= min_customers) & (seen > met_by_chance)).withColumn("lift", seen.cast("double") / met_by_chance.cast("double"))
