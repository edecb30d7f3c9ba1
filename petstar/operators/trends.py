"""Summaries beyond the six reports: months against earlier ones, and categories
with their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.keys import member_hash, member_hash_names
from petstar.functions.money import TOTAL, exact_sum
from petstar.operators.dimensions import PRODUCT


def monthly_revenue_trend(months: DataFrame) -> DataFrame:
    """The monthly report's revenue beside that of the calendar month before and
    of the same month a year earlier, null where that month is missing, with the
    ratios and the year's running total."""
    number = F.col("year_number") * 12 + F.col("month_number")
    own = months.select("year_number", "month_number", "total_revenue", number.alias("number"))

    def earlier(by: int, name: str) -> DataFrame:
        return own.select((F.col("number") + by).alias("number"), F.col("total_revenue").alias(name))

    year = Window.partitionBy("year_number").orderBy("month_number")
    return (
        own.join(earlier(1, "previous_month_revenue"), "number", "left")
        .join(earlier(12, "previous_year_revenue"), "number", "left")
        .select(
            "year_number",
            "month_number",
            "total_revenue",
            "previous_month_revenue",
            "previous_year_revenue",
            F.try_divide("total_revenue", "previous_month_revenue").alias("month_ratio"),
            F.try_divide("total_revenue", "previous_year_revenue").alias("year_ratio"),
            F.sum(F.col("total_revenue").cast(TOTAL)).over(year).cast("double").alias("year_to_date_revenue"),
        )
    )


def category_sales_rollup(flat: DataFrame) -> DataFrame:
    """Dated sales by product category and pet category (level ``pair``), by
    product category (``category``) and altogether (``total``). Sales are first
    summed up by product, told apart by its member hash, so that a product with
    many sales is one row afterwards. A missing category is a group of its own."""
    sales = flat.where("sale_date IS NOT NULL").select(
        *member_hash(PRODUCT.columns, PRODUCT.name), "product_category", "pet_category", "sale_quantity", "sale_total_price"
    )
    products = sales.groupBy(*member_hash_names(PRODUCT.name), "product_category", "pet_category").agg(
        F.count("*").alias("sales"), F.sum("sale_quantity").alias("quantity"), exact_sum(F.col("sale_total_price")).alias("revenue")
    )
    summed = products.rollup("product_category", "pet_category").agg(
        F.grouping_id().alias("summed"),
        F.count("*").alias("products"),
        F.sum("sales").alias("sales_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    level = F.when(F.col("summed") == 0, "pair").when(F.col("summed") == 1, "category").otherwise("total")
    return summed.select(
        level.alias("level"), "product_category", "pet_category", "products", "sales_count", "total_quantity", "total_revenue"
    )
