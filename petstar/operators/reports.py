"""The six sales reports.

Every report is defined over the mart (fact joined to its dimensions), but the
mart is never materialised for them: each report first aggregates the narrow
fact by the surrogate id it groups on (a partial aggregate, so a hot product
or store is combined map-side), and only the aggregated rows, one per member,
are joined to the dimension for their attributes. An id determines its
member's attributes, so grouping by the id and attaching attributes afterwards
gives the same rows as grouping the mart by id and attributes. The star built
by the job has no dangling ids (checked by ``fact_orphan_check``), so the inner
joins drop nothing the mart would keep.

Money is summed exactly on two-decimal amounts and given as double; means of
money are that exact sum divided by the count of non-null amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.calendar import calendar_parts
from petstar.functions.money import exact_mean, exact_sum
from petstar.functions.stats import correlation_from_moments, moment_sums, scaled_rating
from petstar.operators.mart import Star
from petstar.operators.numbering import dense_rank_desc
from petstar.schemas import (
    REPORT_CUSTOMER_SALES,
    REPORT_PRODUCT_QUALITY,
    REPORT_PRODUCT_SALES,
    REPORT_STORE_SALES,
    REPORT_SUPPLIER_SALES,
    REPORT_TIME_SALES,
    ReportSpec,
)


#: What names a month in the monthly report.
MONTH = ["year_number", "month_number", "month_name"]


def _sales_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").cast("long").alias("total_quantity"),
        exact_sum(F.col("sale_total_price")).alias("revenue"),
        F.count("sale_total_price").alias("priced_rows"),
    ]


def _typed(df: DataFrame, spec: ReportSpec) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def product_totals(fact: DataFrame, *more: Column) -> DataFrame:
    """Per product id: rows, quantity, exact revenue, the quantity moments
    the rating correlation needs, and ``more`` totals."""
    return fact.groupBy("product_id").agg(
        *_sales_measures(),
        F.sum(F.col("sale_quantity").cast("long") * F.col("sale_quantity").cast("long")).alias("quantity_squares"),
        F.count("sale_quantity").alias("quantity_rows"),
        *more,
    )


def supplied_product_totals(fact: DataFrame) -> DataFrame:
    """``product_totals`` with the id of each product's supplier. The supplier's columns
    are columns of the product, so all sales of a product name the same one."""
    return product_totals(fact, F.max("supplier_id").alias("supplier_id"))


def product_sales(star: Star, totals: DataFrame | None = None) -> DataFrame:
    totals = product_totals(star.fact) if totals is None else totals
    product = star.product.select("product_id", "product_name", "product_category", "product_rating", "product_reviews")
    rows = totals.join(product, "product_id").select(
        "product_id",
        "product_name",
        "product_category",
        "total_quantity",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders_count").alias("sales_count"),
        # The rating is constant per product, so its mean is the rating itself.
        F.col("product_rating").alias("avg_rating"),
        F.col("product_reviews").cast("long").alias("reviews_count"),
    )
    return _typed(dense_rank_desc(rows, "total_quantity", "sales_rank"), REPORT_PRODUCT_SALES)


def _member_sales(star: Star, fact_id: str, dim: DataFrame, attributes: list[str], spec: ReportSpec, total_name: str) -> DataFrame:
    totals = star.fact.groupBy(fact_id).agg(*_sales_measures())
    rows = totals.join(dim.select(fact_id, *attributes), fact_id).select(
        fact_id,
        *attributes,
        "orders_count",
        "total_quantity",
        F.col("revenue").cast("double").alias(total_name),
        exact_mean(F.col("revenue"), F.col("priced_rows")).alias("avg_order_amount"),
    )
    return _typed(rows, spec)


def customer_sales(star: Star) -> DataFrame:
    return _member_sales(
        star,
        "customer_id",
        star.customer,
        ["customer_first_name", "customer_last_name", "customer_email", "customer_country"],
        REPORT_CUSTOMER_SALES,
        "total_spent",
    )


def store_sales(star: Star) -> DataFrame:
    return _member_sales(
        star,
        "store_id",
        star.store,
        ["store_name", "store_city", "store_state", "store_country"],
        REPORT_STORE_SALES,
        "total_revenue",
    )


def time_sales(star: Star) -> DataFrame:
    """Per calendar month: the fact is first reduced to one row per day."""
    per_day = star.fact.groupBy("date_id").agg(*_sales_measures())
    months = per_day.join(star.date.select("date_id", "year_number", "month_number", "month_name"), "date_id")
    totals = months.groupBy(*MONTH).agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced_rows").alias("priced_rows"),
    )
    return finished_months(totals)


def month_totals(flat: DataFrame) -> DataFrame:
    """What ``finished_months`` needs, straight from flat sales; they may be a stream."""
    parts = calendar_parts(F.col("sale_date"))
    return flat.where("sale_date IS NOT NULL").groupBy(*(parts[name].alias(name) for name in MONTH)).agg(*_sales_measures())


def finished_months(totals: DataFrame) -> DataFrame:
    """The monthly report from the exact totals of each month."""
    rows = totals.select(
        "year_number",
        "month_number",
        "month_name",
        "orders_count",
        "total_quantity",
        F.col("revenue").cast("double").alias("total_revenue"),
        exact_mean(F.col("revenue"), F.col("priced_rows")).alias("avg_order_amount"),
    )
    return _typed(rows, REPORT_TIME_SALES)


def supplier_sales(star: Star, totals: DataFrame | None = None) -> DataFrame:
    """Per supplier; the mean product price weighs each sale row once, so the
    fact is reduced to products and prices are weighted by the product's row
    count."""
    totals = supplied_product_totals(star.fact) if totals is None else totals
    priced = totals.join(star.product.select("product_id", "product_price"), "product_id")
    price = F.col("product_price").cast("decimal(12,2)")
    per_supplier = priced.groupBy("supplier_id").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum(price.cast("decimal(38,2)") * F.col("orders_count")).alias("price_total"),
        F.sum(F.when(price.isNotNull(), F.col("orders_count"))).alias("priced_rows"),
    )
    rows = per_supplier.join(
        star.supplier.select("supplier_id", "supplier_name", "supplier_city", "supplier_country"), "supplier_id"
    ).select(
        "supplier_id",
        "supplier_name",
        "supplier_city",
        "supplier_country",
        "orders_count",
        "total_quantity",
        F.col("revenue").cast("double").alias("total_revenue"),
        exact_mean(F.col("price_total"), F.coalesce(F.col("priced_rows"), F.lit(0))).alias("avg_product_price"),
    )
    return _typed(rows, REPORT_SUPPLIER_SALES)


def rating_sales_correlation(star: Star, totals: DataFrame | None = None) -> DataFrame:
    """One row: Pearson correlation of (product_rating, sale_quantity) over
    the mart's sale rows with both values present; 0.0 when undefined."""
    totals = product_totals(star.fact) if totals is None else totals
    rated = totals.join(star.product.select("product_id", "product_rating"), "product_id").where(
        F.col("product_rating").isNotNull()
    )
    moments = rated.agg(
        *moment_sums(
            scaled_rating(F.col("product_rating")),
            F.col("quantity_rows"),
            F.col("total_quantity"),
            F.col("quantity_squares"),
        )
    )
    return correlation_from_moments(moments, "rating_sales_correlation")


def flat_sales_correlation(flat: DataFrame) -> DataFrame:
    """The same from the dated staging rows, which state the rating themselves."""
    quantity = F.col("sale_quantity").cast("long")
    per_rating = flat.where("sale_date IS NOT NULL AND product_rating IS NOT NULL").groupBy("product_rating").agg(
        F.count(quantity).alias("n"), F.sum(quantity).alias("total"), F.sum(quantity * quantity).alias("squares")
    )
    moments = per_rating.agg(*moment_sums(scaled_rating(F.col("product_rating")), *map(F.col, ("n", "total", "squares"))))
    return correlation_from_moments(moments, "rating_sales_correlation")


def product_quality(star: Star, totals: DataFrame | None = None) -> DataFrame:
    """Per product with the global correlation on every row; the correlation
    is a one-row scalar subquery, not a value collected to the driver."""
    totals = product_totals(star.fact) if totals is None else totals
    correlation = rating_sales_correlation(star, totals).scalar()
    product = star.product.select("product_id", "product_name", "product_category", "product_rating", "product_reviews")
    rows = totals.join(product, "product_id").select(
        "product_id",
        "product_name",
        "product_category",
        "product_rating",
        F.col("product_reviews").cast("long").alias("reviews_count"),
        "total_quantity",
        F.col("revenue").cast("double").alias("total_revenue"),
        correlation.alias("rating_sales_correlation"),
    )
    return _typed(rows, REPORT_PRODUCT_QUALITY)


def all_reports(star: Star, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six reports by table name; ``totals`` (``supplied_product_totals`` of the
    fact, ideally persisted) is shared by the product and supplier reports."""
    totals = supplied_product_totals(star.fact) if totals is None else totals
    return {
        REPORT_PRODUCT_SALES.name: product_sales(star, totals),
        REPORT_CUSTOMER_SALES.name: customer_sales(star),
        REPORT_TIME_SALES.name: time_sales(star),
        REPORT_STORE_SALES.name: store_sales(star),
        REPORT_SUPPLIER_SALES.name: supplier_sales(star, totals),
        REPORT_PRODUCT_QUALITY.name: product_quality(star, totals),
    }


#: The function that makes each report from a star.
REPORT_OF = {
    REPORT_PRODUCT_SALES.name: product_sales,
    REPORT_CUSTOMER_SALES.name: customer_sales,
    REPORT_TIME_SALES.name: time_sales,
    REPORT_STORE_SALES.name: store_sales,
    REPORT_SUPPLIER_SALES.name: supplier_sales,
    REPORT_PRODUCT_QUALITY.name: product_quality,
}
