"""Earlier and later deliveries of sales, and what the later ones change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.keys import member_hash, member_hash_names
from petstar.operators.checks import first_arrivals
from petstar.operators.numbering import dense_rank_desc


def files_since(arrivals: DataFrame, cut: str) -> DataFrame:
    """Files (``source_file``) that first arrived at the instant ``cut`` or later."""
    since = F.lit(cut).cast("timestamp")
    return first_arrivals(arrivals).where(F.col("first_arrival") >= since).select(F.col("file_name").alias("source_file"))


def rank_stability(sales: DataFrame, product: DataFrame, later: DataFrame) -> DataFrame:
    """Each sold product's quantity and rank without the files in ``later`` and
    with them. Both are null before if all of its sales came later."""
    marked = sales.join(later.withColumn("late", F.lit(True)), "source_file", "left")
    early = F.col("late").isNull()
    totals = marked.groupBy("product_id").agg(
        F.sum(F.when(early, F.col("sale_quantity"))).cast("long").alias("quantity_before"),
        F.sum("sale_quantity").cast("long").alias("quantity_after"),
        F.count_if(early).alias("early_sales"),
    )
    after = dense_rank_desc(totals, "quantity_after", "rank_after")
    before = dense_rank_desc(totals.where("early_sales > 0").select("product_id", "quantity_before"), "quantity_before", "rank_before")
    ranked = after.join(before.select("product_id", "rank_before"), "product_id", "left")
    return ranked.join(product.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "quantity_before", "quantity_after", "rank_before", "rank_after"
    )


def staging_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that a second delivery of the same files has more or fewer copies of than
    the first, with their copies in each. Both have the columns of staging; ``before``
    may hold other files as well, which don't count.

    Copies are first counted by a 128-bit hash of the whole row. Only the few rows whose
    counts differ are then compared column by column."""
    files = after.select("source_file").distinct()
    first = before.join(files, "source_file", "left_semi").select(*after.columns)
    columns = after.columns
    row = member_hash_names("row")

    def marked(rows: DataFrame, number: int) -> DataFrame:
        return rows.select("*", *member_hash(columns, "row"), F.lit(number).alias("delivery"))

    both = marked(first, 1).unionByName(marked(after, 2))
    copies = [F.count_if(F.col("delivery") == number).alias(name) for number, name in ((1, "copies_before"), (2, "copies_after"))]
    changed = F.col("copies_before") != F.col("copies_after")
    hashes = both.groupBy(*row).agg(*copies).where(changed).select(*row)
    return both.join(hashes, row, "left_semi").groupBy(*columns).agg(*copies).where(changed)


def monthly_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue of each month in two monthly reports; a month that one of them
    lacks has no orders and null revenue there."""
    month = ["year_number", "month_number"]
    sides = [
        report.select(*month, F.col("orders_count").alias(f"orders_{when}"), F.col("total_revenue").alias(f"revenue_{when}"))
        for report, when in ((before, "before"), (after, "after"))
    ]
    orders = [F.coalesce(f"orders_{when}", F.lit(0)).alias(f"orders_{when}") for when in ("before", "after")]
    return sides[0].join(sides[1], month, "full").select(*month, *orders, "revenue_before", "revenue_after")
