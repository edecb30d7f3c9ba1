"""Data-quality checks and audits of the staging table, the star and reports.

Each check is a DataFrame (lazy, distributed). Checks over large tables first
reduce them with partial aggregates (per id, per file, per member) and only
then join or compare, so a hot key never crosses the network as more than one
row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.functions.keys import member_hash, member_hash_names
from petstar.functions.money import TOTAL, exact_sum
from petstar.operators.dimensions import CUSTOMER, HASHED_DIMENSIONS, PRODUCT, SELLER, DimensionSpec
from petstar.operators.mart import Star
from petstar.schemas import STAGING_COLUMNS, STAGING_NAMES, ReportSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _count_nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


# -- staging ------------------------------------------------------------------

def staging_schema_check(staging: DataFrame) -> DataFrame:
    """One row per declared staging column: declared and found type, null
    count and whether it conforms (``source_file`` must also have no nulls).
    Null counts of all present columns come from one scan."""
    spark: SparkSession = staging.sparkSession
    found = {f.name: f.dataType.simpleString() for f in staging.schema.fields}
    present = [n for n, _ in STAGING_COLUMNS if n in found]
    declared = spark.createDataFrame(
        [(i + 1, n, t.simpleString(), found.get(n)) for i, (n, t) in enumerate(STAGING_COLUMNS)],
        "position int, column_name string, declared_type string, found_type string",
    )
    if present:
        stack_args = ", ".join(f"'{n}', `__nulls_{n}`" for n in present)
        nulls = staging.agg(*[_count_nulls(n).alias(f"__nulls_{n}") for n in present]).selectExpr(
            f"stack({len(present)}, {stack_args}) as (column_name, null_count)"
        )
    else:
        nulls = spark.createDataFrame([], "column_name string, null_count bigint")
    checked = declared.join(nulls, "column_name", "left")
    ok = F.coalesce(
        (F.col("found_type") == F.col("declared_type"))
        & ((F.col("column_name") != "source_file") | (F.col("null_count") == 0)),
        F.lit(False),
    )
    return checked.select("position", "column_name", "declared_type", "found_type", "null_count", ok.alias("ok"))


def staging_repeated_rows(staging: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all 51 columns and repeats. Copies
    are collapsed map-side by the partial aggregate."""
    per_row = staging.groupBy(*STAGING_NAMES).count()
    return per_row.groupBy("source_file").agg(
        F.sum("count").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def undated_sales_rows(flat: DataFrame) -> DataFrame:
    """Per file: staged sales without a sale date, with quantity and amount."""
    return (
        flat.where(F.col("sale_date").isNull())
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("undated_rows"),
            F.sum("sale_quantity").cast("long").alias("undated_quantity"),
            exact_sum(F.col("sale_total_price")).cast("double").alias("undated_amount"),
        )
    )


def _utc_date(ts: Column, session_time_zone: str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))


def late_sales_rows(staging: DataFrame, arrivals: DataFrame, days: int = 45) -> DataFrame:
    """Per file: sales dated more than ``days`` days before the UTC date of
    the file's first arrival. Files never announced are skipped."""
    tz = staging.sparkSession.conf.get("spark.sql.session.timeZone")
    first = first_arrivals(arrivals).withColumnRenamed("file_name", "source_file")
    dated = staging.select("source_file", "sale_date").where(F.col("sale_date").isNotNull())
    late = dated.join(first, "source_file").where(
        F.datediff(_utc_date(F.col("first_arrival"), tz), F.col("sale_date")) > days
    )
    return late.groupBy("source_file", "first_arrival").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("sale_date").alias("oldest_sale_date"),
        F.countDistinct(F.year("sale_date"), F.month("sale_date")).alias("late_months"),
    )


def file_delivery_audit(staging: DataFrame, records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per file name seen anywhere: rows loaded (staged rows plus data records),
    manifest deliveries, the declared count of the latest delivery and a
    status. Each source is reduced to one row per file, then the three are
    stacked and combined; no join of large inputs."""
    staged = staging.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded"))
    recs = (
        records.where(F.col("record_no") > 0)
        .dropDuplicates(["file_name", "record_no"])
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    manifest = (
        arrivals.dropDuplicates(["file_name", "delivery_no"])
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max_by("declared_rows", "delivery_no").alias("declared_rows"),
        )
    )
    def part(df: DataFrame, loaded: Column, deliveries: Column, declared: Column, announced: bool) -> DataFrame:
        return df.select(
            "file_name",
            loaded.cast("long").alias("loaded"),
            deliveries.cast("long").alias("deliveries"),
            declared.cast("long").alias("declared_rows"),
            F.lit(announced).alias("announced"),
        )

    null = F.lit(None)
    stacked = _union(
        [
            part(staged, F.col("loaded"), F.lit(0), null, False),
            part(recs, F.col("loaded"), F.lit(0), null, False),
            part(manifest, F.lit(0), F.col("deliveries"), F.col("declared_rows"), True),
        ]
    )
    combined = stacked.groupBy("file_name").agg(
        F.sum("loaded").alias("loaded_rows"),
        F.sum("deliveries").alias("deliveries"),
        F.max("declared_rows").alias("declared_rows"),
        F.max("announced").alias("announced"),
    )
    status = (
        F.when(~F.col("announced"), "unannounced")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("loaded_rows"), "ok")
        .otherwise("mismatch")
    )
    return combined.select("file_name", "loaded_rows", "deliveries", "declared_rows", status.alias("status"))


# -- dimensions ----------------------------------------------------------------

def key_uniqueness(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members, distinct keys and keys held by more than one member."""
    per_key = dim.groupBy(spec.key).count()
    return per_key.agg(
        F.lit(spec.name).alias("dimension"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("members"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("count") > 1).alias("shared_keys"),
    )


def key_collision_members(dim: DataFrame, flat: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members whose key is shared with another member, with the number of
    staged rows carrying exactly that member's tuple."""
    shared = dim.groupBy(spec.key).count().where("count > 1").select(spec.key)
    collided = dim.join(shared, spec.key, "left_semi").select(
        spec.id, spec.key, *member_hash(spec.columns, spec.name)
    )
    hashes = member_hash_names(spec.name)
    row_counts = (
        flat.select(*member_hash(spec.columns, spec.name))
        .join(collided.select(*hashes), hashes, "left_semi")
        .groupBy(*hashes)
        .count()
    )
    return collided.join(row_counts, hashes, "left").select(
        F.lit(spec.name).alias("dimension"),
        F.col(spec.id).alias("member_id"),
        F.col(spec.key).alias("member_key"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"),
    )


NATURAL_IDS = [(CUSTOMER, "sale_customer_id"), (SELLER, "sale_seller_id"), (PRODUCT, "sale_product_id")]


def natural_id_conflicts(flat: DataFrame) -> DataFrame:
    """Sender ids standing for more than one member of their dimension."""
    parts = []
    for spec, sender in NATURAL_IDS:
        per_member = flat.where(F.col(sender).isNotNull()).groupBy(*spec.columns).count()
        per_id = per_member.groupBy(sender).agg(
            F.count(F.lit(1)).alias("members"), F.sum("count").cast("long").alias("rows")
        )
        parts.append(
            per_id.where(F.col("members") > 1).select(
                F.lit(spec.name).alias("entity"),
                F.col(sender).alias("sender_id"),
                "members",
                "rows",
            )
        )
    return _union(parts)


# -- star ----------------------------------------------------------------------

FACT_IDS = [
    ("customer_id", "customer"),
    ("seller_id", "seller"),
    ("supplier_id", "supplier"),
    ("store_id", "store"),
    ("product_id", "product"),
    ("date_id", "date"),
]


def fact_orphan_check(star: Star) -> DataFrame:
    """Per fact id column: fact rows, rows whose id names no member, null ids.
    The fact is first reduced to one row per id value."""
    parts = []
    for column, dim_name in FACT_IDS:
        dim = getattr(star, dim_name).select(column).distinct()
        per_id = star.fact.groupBy(column).count()
        marked = per_id.join(dim.withColumn("__known", F.lit(True)), column, "left")
        parts.append(
            marked.agg(
                F.lit(column).alias("id_column"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("fact_rows"),
                F.coalesce(
                    F.sum(F.when(F.col(column).isNotNull() & F.col("__known").isNull(), F.col("count"))),
                    F.lit(0),
                ).cast("long").alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("count"))), F.lit(0)).cast("long").alias("null_ids"),
            )
        )
    return _union(parts)


NUMBERED = [
    ("dim_customer", "customer", "customer_id"),
    ("dim_seller", "seller", "seller_id"),
    ("dim_supplier", "supplier", "supplier_id"),
    ("dim_store", "store", "store_id"),
    ("dim_product_category", "product_category", "product_category_id"),
    ("dim_product", "product", "product_id"),
    ("fact_sales", "fact", "sale_id"),
]


def surrogate_id_check(star: Star) -> DataFrame:
    """Per numbered table: rows, smallest and largest id, distinct ids."""
    parts = []
    for table, attr, column in NUMBERED:
        df = getattr(star, attr)
        parts.append(
            df.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.min(column).cast("long").alias("min_id"),
                F.max(column).cast("long").alias("max_id"),
                F.countDistinct(column).alias("distinct_ids"),
            )
        )
    out = _union(parts)
    empty = F.col("rows") == 0
    return out.select(
        "table_name",
        "rows",
        "min_id",
        "max_id",
        F.when(~empty, F.col("distinct_ids")).cast("long").alias("distinct_ids"),
    )


# -- reports -------------------------------------------------------------------

def contract_violations(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """One row: null cells in the report's required columns and rows with at
    least one."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
    cells = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), 1).otherwise(0) for c in spec.required])
    return report.agg(
        F.lit(spec.name).alias("report_name"),
        F.coalesce(F.sum(cells), F.lit(0)).cast("long").alias("null_cells"),
        F.count_if(any_null).alias("bad_rows"),
    )


def _money_total(c: str) -> Column:
    """Exact sum of a double column holding two-decimal amounts, as double."""
    return F.sum(F.col(c).cast(TOTAL)).cast("double")


def totals_reconciliation(star: Star, reports: dict[str, DataFrame]) -> DataFrame:
    """Sale rows, quantity and revenue of the fact and of each sales report."""
    fact = star.fact
    parts = [
        fact.agg(
            F.lit("fact_sales").alias("table_name"),
            F.count(F.lit(1)).alias("sale_rows"),
            F.sum("sale_quantity").cast("long").alias("total_quantity"),
            _money_total("sale_total_price").alias("total_revenue"),
        )
    ]
    row_columns = {
        "report_product_sales": ("sales_count", "total_revenue"),
        "report_customer_sales": ("orders_count", "total_spent"),
        "report_time_sales": ("orders_count", "total_revenue"),
        "report_store_sales": ("orders_count", "total_revenue"),
        "report_supplier_sales": ("orders_count", "total_revenue"),
    }
    for name, (rows_col, revenue_col) in row_columns.items():
        parts.append(
            reports[name].agg(
                F.lit(name).alias("table_name"),
                F.sum(rows_col).cast("long").alias("sale_rows"),
                F.sum("total_quantity").cast("long").alias("total_quantity"),
                _money_total(revenue_col).alias("total_revenue"),
            )
        )
    quality = reports["report_product_quality"]
    fact_rows = fact.groupBy("product_id").count().join(quality.select("product_id"), "product_id", "left_semi")
    quality_totals = quality.agg(
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        _money_total("total_revenue").alias("total_revenue"),
    )
    quality_rows = fact_rows.agg(F.sum("count").cast("long").alias("sale_rows"))
    parts.append(
        quality_totals.select(
            F.lit("report_product_quality").alias("table_name"),
            quality_rows.scalar().alias("sale_rows"),
            "total_quantity",
            "total_revenue",
        )
    )
    return _union(parts)


def key_checks(dims: dict[str, DataFrame]) -> DataFrame:
    return _union([key_uniqueness(dims[spec.name], spec) for spec in HASHED_DIMENSIONS])
