"""Declared schemas of the staging table, the star tables and the six reports.

Everything downstream is typed against these declarations; nothing is inferred
from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(3, 1)

# The 51 staging columns in staging order with their declared types.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", STRING),
    ("id", INT),
    ("customer_first_name", STRING),
    ("customer_last_name", STRING),
    ("customer_age", INT),
    ("customer_email", STRING),
    ("customer_country", STRING),
    ("customer_postal_code", STRING),
    ("customer_pet_type", STRING),
    ("customer_pet_name", STRING),
    ("customer_pet_breed", STRING),
    ("seller_first_name", STRING),
    ("seller_last_name", STRING),
    ("seller_email", STRING),
    ("seller_country", STRING),
    ("seller_postal_code", STRING),
    ("product_name", STRING),
    ("product_category", STRING),
    ("product_price", MONEY),
    ("product_quantity", INT),
    ("sale_date", DATE),
    ("sale_customer_id", INT),
    ("sale_seller_id", INT),
    ("sale_product_id", INT),
    ("sale_quantity", INT),
    ("sale_total_price", MONEY),
    ("store_name", STRING),
    ("store_location", STRING),
    ("store_city", STRING),
    ("store_state", STRING),
    ("store_country", STRING),
    ("store_phone", STRING),
    ("store_email", STRING),
    ("pet_category", STRING),
    ("product_weight", MONEY),
    ("product_color", STRING),
    ("product_size", STRING),
    ("product_brand", STRING),
    ("product_material", STRING),
    ("product_description", STRING),
    ("product_rating", RATING),
    ("product_reviews", INT),
    ("product_release_date", DATE),
    ("product_expiry_date", DATE),
    ("supplier_name", STRING),
    ("supplier_contact", STRING),
    ("supplier_email", STRING),
    ("supplier_phone", STRING),
    ("supplier_address", STRING),
    ("supplier_city", STRING),
    ("supplier_country", STRING),
]

STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]
# Columns of a delivered CSV file: every staging column except the provenance.
CSV_COLUMNS = STAGING_NAMES[1:]
STAGING_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable=(n != "source_file")) for n, t in STAGING_COLUMNS]
)

# Columns the job reads as double although staged as decimals.
DOUBLE_COLUMNS = ["product_price", "sale_total_price", "product_weight", "product_rating"]
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

FLAT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, DOUBLE if f.name in DOUBLE_COLUMNS else f.dataType, f.nullable)
        for f in STAGING_SCHEMA.fields
    ]
)


def struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


@dataclass(frozen=True)
class ReportSpec:
    """A report table: typed columns, the columns that must never be null and
    the storage sort key."""

    name: str
    columns: list[tuple[str, T.DataType]]
    required: list[str]
    sort_key: list[str]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, t, n not in self.required) for n, t in self.columns]
        )

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


REPORT_PRODUCT_SALES = ReportSpec(
    "report_product_sales",
    [
        ("product_id", LONG),
        ("product_name", STRING),
        ("product_category", STRING),
        ("total_quantity", LONG),
        ("total_revenue", DOUBLE),
        ("sales_count", LONG),
        ("avg_rating", DOUBLE),
        ("reviews_count", LONG),
        ("sales_rank", INT),
    ],
    ["product_id", "product_name", "total_quantity", "total_revenue", "sales_count", "sales_rank"],
    ["sales_rank", "product_id"],
)

REPORT_CUSTOMER_SALES = ReportSpec(
    "report_customer_sales",
    [
        ("customer_id", LONG),
        ("customer_first_name", STRING),
        ("customer_last_name", STRING),
        ("customer_email", STRING),
        ("customer_country", STRING),
        ("orders_count", LONG),
        ("total_quantity", LONG),
        ("total_spent", DOUBLE),
        ("avg_order_amount", DOUBLE),
    ],
    ["customer_id", "orders_count", "total_quantity", "total_spent", "avg_order_amount"],
    ["total_spent", "customer_id"],
)

REPORT_TIME_SALES = ReportSpec(
    "report_time_sales",
    [
        ("year_number", INT),
        ("month_number", INT),
        ("month_name", STRING),
        ("orders_count", LONG),
        ("total_quantity", LONG),
        ("total_revenue", DOUBLE),
        ("avg_order_amount", DOUBLE),
    ],
    [
        "year_number",
        "month_number",
        "month_name",
        "orders_count",
        "total_quantity",
        "total_revenue",
        "avg_order_amount",
    ],
    ["year_number", "month_number"],
)

REPORT_STORE_SALES = ReportSpec(
    "report_store_sales",
    [
        ("store_id", LONG),
        ("store_name", STRING),
        ("store_city", STRING),
        ("store_state", STRING),
        ("store_country", STRING),
        ("orders_count", LONG),
        ("total_quantity", LONG),
        ("total_revenue", DOUBLE),
        ("avg_order_amount", DOUBLE),
    ],
    ["store_id", "orders_count", "total_quantity", "total_revenue", "avg_order_amount"],
    ["total_revenue", "store_id"],
)

REPORT_SUPPLIER_SALES = ReportSpec(
    "report_supplier_sales",
    [
        ("supplier_id", LONG),
        ("supplier_name", STRING),
        ("supplier_city", STRING),
        ("supplier_country", STRING),
        ("orders_count", LONG),
        ("total_quantity", LONG),
        ("total_revenue", DOUBLE),
        ("avg_product_price", DOUBLE),
    ],
    ["supplier_id", "orders_count", "total_quantity", "total_revenue", "avg_product_price"],
    ["total_revenue", "supplier_id"],
)

REPORT_PRODUCT_QUALITY = ReportSpec(
    "report_product_quality",
    [
        ("product_id", LONG),
        ("product_name", STRING),
        ("product_category", STRING),
        ("product_rating", DOUBLE),
        ("reviews_count", LONG),
        ("total_quantity", LONG),
        ("total_revenue", DOUBLE),
        ("rating_sales_correlation", DOUBLE),
    ],
    [
        "product_id",
        "product_name",
        "total_quantity",
        "total_revenue",
        "rating_sales_correlation",
    ],
    ["product_id"],
)

REPORTS: list[ReportSpec] = [
    REPORT_PRODUCT_SALES,
    REPORT_CUSTOMER_SALES,
    REPORT_TIME_SALES,
    REPORT_STORE_SALES,
    REPORT_SUPPLIER_SALES,
    REPORT_PRODUCT_QUALITY,
]
REPORT_BY_NAME = {r.name: r for r in REPORTS}

MART_COLUMNS = [
    "sale_id",
    "source_file",
    "source_row_id",
    "sale_quantity",
    "sale_total_price",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "product_rating",
    "product_reviews",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
    "store_id",
    "store_name",
    "store_city",
    "store_state",
    "store_country",
    "supplier_id",
    "supplier_name",
    "supplier_city",
    "supplier_country",
    "year_number",
    "month_number",
    "month_name",
]

FACT_COLUMNS = [
    "source_file",
    "source_row_id",
    "date_id",
    "customer_id",
    "seller_id",
    "supplier_id",
    "store_id",
    "product_id",
    "sale_quantity",
    "sale_total_price",
    "sale_id",
]
