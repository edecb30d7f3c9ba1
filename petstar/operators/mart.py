"""The wide sales mart: each fact row with its product, customer, store,
supplier and calendar attributes (the seller is not part of it)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from petstar.schemas import MART_COLUMNS


@dataclass
class Star:
    """The star tables as DataFrames (built in the run, or read as stored)."""

    fact: DataFrame
    customer: DataFrame | None = None
    seller: DataFrame | None = None
    supplier: DataFrame | None = None
    store: DataFrame | None = None
    product_category: DataFrame | None = None
    product: DataFrame | None = None
    date: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customer,
            "dim_seller": self.seller,
            "dim_supplier": self.supplier,
            "dim_store": self.store,
            "dim_product_category": self.product_category,
            "dim_product": self.product,
            "dim_date": self.date,
            "fact_sales": self.fact,
        }


def build_mart(star: Star) -> DataFrame:
    """Inner joins of the fact to five dimensions on their ids; each dimension
    contributes only the columns the mart shows, so the broadcast or shuffled
    side stays narrow."""
    fact = star.fact.select(
        "sale_id",
        "source_file",
        "source_row_id",
        "sale_quantity",
        "sale_total_price",
        "product_id",
        "customer_id",
        "store_id",
        "supplier_id",
        "date_id",
    )
    product = star.product.select(
        "product_id", "product_name", "product_category", "product_price", "product_rating", "product_reviews"
    )
    customer = star.customer.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_country"
    )
    store = star.store.select("store_id", "store_name", "store_city", "store_state", "store_country")
    supplier = star.supplier.select("supplier_id", "supplier_name", "supplier_city", "supplier_country")
    date = star.date.select("date_id", "year_number", "month_number", "month_name")
    mart = (
        fact.join(product, "product_id")
        .join(customer, "customer_id")
        .join(store, "store_id")
        .join(supplier, "supplier_id")
        .join(date, "date_id")
    )
    return mart.select(*MART_COLUMNS)
