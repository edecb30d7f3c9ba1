"""Dimensions of the sales star.

A member of a hashed dimension is a distinct tuple of its natural columns; the
published key is the content hash of the tuple and the surrogate id numbers the
members 1..N in a declared order (two readable columns, then the key, nulls
last). One generic builder serves every dimension; the specs below are data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.calendar import calendar_parts
from petstar.functions.keys import content_key, member_hash, member_hash_names
from petstar.operators.numbering import dense_number


@dataclass(frozen=True)
class DimensionSpec:
    """``name`` (customer, ...), the natural columns in key order, and the
    order of the surrogate id. ``hashed`` dimensions carry a content key,
    which is appended to the id order as the tie-break."""

    name: str
    columns: tuple[str, ...]
    id_order: tuple[str, ...]
    hashed: bool = True

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"


CUSTOMER = DimensionSpec(
    "customer",
    (
        "sale_customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
    ),
    ("customer_email", "sale_customer_id"),
)
SELLER = DimensionSpec(
    "seller",
    (
        "sale_seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_email",
        "seller_country",
        "seller_postal_code",
    ),
    ("seller_email", "sale_seller_id"),
)
SUPPLIER_COLUMNS = (
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)
SUPPLIER = DimensionSpec("supplier", SUPPLIER_COLUMNS, ("supplier_name", "supplier_email"))
STORE = DimensionSpec(
    "store",
    (
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_country",
        "store_phone",
        "store_email",
    ),
    ("store_name", "store_city"),
)
PRODUCT = DimensionSpec(
    "product",
    (
        "sale_product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_quantity",
        "pet_category",
        "product_weight",
        "product_color",
        "product_size",
        "product_brand",
        "product_material",
        "product_description",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "product_expiry_date",
    )
    + SUPPLIER_COLUMNS,
    ("product_name", "sale_product_id"),
)
PRODUCT_CATEGORY = DimensionSpec(
    "product_category",
    ("product_category", "pet_category"),
    ("product_category", "pet_category"),
    hashed=False,
)

HASHED_DIMENSIONS = [CUSTOMER, SELLER, SUPPLIER, STORE, PRODUCT]
# Dimensions in the order the job writes them.
DIMENSIONS = [CUSTOMER, SELLER, SUPPLIER, STORE, PRODUCT_CATEGORY, PRODUCT]
BY_NAME = {d.name: d for d in DIMENSIONS}


def members(flat: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural tuples (null equals null, text exact). The partial
    aggregate collapses repeats map-side, so a hot member costs one row per
    map task in the shuffle."""
    return flat.select(*spec.columns).distinct()


def build_dimension(flat: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension table: key (hashed dimensions only), natural columns, id."""
    distinct = members(flat, spec)
    if not spec.hashed:
        return dense_number(distinct, spec.id, list(spec.id_order))
    keyed = distinct.select(content_key(spec.columns).alias(spec.key), *spec.columns)
    return dense_number(keyed, spec.id, [*spec.id_order, spec.key])


def date_dimension(flat: DataFrame) -> DataFrame:
    """One row per distinct non-null sale date with its calendar parts."""
    dates = flat.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    return dates.withColumns(calendar_parts(F.col("sale_date")))


def member_lookup(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(member hash, id) of every member, the join side of the fact."""
    return dim.select(*member_hash(spec.columns, spec.name), spec.id)


def shared_member_hashes(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Member hashes held by more than one member; empty unless the 128-bit
    hash collides. The fact uses an exact column join when it is not empty."""
    return member_lookup(dim, spec).groupBy(*member_hash_names(spec.name)).count().where("count > 1")

