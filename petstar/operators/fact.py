"""The sales fact: one row per dated staged sale with its members' ids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.calendar import date_id
from petstar.functions.keys import member_hash, member_hash_names
from petstar.operators.dimensions import HASHED_DIMENSIONS, DimensionSpec, member_lookup
from petstar.operators.numbering import dense_number
from petstar.schemas import FACT_COLUMNS

MEASURES = ["sale_quantity", "sale_total_price"]


def _attach_id(rows: DataFrame, dim: DataFrame, spec: DimensionSpec, exact: bool) -> DataFrame:
    if exact:
        # Exact path: null-safe equality on every natural column.
        side = dim.select(*[F.col(c).alias(f"__d_{c}") for c in spec.columns], spec.id)
        cond = None
        for c in spec.columns:
            term = rows[c].eqNullSafe(side[f"__d_{c}"])
            cond = term if cond is None else cond & term
        joined = rows.join(side, cond)
        return joined.drop(*[f"__d_{c}" for c in spec.columns])
    hashes = member_hash_names(spec.name)
    return rows.join(member_lookup(dim, spec), hashes).drop(*hashes)


def fact_rows(
    flat: DataFrame,
    dims: Mapping[str, DataFrame],
    exact_dimensions: Iterable[str] = (),
) -> DataFrame:
    """Fact rows from typed staging rows and the built dimensions.

    Each row is joined to each hashed dimension on the 128-bit member hash of
    its own natural columns (16 bytes per join instead of the tuple or the
    64-character key); dimensions named in ``exact_dimensions`` (those whose
    member hashes are not unique) are joined on their columns instead. Every
    row gets exactly one id per dimension. ``date_id`` is the calendar smart
    key of the date, so undated rows leave here. ``sale_id`` numbers rows by
    ``source_file``, then ``source_row_id`` with nulls first, then the other
    fact columns.
    """
    exact = set(exact_dimensions)
    specs = [spec for spec in HASHED_DIMENSIONS if spec.name in dims]
    passthrough = []
    for spec in specs:
        if spec.name in exact:
            passthrough.extend(c for c in spec.columns if c not in passthrough)
    hash_cols = []
    for spec in specs:
        if spec.name not in exact:
            hash_cols.extend(member_hash(spec.columns, spec.name))
    rows = flat.where(F.col("sale_date").isNotNull()).select(
        "source_file",
        F.col("id").alias("source_row_id"),
        date_id(F.col("sale_date")).alias("date_id"),
        *hash_cols,
        *passthrough,
        F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("double").alias("sale_total_price"),
    )
    for spec in specs:
        rows = _attach_id(rows, dims[spec.name], spec, spec.name in exact)
    return rows


def number_sales(rows: DataFrame) -> DataFrame:
    """The rows of ``fact_rows`` with all dimensions, numbered. ``sale_id`` numbers rows
    by ``source_file``, then ``source_row_id`` with nulls first, then the other
    fact columns."""
    rows = rows.select(*[c for c in FACT_COLUMNS if c != "sale_id"])
    # Rows equal in file and row number are ordered by their other columns,
    # so the numbering is reproducible; identical rows are interchangeable.
    tie_break = [F.col(c).asc_nulls_last() for c in FACT_COLUMNS[2:-1]]
    return dense_number(
        rows,
        "sale_id",
        [F.col("source_file").asc_nulls_last(), F.col("source_row_id").asc_nulls_first(), *tie_break],
    ).select(*FACT_COLUMNS)


def build_fact(
    flat: DataFrame,
    dims: Mapping[str, DataFrame],
    exact_dimensions: Iterable[str] = (),
) -> DataFrame:
    """``fact_rows`` with all dimensions, numbered by ``number_sales``."""
    return number_sales(fact_rows(flat, dims, exact_dimensions))
