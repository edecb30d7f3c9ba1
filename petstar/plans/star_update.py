"""Adding newly delivered files to a stored star, and replacing files by corrected ones.

What is stored stays as it is, ids included. Members that are new to a dimension
are numbered after its highest id and new sales after the highest sale id. The
fact itself tells which files it holds, and it is appended to in one step after the
dimensions. So an update that stopped can be repeated, and one that is repeated
adds nothing.

A file that is delivered again replaces all of its sales. Its members keep their ids, and
its sales get new ones, unless they are the same as those stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.keys import member_hash
from petstar.operators.dimensions import DIMENSIONS, DimensionSpec, build_dimension, date_dimension, shared_member_hashes
from petstar.operators.fact import build_fact, fact_rows, number_sales
from petstar.operators.mart import Star
from petstar.plans.star_job import read_star, write_reports
from petstar.schemas import FACT_COLUMNS
from petstar.sinks.tables import TableStore, written


def _after(rows: DataFrame, stored: DataFrame, number: str) -> DataFrame:
    """``rows``, numbered from 1, with numbers that go on after those stored."""
    highest = stored.agg(F.coalesce(F.max(number), F.lit(0))).first()[0]
    return rows.withColumn(number, F.col(number) + F.lit(highest).cast("long"))


def _add_members(flat: DataFrame, spec: DimensionSpec, store: TableStore) -> None:
    dim = store.read(spec.table)
    new = flat.select(*spec.columns).subtract(dim.select(*spec.columns))
    store.append(_after(build_dimension(new, spec), dim, spec.id), spec.table)


def _with_members_of(flat: DataFrame, store: TableStore) -> tuple[dict[str, DataFrame], list[str]]:
    """The stored dimensions after adding the members and dates of ``flat``, and the
    names of those that have to be joined by their columns."""
    for spec in DIMENSIONS:
        _add_members(flat, spec, store)
    dates, stored_dates = date_dimension(flat), store.read("dim_date")
    store.append(dates.join(stored_dates, "date_id", "left_anti").select(*stored_dates.columns), "dim_date")
    dims = {spec.name: store.read(spec.table) for spec in DIMENSIONS}
    return dims, [s.name for s in DIMENSIONS if s.hashed and not shared_member_hashes(dims[s.name], s).isEmpty()]


def add_deliveries(flat: DataFrame, store: TableStore) -> Star:
    """Add the rows of files that the stored fact doesn't hold yet, and replace the
    six reports. A file is delivered whole: later rows of a file that is there
    already are not added."""
    known = store.read("fact_sales").select("source_file").distinct()
    new = flat.join(known, "source_file", "left_anti")
    dims, exact = _with_members_of(new, store)
    store.append(_after(build_fact(new, dims, exact), store.read("fact_sales"), "sale_id"), "fact_sales")
    star = read_star(store)
    write_reports(star, store)
    return star


def _contents(sales: DataFrame, *more: Column) -> DataFrame:
    """One row for each file that tells whether its sales are the same, in any order,
    with ``more`` totals of them."""
    columns = [c for c in FACT_COLUMNS if c != "sale_id"]
    sums = [F.sum(hashed.cast("decimal(38,0)")).alias(f"sum_{n}") for n, hashed in enumerate(member_hash(columns, "sale"))]
    return sales.groupBy("source_file").agg(F.struct(F.count("*").alias("sales"), *sums).alias("content"), *more)


def replace_deliveries(flat: DataFrame, store: TableStore) -> Star:
    """Replace the files in ``flat`` whole, add those not known so far, and replace the
    six reports. Files whose stored sales are the same already are left alone, so that
    doing it again changes nothing."""
    dims, exact = _with_members_of(flat, store)
    fact = store.read("fact_sales")
    stored = written(_contents(fact, F.max("sale_id").alias("sale_id")), "stored-files")
    delivered = written(fact_rows(flat, dims, exact), "delivered-sales")
    before = stored.select("source_file", F.col("content").alias("stored"))
    files = flat.select("source_file").distinct().join(_contents(delivered), "source_file", "left").join(before, "source_file", "left")
    changed = written(files.where(~F.col("content").eqNullSafe(F.col("stored"))).select("source_file"), "changed-files")
    if not changed.isEmpty():
        new = number_sales(delivered.join(changed, "source_file", "left_semi"))
        kept = fact.join(changed, "source_file", "left_anti")
        store.replace(kept.unionByName(_after(new, stored, "sale_id")), "fact_sales")
    star = read_star(store)
    write_reports(star, store)
    return star
