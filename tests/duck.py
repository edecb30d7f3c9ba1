"""A DuckDB connection over a folder of input tables."""

from __future__ import annotations

import duckdb

INPUT_TABLES = ["staging_sales", "sales_csv_records", "file_arrivals", "sales_redeliveries", "customer_profiles"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
