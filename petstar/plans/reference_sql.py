"""Plain-SQL statements of what the queries return, for checking the Spark
jobs against an independent engine (DuckDB dialect, with the input tables
``staging_sales``, ``sales_csv_records`` and ``file_arrivals`` as views).

Each ``sql/<query>.sql`` holds the final SELECT of one query; ``star_base.sql``
holds the shared WITH list defining the flat rows, the star, the mart and the
reports, which every statement is prefixed with.
"""

from __future__ import annotations

from importlib import resources

BASE = "star_base"


def _text(name: str) -> str:
    return resources.files("petstar.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for entry in resources.files("petstar.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql") and entry.name != f"{BASE}.sql":
            names.append(entry.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    return _text(BASE).rstrip() + "\n" + _text(name)
