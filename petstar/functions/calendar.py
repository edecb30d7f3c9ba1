"""Calendar parts of a date, all computed by JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(date: Column) -> Column:
    """Smart key ``yyyymmdd`` as an integer (2024-01-07 -> 20240107)."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_name(date: Column) -> Column:
    """Full English month name; ``MMMM`` is locale-independent in Spark (US)."""
    return F.date_format(date, "MMMM")


def calendar_parts(date: Column) -> dict[str, Column]:
    return {
        "date_id": date_id(date),
        "year_number": F.year(date).cast("int"),
        "month_number": F.month(date).cast("int"),
        "month_name": month_name(date),
        "day_of_month": F.dayofmonth(date).cast("int"),
        "day_of_week": F.dayofweek(date).cast("int"),
    }


def date_of(date_id: Column) -> Column:
    """The date of a smart key."""
    return F.make_date((date_id / 10000).cast("int"), (date_id / 100).cast("int") % 100, date_id % 100)
