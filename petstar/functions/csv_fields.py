"""CSV record splitting and typed field conversion, all as Column expressions.

A record is split with Spark's own CSV parser (``from_csv``) using RFC 4180
quoting: doubled quotes inside a quoted field stand for one quote, a quoted
field may hold commas and line breaks, an unquoted empty field is null and a
quoted empty field is the empty string.

Each text field is then converted to its staging type. A field "does not
parse" when it is present but its conversion gives null. Numbers are digits with
an optional minus sign, without spaces; decimals must be held by the column as they
are, so that none is rounded. Dates are month-first ``M/d/yyyy`` or ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petstar.schemas import CSV_COLUMNS, STAGING_COLUMNS

# A text that no real field is; unquoted empty fields become it and then null,
# while a quoted empty field stays the empty string.
NULL_MARKER = "\u0001\u0002 no field \u0002\u0001"
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Extra trailing column: filled only when a record has more than 50 fields.
OVERFLOW = "__overflow"
RAW_SCHEMA = ", ".join([f"`{c}` string" for c in CSV_COLUMNS] + [f"`{OVERFLOW}` string"])

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?(?:[0-9]+(?:\.[0-9]{0,%d}0*)?|\.[0-9]{1,%d}0*)\z"
DATE_FORMATS = {r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "M/d/yyyy", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd"}

STAGING_TYPES = dict(STAGING_COLUMNS)


def split_record(record: Column) -> Column:
    """A record's text -> struct of its 50 raw text fields (+ overflow)."""
    return F.from_csv(record, RAW_SCHEMA, CSV_OPTIONS)


def field_count(record: Column) -> Column:
    """How many whole fields a record has: the commas outside of quotes, and one
    unless the last field's quote is never closed."""
    plain = F.regexp_replace(record, '"[^"]*"', "")
    before_quote = F.size(F.split(F.substring_index(plain, '"', 1), ",")) - 1
    closed = F.size(F.split(plain, ","))
    return F.when(plain.contains('"'), F.least(before_quote, F.lit(len(CSV_COLUMNS) - 1))).otherwise(closed)


def convert(raw: Column, data_type: T.DataType) -> Column:
    """Text -> staging type; null when absent or when it does not parse."""
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.IntegerType):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("int"))
    if isinstance(data_type, T.DecimalType):
        return F.when(raw.rlike(DECIMAL_TEXT % (data_type.scale, data_type.scale)), raw.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.coalesce(*[F.when(raw.rlike(text), F.try_to_date(raw, date)) for text, date in DATE_FORMATS.items()])
    raise TypeError(f"no conversion for {data_type}")


def typed_fields(raw_struct: str) -> list[Column]:
    """The 50 converted staging columns from a struct column of raw fields."""
    return [convert(F.col(f"{raw_struct}.`{c}`"), STAGING_TYPES[c]).alias(c) for c in CSV_COLUMNS]


def first_failure(raw_struct: str, fields: str) -> tuple[Column, Column]:
    """(column name, raw text) of the first field, in header order, that is
    present but does not parse; both null when the record is clean. A record
    that ends early, by its number of fields, fails on its first missing column
    without text. One that goes on fails on the last column, with what follows."""
    names, values = [], []
    for c in CSV_COLUMNS:
        raw = F.col(f"{raw_struct}.`{c}`")
        data_type = STAGING_TYPES[c]
        if isinstance(data_type, T.StringType):
            continue
        failed = raw.isNotNull() & convert(raw, data_type).isNull()
        names.append(F.when(failed, F.lit(c)))
        values.append(F.when(failed, raw))
    extra = F.col(f"{raw_struct}.`{OVERFLOW}`")
    count, columns = F.col(fields), F.array(*map(F.lit, CSV_COLUMNS))
    names.append(F.when(count < len(CSV_COLUMNS), F.get(columns, count)))
    names.append(F.when(count > len(CSV_COLUMNS), F.lit(CSV_COLUMNS[-1])))
    values.append(F.when(count > len(CSV_COLUMNS), F.coalesce(extra, F.lit(""))))
    return F.coalesce(*names), F.coalesce(*values)
