"""Writing star tables and reports to relational or analytical databases.

``replace_table`` empties and refills a table in one job (``truncate`` keeps
the table's declared types and keys where the database supports it);
``append_table`` adds rows. Each partition writes over its own connection in
batches, so the write width is the frame's partition count, capped by
``max_connections`` to spare the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str], max_connections: int = 32, batch_size: int = 10000) -> None:
    props = {**properties, "truncate": "true", "batchsize": str(batch_size), "numPartitions": str(max_connections)}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str], max_connections: int = 32, batch_size: int = 10000) -> None:
    props = {**properties, "batchsize": str(batch_size), "numPartitions": str(max_connections)}
    df.write.jdbc(url, table, mode="append", properties=props)
