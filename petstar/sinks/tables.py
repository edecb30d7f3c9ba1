"""A folder of Parquet tables with atomic replace and append.

Each write goes to a new version folder ``<root>/<table>/<number>-<kind>-<tag>``
and becomes visible only when Spark's job commit has written its ``_SUCCESS``
marker. Numbers rise with each version of a table. A reader sees the newest
committed replace and every committed append after it. So:

- a replace never shows a half-written table, and supersedes all that was there,
  output of streams included;
- a stopped run's partial folders (no marker) are never read;
- nothing is ever deleted: old versions stay until an operator removes them,
  and the library never removes a path it was given.

Paths go through the Hadoop file system API, so the root may be any
cluster-shared file system.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from petstar.session import new_run_folder

REPLACE = "r"
APPEND = "a"
BATCH = "b"
COMMIT_MARKER = "_SUCCESS"
VERSION = re.compile(r"[0-9]{12}-[rab]-.+")


class TableNotFound(LookupError):
    pass


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _versions(self, table: str) -> list[str]:
        """Version folder names of ``table``, committed or not, oldest first."""
        fs, p = self._fs_path(self.table_path(table))
        if not fs.exists(p):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
        return sorted(filter(VERSION.fullmatch, names))

    def _committed(self, table: str, version: str) -> bool:
        fs, p = self._fs_path(f"{self.table_path(table)}/{version}/{COMMIT_MARKER}")
        return fs.exists(p)

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure(self) -> None:
        """Create the store's folder (its namespace) if it is missing."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            fs.mkdirs(p)

    def tables(self) -> list[str]:
        """Names of the tables with committed content."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    def _new_version(self, table: str, kind: str, label: str = "") -> str:
        versions = self._versions(table)
        number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        return f"{self.table_path(table)}/{number:012d}-{kind}-{label}{uuid.uuid4().hex[:8]}"

    # -- public API ----------------------------------------------------------
    def current_paths(self, table: str) -> list[str]:
        found: dict[str, str] = {}
        for version in reversed(self._versions(table)):
            if self._committed(table, version):
                _, kind, tag = version.split("-", 2)
                # Of two attempts at one stream batch the first one counts.
                found[tag.rsplit("-", 1)[0] if kind == BATCH else version] = version
                if kind == REPLACE:
                    break
        return [f"{self.table_path(table)}/{version}" for version in sorted(found.values())]

    def exists(self, table: str) -> bool:
        return bool(self.current_paths(table))

    def read(self, table: str) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            raise TableNotFound(f"no committed table {table!r} under {self.root}")
        return self.spark.read.parquet(*paths)

    def replace(self, df: DataFrame, table: str, sort_key: Sequence[str] | None = None) -> str:
        """Write ``df`` as the new content of ``table``. With ``sort_key`` the
        rows are stored in ascending key order: range partitions in key order,
        each sorted, so part files read in name order give the sorted table."""
        path = self._new_version(table, REPLACE)
        self._write(df, path, sort_key)
        return path

    def append(self, df: DataFrame, table: str) -> str:
        path = self._new_version(table, APPEND)
        self._write(df, path, None)
        return path

    def append_batch(self, df: DataFrame, table: str, stream: str, batch_id: int) -> bool:
        """Append the output of a stream's batch exactly once. ``stream`` is an id
        that the stream keeps over restarts and shares with no other, as batch
        numbers begin anew with each stream. A replayed batch whose output is
        already committed is skipped."""
        label = f"{stream}-{batch_id}-"
        if any(v.split("-", 1)[1].startswith(f"{BATCH}-{label}") and self._committed(table, v) for v in self._versions(table)):
            return False
        self._write(df, self._new_version(table, BATCH, label), None)
        return True

    def create_empty(self, table: str, schema: T.StructType) -> str:
        """A committed, empty, typed table (replacing any previous content)."""
        empty = self.spark.createDataFrame([], schema)
        return self.replace(empty.coalesce(1), table)

    def _write(self, df: DataFrame, path: str, sort_key: Sequence[str] | None) -> None:
        if sort_key:
            df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
        df.write.mode("errorifexists").parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read again. Later steps
    start from its files, also after an executor is lost, and know its size."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
