"""Tables kept as committed versions, for merges without a table format.

Each write goes to a new folder ``<root>/v<number>-<token>``; it becomes the
table's current version only when a one-row entry naming it is appended to
``<root>/_log``. A writer that dies mid-write leaves a folder no log entry
names, which readers never see, so a version is present whole or not at
all. Nothing is overwritten in place and nothing is deleted; old versions
stay readable until an operator removes them. Where Delta Lake or Iceberg
is available, ``MERGE INTO`` on such a table replaces this layout.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version bigint, path string, committed_at timestamp, note string"


class VersionedTable:
    """A table under ``root`` whose current version is the last one logged."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def log_entries(self) -> list[tuple[int, str, str]]:
        """(version, path, note) of every committed version, oldest first."""
        log = self._log()
        if log is None:
            return []
        return [(r["version"], r["path"], r["note"])
                for r in log.orderBy("version").collect()]

    def current(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return row["v"]["version"], row["v"]["path"]

    def read(self) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else self.spark.read.parquet(cur[1])

    def commit(self, df: DataFrame, note: str = "") -> int:
        """Write ``df`` as the next version and log it; returns its number.

        The new version replaces the table as a whole.
        """
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._append_log(version, path, note)
        return version

    def append_log(self, version: int, path: str, note: str) -> None:
        """Log ``path`` as committed version ``version`` (one small file)."""
        self._append_log(version, path, note)

    def _append_log(self, version: int, path: str, note: str) -> None:
        # Made of literals, since rows given as Python objects start a Python worker.
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"), F.lit(note).alias("note"))
        entry.write.mode("append").parquet(self.log_path)
