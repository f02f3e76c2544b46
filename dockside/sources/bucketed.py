"""Tables of one row per key, kept in buckets of keys, for merges without a table format.

A merge reads and writes only the buckets whose keys its batch holds; the
files of all others stay as they are. Each version's log lists the folder of
every bucket, so a version is present whole or not at all. A merge that began
before another one was committed finds its version taken and fails instead of
undoing the other's work. Nothing is overwritten, and nothing is deleted.
Where Delta Lake or Iceberg is available, ``MERGE INTO`` replaces this layout.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.operators.current import latest_by_key
from dockside.sources.tables import is_missing_path

_LOG_SCHEMA = "bucket int, path string, buckets int, note string"
_BUCKET = "_bucket"


class StaleBaseError(RuntimeError):
    """Another merge was committed since this one read the table."""


class BucketedTable:
    """The latest row of each key under ``root``, in a number of buckets that the first merge sets."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)

    def state(self) -> tuple[int, dict[int, str], int]:
        """Version, folder of each filled bucket, and number of buckets; version 0 for a new table."""
        try:
            log = self.spark.read.schema(f"{_LOG_SCHEMA}, version bigint").parquet(f"{self.root}/_log")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return 0, {}, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        version = log.agg(F.max("version")).first()[0]
        rows = log.filter(F.col("version") == version).collect()
        return version, {r["bucket"]: r["path"] for r in rows}, rows[0]["buckets"]

    def read(self) -> DataFrame | None:
        """The current rows; None before the first merge."""
        paths = self.state()[1]
        return self.spark.read.parquet(*paths.values()) if paths else None

    def merge_latest(self, batch: DataFrame, note: str = "", order_col: str = "loaded_at") -> int:
        """Add a batch, of which the greatest ``order_col`` of each key wins, and return the new version.

        The same batch may come twice and batches in any order.
        """
        version, paths, buckets = self.state()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        touched = [r[0] for r in batch.select(bucket.alias(_BUCKET)).distinct().collect()]
        if not touched:
            return version
        rows = latest_by_key(batch, self.keys, order_col)
        stored = [paths[b] for b in touched if b in paths]
        if stored:
            rows = self.spark.read.parquet(*stored).unionByName(rows)
        # One shuffle by bucket serves the choice of the latest rows and the write.
        rows = latest_by_key(rows.withColumn(_BUCKET, bucket).repartition(_BUCKET), [_BUCKET, *self.keys], order_col)
        folder = f"{self.root}/v{version + 1:010d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(_BUCKET).parquet(folder)
        paths |= {b: f"{folder}/{_BUCKET}={b}" for b in touched}
        log = self.spark.createDataFrame([(b, path, buckets, note) for b, path in sorted(paths.items())], _LOG_SCHEMA)
        try:
            log.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_log/version={version + 1}")
        except AnalysisException as err:
            if "PATH_ALREADY_EXISTS" not in str(err):
                raise
            raise StaleBaseError(f"version {version + 1} of {self.root} was committed by another merge; merge again") from err
        return version + 1
