"""The newest version of every key that a stream has brought, kept in files.

Each batch is joined with what is stored of its keys. An older or equal
version (late or repeated rows) changes nothing. A newer one is written with
sign +1, next to the version that it replaces with sign -1, so a sum over the
signed rows follows every correction. A batch writes only what it changes,
and one that is run again after a stop finds its rows written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockside.operators.current import latest_by_key
from dockside.sources.versioned import VersionedTable

SIGN = "_sign"

# So many folders of changes are merged into one, which later batches read instead.
MERGED_AFTER = 16
_MERGED = "merged"

_HASH = "_hash"
_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)


def newest_by_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col``.

    Where all values beside the key have a fixed width, as numbers and dates
    do, Spark keeps the newest in hash tables and sorts nothing. Other rows
    are sorted by a hash of the key first. Keys often begin alike, and
    comparing such texts takes much longer than comparing numbers.
    """
    values = [f for f in rows.schema if f.name not in keys]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in values):
        # All columns follow the same comparisons, so they come from one row.
        newest = [F.max_by(f.name, order_col).alias(f.name) for f in values if f.name != order_col]
        return rows.groupBy(*keys).agg(F.max(order_col).alias(order_col), *newest).select(rows.columns)
    hashed = rows.withColumn(_HASH, F.xxhash64(*keys))
    return latest_by_key(hashed, [_HASH, *keys], order_col).drop(_HASH)


def _among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys, of which nulls equal each other."""
    other = wanted.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    match = F.lit(True)
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_other_{k}"))
    return rows.join(other, match, how)


class NewestVersions:
    """Newest rows by key under ``root``; the greatest ``order_col`` is the newest."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order_col: str):
        self.spark, self.keys, self.order_col = spark, list(keys), order_col
        self.table = VersionedTable(spark, root)

    def changed_by(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The signed rows of a batch, after they are written."""
        log, note = self.table.log_entries(), f"batch {batch_id}"
        if batch_id and not log:
            raise RuntimeError(f"{self.table.root} lacks the versions of earlier batches; start with a new store")
        if all(n != note for _, _, n in log):
            self.table.commit(self._signed(batch), note)
            log = self.table.log_entries()
        if len(self._folders()) > MERGED_AFTER:
            merged = newest_by_key(self._stored(), self.keys, self.order_col)
            self.table.commit(merged.withColumn(SIGN, F.lit(1)), _MERGED)
        return self.spark.read.parquet(next(path for _, path, n in log if n == note))

    def of_groups(self, changed: DataFrame, group: Sequence[str]) -> DataFrame:
        """The newest rows of every group that has changed ones."""
        if len(self._folders()) == 1:
            # The first batch is all there is.
            return self._stored()
        rows = _among(self._stored(), changed.select(*group).distinct(), group, "left_semi")
        return newest_by_key(rows, self.keys, self.order_col)

    def _folders(self) -> list[str]:
        log = self.table.log_entries()
        start = max((i for i, (_, _, note) in enumerate(log) if note == _MERGED), default=0)
        return [path for _, path, _ in log[start:]]

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(*self._folders()).filter(F.col(SIGN) == 1).drop(SIGN)

    def _signed(self, batch: DataFrame) -> DataFrame:
        newest = newest_by_key(batch, self.keys, self.order_col)
        if not self._folders():
            return newest.withColumn(SIGN, F.lit(1))
        before = newest_by_key(_among(self._stored(), newest.select(*self.keys), self.keys, "left_semi"),
                               self.keys, self.order_col)
        row = lambda sign: F.struct(*batch.columns, F.lit(sign).alias(SIGN))
        both = _among(newest.select(*self.keys, row(1).alias("new")), before.select(*self.keys, row(-1).alias("old")),
                      self.keys, "left")
        newer = F.col("old").isNull() | (F.col(f"new.{self.order_col}") > F.col(f"old.{self.order_col}"))
        return both.filter(newer).select(F.inline(F.array_compact(F.array("new", "old"))))
