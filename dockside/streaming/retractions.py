"""Streamed reports kept by retraction: each newer version of a key takes
back its old contribution and adds its new one.

The latest version of every key is kept in files beside the report (see
``newest``). For each micro-batch they give signed rows: the contributions
of newer versions with sign +1, those they replace with sign -1. The sink
folds these rows into a small table of additive partial sums per report key.
A batch id already folded in is skipped, so a re-run batch is never applied
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.sources.versioned import VersionedTable
from dockside.streaming.newest import SIGN, NewestVersions

Publish = Callable[[DataFrame | None, DataFrame, str], None]


class Contributions(NamedTuple):
    """A stream of what each version of a key adds to a report."""

    stream: DataFrame
    keys: list[str]
    order_col: str


def signed_contributions(stream: DataFrame, key_cols: Sequence[str], order_col: str,
                         value_cols: Sequence[str]) -> Contributions:
    """What a report needs from each version of a key, to be added once and taken back when replaced.

    Measures among ``value_cols`` should be non-null numbers (coalesce before
    calling).
    """
    return Contributions(stream.select(*key_cols, order_col, *value_cols), list(key_cols), order_col)


def fold_partials(previous: DataFrame | None, signed: DataFrame, dims: Sequence[str],
                  measures: Sequence[str], count_col: str = "_n") -> DataFrame:
    """Add signed contributions to stored partial sums; drop emptied keys."""
    s = F.col(SIGN)
    delta = signed.groupBy(*dims).agg(
        F.sum(s.cast("bigint")).alias(count_col),
        *[F.sum(s.cast("bigint") * F.col(m).cast("bigint")).alias(m) for m in measures])
    combined = delta if previous is None else previous.unionByName(delta)
    totals = combined.groupBy(*dims).agg(
        F.sum(count_col).alias(count_col), *[F.sum(m).alias(m) for m in measures])
    return totals.filter(F.col(count_col) != 0)


def run_retraction_stream(spark: SparkSession, signed: Contributions, dims: Sequence[str],
                          measures: Sequence[str], store_root: str, checkpoint: str,
                          publish: Publish | None = None) -> VersionedTable:
    """Fold a stream of contributions into a versioned partial-sums table.

    ``publish`` is called after each batch with the sums before it (None at
    first), the sums after it, and the batch's name. A batch that is run
    again after a stop is published again under the same name.
    """
    store = store_root.rstrip("/")
    table = VersionedTable(spark, f"{store}/partials")
    versions = NewestVersions(spark, f"{store}/versions", signed.keys, signed.order_col)

    def fold(batch: DataFrame, batch_id: int) -> None:
        note = f"batch {batch_id}"
        if all(n != note for _, _, n in table.log_entries()):
            changed = versions.changed_by(batch, batch_id)
            table.commit(fold_partials(table.read(), changed, dims, measures), note=note)
        if publish:
            paths = [(path, n) for _, path, n in table.log_entries()]
            at = [n for _, n in paths].index(note)
            publish(spark.read.parquet(paths[at - 1][0]) if at else None, spark.read.parquet(paths[at][0]), note)

    signed.stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return table


def read_partials(spark: SparkSession, store_root: str, schema: str) -> DataFrame:
    df = VersionedTable(spark, f"{store_root.rstrip('/')}/partials").read()
    return df if df is not None else spark.createDataFrame([], schema)
