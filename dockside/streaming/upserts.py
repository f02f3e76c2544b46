"""Streaming merges of a feed into its current table, and reports kept from it.

Each micro-batch is merged into the buckets of a current table that hold its
keys (latest ``loaded_at`` per key wins, so late or repeated rows never
replace newer ones), and every derived report is recomputed from the new current table
and committed as its own version. Structured Streaming's checkpoint records
which input files each batch held; after a stop the query resumes with the
first unfinished batch. Re-running a batch is harmless, because the merge is
idempotent and the reports are recomputed rather than incremented.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockside.sources.bucketed import BucketedTable
from dockside.sources.versioned import VersionedTable

Derived = Callable[[DataFrame], DataFrame]


def current_table_root(store_root: str) -> str:
    return f"{store_root.rstrip('/')}/current"


def report_root(store_root: str, name: str) -> str:
    return f"{store_root.rstrip('/')}/{name}"


def run_stream_merge(spark: SparkSession, stream: DataFrame, keys: Sequence[str], store_root: str,
                     checkpoint: str, derived: Mapping[str, Derived] | None = None,
                     available_now: bool = True):
    """Run the merge query; with ``available_now`` it stops once all files are done.

    Returns the finished query.
    """
    derived = dict(derived or {})
    current = BucketedTable(spark, current_table_root(store_root), keys)
    reports = {name: VersionedTable(spark, report_root(store_root, name)) for name in derived}

    def merge(batch: DataFrame, batch_id: int) -> None:
        current.merge_latest(batch, note=f"batch {batch_id}")
        table = current.read() if derived else None
        if table is None:
            table = batch.limit(0)
        for name, fn in derived.items():
            reports[name].commit(fn(table), note=f"batch {batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    return query


def read_current(spark: SparkSession, store_root: str) -> DataFrame | None:
    return BucketedTable(spark, current_table_root(store_root), []).read()


def read_report(spark: SparkSession, store_root: str, name: str) -> DataFrame | None:
    return VersionedTable(spark, report_root(store_root, name)).read()
