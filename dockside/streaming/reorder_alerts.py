"""Reorder alerts per warehouse and SKU, raised and withdrawn as snapshots stream in.

A pair is in alert while its latest snapshot is below its own reorder point.
Its alert says since when every snapshot was. The snapshots of each day are
kept in their latest version. A batch has the alerts of the pairs that it
changes found anew from all their days. So the alerts do not depend on the
order in which rows arrive, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockside.schemas import FEED_KEYS
from dockside.sources.versioned import VersionedTable
from dockside.streaming.newest import NewestVersions

RAISED, UPDATED, WITHDRAWN = "raised", "updated", "withdrawn"

_PAIR = ["warehouse_id", "sku"]
_ALERT = ["snapshot_date", "on_hand_units", "reorder_point", "short_since"]
_CHANGES = ("warehouse_id string, sku string, number bigint, change string, "
            "snapshot_date date, on_hand_units bigint, reorder_point bigint, short_since date")


def pair_alerts(snapshots: DataFrame) -> DataFrame:
    """One row per pair with its ``alert``, null for a pair that is in none.

    ``snapshots`` holds one row per pair and day.
    """
    short = F.coalesce(F.col("on_hand_units") < F.col("reorder_point"), F.lit(False))
    day = F.col("snapshot_date")
    last_enough = F.max(F.when(~short, day)).over(Window.partitionBy(*_PAIR))
    in_run = F.col("_enough").isNull() | (day > F.col("_enough"))
    per_pair = snapshots.withColumn("_enough", last_enough).groupBy(*_PAIR).agg(
        F.max(F.struct("snapshot_date", "on_hand_units", "reorder_point")).alias("last"),
        F.min(F.when(in_run, day)).alias("short_since"))
    alert = F.when(F.col("short_since").isNotNull(), F.struct("last.*", "short_since"))
    return per_pair.select(*_PAIR, alert.alias("alert"))


def changed_alerts(alerts: DataFrame, before: DataFrame) -> DataFrame:
    """The changes that turn the alerts after the changes ``before`` into ``alerts``.

    Pairs that ``alerts`` does not list stay as they are. A withdrawn alert
    keeps the figures it last had.
    """
    last = before.groupBy(*_PAIR).agg(F.max("number").alias("number"), F.max_by(
        F.when(F.col("change") != WITHDRAWN, F.struct(*_ALERT)), "number").alias("old"))
    change = (F.when(F.col("alert").isNull() & F.col("old").isNull(), None).when(F.col("alert").isNull(), WITHDRAWN)
              .when(F.col("old").isNull(), RAISED).when(F.col("alert") != F.col("old"), UPDATED))
    return alerts.join(last, _PAIR, "left").select(
        *_PAIR, (F.coalesce("number", F.lit(0)) + 1).cast("bigint").alias("number"), change.alias("change"),
        F.coalesce("alert", "old").alias("alert")).filter("change is not null").select(
        *_PAIR, "number", "change", "alert.*")


def run_reorder_alerts(spark: SparkSession, inventory: DataFrame, store_root: str) -> None:
    """Add the changes of alerts that a stream of snapshots brings to ``changes`` in the store.

    Runs to the end of the available files. The next run goes on from there,
    also after a stop; each batch is recorded once.
    """
    store = store_root.rstrip("/")
    changes = VersionedTable(spark, f"{store}/changes")
    versions = NewestVersions(spark, f"{store}/versions", FEED_KEYS["inventory"], "loaded_at")

    def alert(batch: DataFrame, batch_id: int) -> None:
        note = f"batch {batch_id}"
        if all(n != note for _, _, n in changes.log_entries()):
            changed = versions.changed_by(batch, batch_id)
            alerts = pair_alerts(versions.of_groups(changed, _PAIR))
            changes.commit(changed_alerts(alerts, alert_changes(spark, store)), note)

    rows = inventory.select(*FEED_KEYS["inventory"], "loaded_at", "on_hand_units", "reorder_point")
    rows.writeStream.foreachBatch(alert).option("checkpointLocation", f"{store}/_checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def alert_changes(spark: SparkSession, store_root: str) -> DataFrame:
    """Every change of an alert so far; ``number`` counts those of a pair."""
    paths = [path for _, path, _ in VersionedTable(spark, f"{store_root.rstrip('/')}/changes").log_entries()]
    changes = spark.read.schema(_CHANGES).parquet(*paths) if paths else spark.createDataFrame([], _CHANGES)
    return changes.select(*_PAIR, "number", "change", *_ALERT)


def alerts_in_force(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per pair in alert, as its last change left it."""
    last = alert_changes(spark, store_root).groupBy(*_PAIR).agg(F.max_by(F.struct(
        "change", *_ALERT), "number").alias("last"))
    return last.filter(F.col("last.change") != WITHDRAWN).select(*_PAIR, "last.*").drop("change")
