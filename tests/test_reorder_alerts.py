"""Streamed reorder alerts: any order of arrival, repeats, corrections and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from dockside.operators.inventory import REORDER_ALERTS_SQL
from dockside.streaming.feeds import read_feed_stream
from dockside.streaming.reorder_alerts import alert_changes, alerts_in_force, run_reorder_alerts
from tests import builders
from tests.conftest import duck, normalized


def _row(day, on_hand, point, site="W1", minute=0):
    return (f"2026-01-{day:02d}", site, "A", on_hand, point, 1.0, builders.LOADED + dt.timedelta(minutes=minute), minute)


def test_alerts_follow_late_and_corrected_snapshots(spark, scratch):
    tables, store = os.path.join(scratch, "tables"), os.path.join(scratch, "store")

    def arrive(*rows):
        builders.snapshots(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{tables}/inventory.parquet")
        run_reorder_alerts(spark, read_feed_stream(spark, tables, "inventory"), store)
        return {r.warehouse_id: (r.snapshot_date.day, r.on_hand_units, r.short_since.day) for r in alerts_in_force(spark, store).collect()}

    assert arrive(_row(5, 3, 9), _row(5, 30, 9, "W2")) == {"W1": (5, 3, 5)}
    assert arrive(_row(8, 2, 9), _row(8, None, 9, "W2")) == {"W1": (8, 2, 5)}
    # A late day breaks the run, its correction joins it again.
    assert arrive(_row(6, 20, 9)) == {"W1": (8, 2, 8)}
    assert arrive(_row(6, 8, 9, minute=1), _row(6, 20, 9)) == {"W1": (8, 2, 5)}
    assert arrive(_row(8, 2, 9)) == {"W1": (8, 2, 5)}
    assert arrive(_row(8, 9, 9, minute=1), _row(9, 1, 2, "W2")) == {"W2": (9, 1, 9)}
    changes = [(r.number, r.change, r.on_hand_units) for r in alert_changes(spark, store).filter("warehouse_id = 'W1'").orderBy("number").collect()]
    assert changes == [(1, "raised", 3), (2, "updated", 2), (3, "updated", 2), (4, "updated", 2), (5, "withdrawn", 2)]


def test_any_order_and_a_restart_give_the_same_alerts(spark, scratch, small_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "inventory.parquet"))
    rows = [r for r in feed.collect() if r.sku <= "SKU_0006" or r.warehouse_id < "WH_C"]
    random.Random(6).shuffle(rows)
    folder, step = os.path.join(scratch, "landing", "inventory.parquet"), len(rows) // 3
    os.makedirs(folder)
    files = []
    for i, part in enumerate([rows[:step], rows[step:2 * step], rows[:50] + rows[2 * step:]]):
        spark.createDataFrame(part, feed.schema).coalesce(1).write.parquet(f"{scratch}/{i}")
        files.append(glob.glob(f"{scratch}/{i}/part-*.parquet")[0])
        shutil.copyfile(files[-1], f"{folder}/{i}.parquet")
    # The last file is cut off at first, which stops the query after two batches.
    with open(f"{folder}/2.parquet", "wb") as file:
        file.write(b"made up")
    store = os.path.join(scratch, "store")
    stream = lambda: read_feed_stream(spark, os.path.dirname(folder), "inventory", max_files_per_trigger=1)
    with pytest.raises(StreamingQueryException):
        run_reorder_alerts(spark, stream(), store)
    assert alerts_in_force(spark, store).count() > 0
    shutil.copyfile(files[2], f"{folder}/2.parquet")
    run_reorder_alerts(spark, stream(), store)
    spark.createDataFrame(rows, feed.schema).coalesce(1).write.parquet(f"{scratch}/all/inventory.parquet")
    want = duck(f"{scratch}/all").sql(REORDER_ALERTS_SQL).fetchall()
    assert normalized(alerts_in_force(spark, store).collect()) == normalized(want) and want


def test_no_snapshots(spark, scratch):
    assert alerts_in_force(spark, os.path.join(scratch, "none")).count() == 0
