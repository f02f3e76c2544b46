"""Streaming merges: files arriving out of order, repeats, and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dockside.operators import capacity, delivery
from dockside.operators.current import current_orders, latest_by_key
from dockside.sources.tables import load_tables
from dockside.sources.versioned import VersionedTable
from dockside.streaming import jobs, newest
from dockside.streaming.feeds import read_feed_stream
from dockside.streaming.upserts import read_current, read_report, run_stream_merge
from tests import builders
from tests.builders import stop_after
from tests.conftest import  normalized


def _landing(spark, small_dir, scratch):
    """Write the order feed as files that land in reverse load order, plus a repeat."""
    feed = spark.read.parquet(os.path.join(small_dir, "customer_orders.parquet"))
    ids = sorted(r[0] for r in feed.select("load_batch").distinct().collect())
    groups = [ids[i:i + 20] for i in range(0, len(ids), 20)][::-1]
    folder = os.path.join(scratch, "landing")
    for n, group in enumerate(groups + groups[:1]):
        feed.filter(F.col("load_batch").isin(group)).coalesce(1).write.parquet(os.path.join(folder, f"g{n:03d}"))
    return os.path.join(folder, "*")


def test_stream_merge_survives_a_stop_and_matches_batch(spark, small_dir, scratch, monkeypatch):
    source = _landing(spark, small_dir, scratch)
    store = os.path.join(scratch, "store")
    ckpt = os.path.join(store, "_checkpoint")
    carriers = load_tables(spark, small_dir, ["carriers"])["carriers"]
    derived = {"carrier_performance": lambda cur: delivery.carrier_performance(cur, carriers),
               "daily_demand": capacity.daily_demand}

    def stream():
        return read_feed_stream(spark, source, "customer_orders", max_files_per_trigger=2)

    # The second batch stops between its merge and its reports.
    with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
        stop_after(m, "commit", 2)
        run_stream_merge(spark, stream(), ["order_id"], store, ckpt, derived)
    midway = read_current(spark, store)
    raw = load_tables(spark, small_dir, ["customer_orders"])["customer_orders"]
    assert 0 < midway.count() < current_orders(raw).count()
    run_stream_merge(spark, stream(), ["order_id"], store, ckpt, derived)

    want = current_orders(raw)
    assert normalized(read_current(spark, store).collect()) == normalized(want.collect())
    assert normalized(read_report(spark, store, "carrier_performance").collect()) == normalized(
        delivery.carrier_performance(want, carriers).collect())
    assert normalized(read_report(spark, store, "daily_demand").collect()) == normalized(
        capacity.daily_demand(want).collect())


def test_retraction_stream_survives_a_stop_and_matches_batch(spark, small_dir, scratch, monkeypatch):
    from dockside.streaming.retractions import read_partials, run_retraction_stream, signed_contributions

    source = _landing(spark, small_dir, scratch)
    store = os.path.join(scratch, "lanes")
    ckpt = os.path.join(store, "_checkpoint")
    carriers = load_tables(spark, small_dir, ["carriers"])["carriers"]

    def signed():
        stream = delivery.lane_contributions(
            read_feed_stream(spark, source, "customer_orders", max_files_per_trigger=2))
        return signed_contributions(stream, ["order_id"], "loaded_at",
                                    ["warehouse_id", "carrier_id", *delivery.LANE_MEASURES])

    with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
        stop_after(m, "commit", 2)
        run_retraction_stream(spark, signed(), ["warehouse_id", "carrier_id"], delivery.LANE_MEASURES, store, ckpt)
    run_retraction_stream(spark, signed(), ["warehouse_id", "carrier_id"], delivery.LANE_MEASURES, store, ckpt)
    partials = read_partials(spark, store, "warehouse_id string, carrier_id string, _n bigint, _units bigint, "
                                           "_on_time bigint, _delay_sum bigint, _delay_n bigint")
    got = delivery.lanes_from_partials(partials.withColumnRenamed("_n", "_orders"), carriers)
    raw = load_tables(spark, small_dir, ["customer_orders"])["customer_orders"]
    want = delivery.carrier_performance(current_orders(raw), carriers)
    assert normalized(got.collect()) == normalized(want.collect())


def test_capacity_alerts_are_raised_and_withdrawn(spark, scratch):
    from dockside.sources.versioned import VersionedTable
    from dockside.streaming.jobs import stream_capacity_alerts

    tables, store = os.path.join(scratch, "tables"), os.path.join(scratch, "alerts")
    builders.table(spark, "warehouses", [("W1", "One", "West", 100, 1), ("W2", "Two", "West", 100, 1)]).write.parquet(
        f"{tables}/warehouses.parquet")

    def arrive(minute, rows):
        loaded = builders.LOADED + dt.timedelta(minutes=minute)
        builders.orders(spark, [(oid, "2026-01-05", "N", "A", units, None, None, site, "C1", loaded, minute)
                                for oid, site, units in rows]).coalesce(1).write.mode("append").parquet(
            f"{tables}/customer_orders.parquet")
        return {r["warehouse_id"]: r["ordered_units"] for r in stream_capacity_alerts(spark, tables, store).collect()}

    assert arrive(1, [("O1", "W1", 90), ("O2", "W2", 85)]) == {"W1": 90, "W2": 85}
    # O1 is corrected downwards; W2 gets one order more.
    assert arrive(2, [("O1", "W1", 20), ("O3", "W2", 10)]) == {"W2": 95}
    log = VersionedTable(spark, f"{store}/alert_changes").log_entries()
    changes = [sorted((r["warehouse_id"], r["change"], r["ordered_units"]) for r in spark.read.parquet(path).collect())
               for _, path, _ in log]
    assert [c for c in changes if c] == [[("W1", "raised", 90), ("W2", "raised", 85)],
                                         [("W1", "withdrawn", 90), ("W2", "updated", 95)]]


def _loaded(minute):
    return builders.LOADED + dt.timedelta(minutes=minute)


def test_newest_versions_replace_older_ones_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(newest, "MERGED_AFTER", 2)
    versions = newest.NewestVersions(spark, os.path.join(scratch, "versions"), ["k", "site"], "loaded_at")

    def changed(batch_id, *rows):
        batch = spark.createDataFrame([(k, None, _loaded(minute), units) for k, minute, units in rows],
                                      "k string, site string, loaded_at timestamp, units long")
        return sorted((r.k, r.units, r[newest.SIGN]) for r in versions.changed_by(batch, batch_id).collect())

    assert changed(0, ("A", 1, 5), ("A", 3, 7), ("B", 1, 1)) == [("A", 7, 1), ("B", 1, 1)]
    # Late and repeated rows change nothing.
    assert changed(1, ("A", 2, 6), ("A", 3, 7), ("C", 1, 2)) == [("C", 2, 1)]
    assert changed(2, ("A", 4, 8), ("B", 1, 1)) == [("A", 7, -1), ("A", 8, 1)]
    assert changed(2, ("A", 4, 8), ("B", 1, 1)) == [("A", 7, -1), ("A", 8, 1)]
    # The folders before are merged by now.
    assert changed(3, ("A", 5, 9), ("B", 2, 3)) == [("A", 8, -1), ("A", 9, 1), ("B", 1, -1), ("B", 3, 1)]
    with pytest.raises(RuntimeError, match="new store"):
        newest.NewestVersions(spark, os.path.join(scratch, "lost"), ["k"], "loaded_at").changed_by(spark.range(1), 4)


def test_keys_of_equal_hash_stay_apart(spark):
    # Hashes skip nulls, so the first two keys share one.
    rows = spark.createDataFrame([("A", None, 1), ("A", None, 2), (None, "A", 1), ("B", None, 3)],
                                 "k string, site string, version int")
    assert spark.sql("SELECT xxhash64('A', NULL) = xxhash64(NULL, 'A')").first()[0]
    assert normalized(newest.newest_by_key(rows, ["k", "site"], "version").collect()) == normalized(
        [("A", None, 2), (None, "A", 1), ("B", None, 3)])


def test_newest_rows_of_fixed_width_are_found_without_a_sort(spark):
    rows = spark.createDataFrame([("A", 1, 5, 6), ("A", 2, None, 7), (None, 1, 8, 9), (None, 1, 8, 9)],
                                 "k string, version int, units long, other long")
    newest_rows = newest.newest_by_key(rows, ["k"], "version")
    assert normalized(newest_rows.collect()) == normalized([("A", 2, None, 7), (None, 1, 8, 9)])
    plan = newest_rows._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_versions_are_logged_without_a_python_worker(spark, scratch, monkeypatch):
    def refused(*args, **kwargs):
        raise AssertionError("rows made of Python objects")

    table = VersionedTable(spark, os.path.join(scratch, "table"))
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", refused)
        assert [table.commit(spark.range(n), f"batch {n}") for n in (1, 2)] == [1, 2]
    assert [(version, note) for version, _, note in table.log_entries()] == [(1, "batch 1"), (2, "batch 2")]
    assert table.read().count() == 2


# Forecasts' values have a fixed width, so their versions are not sorted at all.
@pytest.mark.parametrize("job, first", [
    (jobs.stream_carrier_performance, {"bigint"}),
    (jobs.stream_daily_demand, {"bigint"}),
    (jobs.stream_forecast_accuracy, set()),
], ids=["stream_carrier_performance", "stream_daily_demand", "stream_forecast_accuracy"])
def test_streams_sort_versions_by_a_number_first(spark, small_dir, monkeypatch, job, first):
    sorted_by = []

    def noted(rows, keys, order_col):
        sorted_by.append(dict(rows.dtypes)[keys[0]])
        return latest_by_key(rows, keys, order_col)

    monkeypatch.setattr(newest, "latest_by_key", noted)
    job(spark, small_dir)
    assert set(sorted_by) == first
