"""Merges, version history and the batch-by-batch raw load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockside.operators import history
from dockside.operators.current import current_orders
from dockside.sources.bucketed import BucketedTable, StaleBaseError
from dockside.sources.tables import load_tables
from tests.builders import stop_after
from tests.conftest import normalized


def _feed(spark, small_dir):
    return load_tables(spark, small_dir, ["customer_orders"])["customer_orders"]


def _batches(feed):
    ids = sorted(r[0] for r in feed.select("load_batch").distinct().collect())
    return [feed.filter(F.col("load_batch").isin(ids[i::3])) for i in range(3)]


def test_upsert_in_any_order_or_twice_equals_one_pass(spark, small_dir, scratch):
    feed = _feed(spark, small_dir)
    want = normalized(current_orders(feed).collect())
    parts = _batches(feed)
    root = os.path.join(scratch, "orders")
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        out = history.upsert(spark, part, root, ["order_id"])
    assert normalized(out.collect()) == want


def test_later_version_with_more_nulls_replaces_earlier(spark, scratch):
    from tests.builders import orders
    early = orders(spark, [("O1", "2026-01-01", "West", "A", 5, "2026-01-03", "2026-01-03", "W1", "C1",
                            dt.datetime(2026, 1, 2), 1)])
    late = orders(spark, [("O1", "2026-01-01", None, "A", None, None, None, "W1", "C1",
                           dt.datetime(2026, 1, 9), 8)])
    root = os.path.join(scratch, "o")
    history.upsert(spark, late, root, ["order_id"])
    out = history.upsert(spark, early, root, ["order_id"]).collect()
    assert len(out) == 1 and out[0]["ordered_units"] is None and out[0]["load_batch"] == 8


def test_merges_rewrite_only_touched_buckets(spark, small_dir, scratch):
    feed = _feed(spark, small_dir)
    root = os.path.join(scratch, "orders")
    table = BucketedTable(spark, root, ["order_id"])
    assert table.read() is None
    assert table.merge_latest(feed) == 1
    _, before, buckets = table.state()
    assert len(before) == buckets > 1
    late = feed.limit(1).withColumn("loaded_at", F.lit(dt.datetime(2027, 1, 1))).cache()
    table.merge_latest(late)
    after = table.state()[1]
    assert sum(after[b] != before[b] for b in before) == 1
    assert normalized(table.read().collect()) == normalized(current_orders(feed.union(late)).collect())
    assert table.merge_latest(feed.limit(0)) == 2


def test_a_merge_on_an_old_base_fails(spark, small_dir, scratch, monkeypatch):
    first, second, third = _batches(_feed(spark, small_dir))
    table = BucketedTable(spark, os.path.join(scratch, "orders"), ["order_id"])
    table.merge_latest(first)
    old = table.state()
    table.merge_latest(second)
    late = BucketedTable(spark, table.root, ["order_id"])
    with monkeypatch.context() as m, pytest.raises(StaleBaseError):
        m.setattr(late, "state", lambda: old)
        late.merge_latest(third)
    assert normalized(table.read().collect()) == normalized(current_orders(first.union(second)).collect())
    late.merge_latest(third)
    assert normalized(table.read().collect()) == normalized(current_orders(first.union(second).union(third)).collect())


def test_version_history_closes_previous_versions(spark, small_dir, scratch):
    feed = _feed(spark, small_dir)
    root = os.path.join(scratch, "hist")
    parts = _batches(feed)
    for part in [parts[1], parts[0], parts[2], parts[1]]:
        out = history.merge_history(spark, part, root)
    rows = out.collect()
    versions = {(r["order_id"], r["loaded_at"]) for r in feed.collect()}
    assert len(rows) == len(versions)
    by_order = {}
    for r in rows:
        by_order.setdefault(r["order_id"], []).append(r)
    for vs in by_order.values():
        vs.sort(key=lambda r: r["version_number"])
        assert [v["version_number"] for v in vs] == list(range(1, len(vs) + 1))
        assert [v["is_current"] for v in vs] == [False] * (len(vs) - 1) + [True]
        for a, b in zip(vs, vs[1:]):
            assert a["valid_to"] == b["loaded_at"] and a["loaded_at"] < b["loaded_at"]
        assert vs[-1]["valid_to"] is None


def test_incremental_load_resumes_after_a_stop(spark, small_dir, scratch, monkeypatch):
    feed = _feed(spark, small_dir)
    root = os.path.join(scratch, "raw")
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped by the test"):
        stop_after(m, "append_log", 3)
        history.incremental_load(spark, feed, root, batches_per_commit=5)
    partial = history.read_loaded(spark, root, feed.schema)
    loaded = {r[0] for r in partial.select("load_batch").distinct().collect()}
    first = sorted(r[0] for r in feed.select("load_batch").distinct().collect())[:15]
    assert loaded == set(first)
    final = history.incremental_load(spark, feed, root, batches_per_commit=5)
    assert normalized(final.collect()) == normalized(feed.distinct().collect())
    again = history.incremental_load(spark, feed, root, batches_per_commit=5)
    assert again.count() == final.count()


def test_incremental_load_writes_no_files_for_each_batch(spark, small_dir, scratch):
    feed = _feed(spark, small_dir)
    root = os.path.join(scratch, "raw")
    loaded = history.incremental_load(spark, feed, root)
    assert len(loaded.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert feed.select("load_batch").distinct().count() > 100


def test_version_history_splits_a_hot_order_across_partitions(spark):
    from tests.builders import LOADED, orders

    # One order holds most of the versions, so the range partitions cut it
    # several times; neighbours sit on both sides, and one version is sent twice.
    rows = [("HOT", "2026-01-01", "N", "A", i, None, None, "W1", "C1", LOADED + dt.timedelta(minutes=i), i)
            for i in range(60)]
    rows += [("A1", "2026-01-01", "N", "A", 1, None, None, "W1", "C1", LOADED + dt.timedelta(minutes=i), i)
             for i in range(3)]
    rows += [("Z9", "2026-01-01", "N", "A", 1, None, None, "W1", "C1", LOADED + dt.timedelta(minutes=i), i)
             for i in range(4)]
    rows.append(rows[10])
    got = history.version_history(orders(spark, rows), num_partitions=8).select(
        "order_id", "loaded_at", "version_number", "valid_to", "is_current").collect()
    expected = []
    for oid, count in (("A1", 3), ("HOT", 60), ("Z9", 4)):
        stamps = [LOADED + dt.timedelta(minutes=i) for i in range(count)]
        for i, t in enumerate(stamps):
            nxt = stamps[i + 1] if i + 1 < count else None
            expected.append((oid, t, i + 1, nxt, nxt is None))
    assert sorted(tuple(r) for r in got) == expected
