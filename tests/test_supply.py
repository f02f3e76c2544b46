"""Transfers, fill rates, stock flow, spikes and restatements against plain loops, with hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from dockside.operators import demand, restatement, supply
from dockside.operators.ranking import running_total_within
from tests import builders

DAY = dt.timedelta(days=1)
START = dt.date(2026, 1, 1)


def test_transfers_equal_a_greedy_loop(spark):
    pick = random.Random(1)
    stock = {(f"W{w:03d}", sku): (pick.choice([None, 0, pick.randint(-5, 60)]) if sku == "C" else pick.randint(-5, 60), pick.randint(0, 50))
             for sku in "ABCD" for w in range(150 if sku == "A" else 20) if sku != "D" or w < 1}
    rows = [("2026-01-02", w, sku, on_hand, point, 1.0) for (w, sku), (on_hand, point) in stock.items()]
    # Older days and repeated rows change nothing.
    rows += [("2026-01-01", w, sku, 999, 0, 1.0) for w, sku in stock] + rows[:40]
    got = Counter()
    for r in supply.stock_transfer_plan(builders.snapshots(spark, rows).repartition(5)).collect():
        assert (r.sku, r.from_warehouse_id, r.to_warehouse_id) not in got
        got[r.sku, r.from_warehouse_id, r.to_warehouse_id] = r.transfer_units
    want = Counter()
    for sku in "ABCD":
        gaps = {w: on_hand - point for (w, s), (on_hand, point) in stock.items() if s == sku and on_hand is not None}
        needs = sorted(([-g, w] for w, g in gaps.items() if g < 0), key=lambda x: (-x[0], x[1]))
        spare = sorted(([g, w] for w, g in gaps.items() if g > 0), key=lambda x: (-x[0], x[1]))
        while needs and spare:
            units = min(needs[0][0], spare[0][0])
            want[sku, spare[0][1], needs[0][1]] += units
            for side in (needs, spare):
                side[0][0] -= units
                if not side[0][0]:
                    side.pop(0)
    assert got == want and want


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_total_of_a_hot_key(spark, partitions):
    pick = random.Random(2)
    rows = [(pick.choice(["hot", "hot", None, f"k{i % 40}"]), i % 3 or None, i, pick.randint(0, 9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, part int, place int, v int, row int").repartition(4)
    got = {r.row: r.total for r in running_total_within(df, ["k", "part"], ["place"], "v", "total", partitions).collect()}
    sums, want = Counter(), {}
    for k, part, _, v, row in rows:
        sums[k, part] += v
        want[row] = sums[k, part]
    assert got == want


def test_orders_in_full_draw_on_stock_by_id(spark):
    pick = random.Random(3)
    # A third of all orders draw on the same stock.
    rows = [(f"O{i}", "2026-01-05" if i % 3 == 0 else f"2026-01-{pick.randint(5, 9):02d}", "West", "A" if i % 3 == 0 else pick.choice("AB"),
             pick.choice([None, -2, 0, 1, 2, 5]), "2026-01-08", pick.choice([None, "2026-01-07", "2026-01-09"]),
             "W1" if i % 3 == 0 else pick.choice(["W1", "W2", None]), pick.choice(["C1", "C2", None])) for i in range(2000)]
    stock = {(f"2026-01-{d:02d}", w, s): pick.choice([None, 40, 300]) for d in range(5, 9) for w in ("W1", "W2") for s in "AB"}
    stock["2026-01-05", "W1", "A"] = 700
    got = supply.on_time_in_full(builders.orders(spark, rows).repartition(6),
                                 builders.snapshots(spark, [(*k, v, 1, 1.0) for k, v in stock.items()])).collect()
    drawn, want = Counter(), defaultdict(lambda: [0, 0, 0, 0])
    for oid, day, _, sku, units, promised, actual, site, carrier in sorted(rows):
        if site is None:
            continue
        drawn[day, site, sku] += max(units or 0, 0)
        on_hand = stock.get((day, site, sku))
        full = (units or 0) > 0 and on_hand is not None and drawn[day, site, sku] <= on_hand
        on_time = actual is not None and actual <= promised
        if carrier:
            want[site, carrier] = [a + b for a, b in zip(want[site, carrier], (1, on_time, full, on_time and full))]
    assert {tuple(r)[:2]: list(r)[2:6] for r in got} == want
    assert all(r.otif_percent == pytest.approx(100 * r.otif_orders / r.total_orders) for r in got)
    assert sum(r.in_full_orders for r in got) > 50


def test_stock_flow_balances(spark):
    pick = random.Random(4)
    snaps = [(str(START + d * DAY), w, "A", pick.choice([None, pick.randint(-3, 90)]), 1, 1.0)
             for w in ("W1", "W2", "W3") for d in sorted(pick.sample(range(60), 1 if w == "W3" else 25))]
    sold = [(f"O{i}", str(START + pick.randint(0, 70) * DAY), "West", "A", pick.choice([None, 1, 4]), None, None, pick.choice(["W1", "W1", "W2", "W9"]), "C1")
            for i in range(600)]
    for r in supply.stock_flow_audit(builders.snapshots(spark, snaps), builders.orders(spark, sold)).collect():
        own = [(d, units) for d, w, _, units, *_ in snaps if w == r.warehouse_id and units is not None]
        ordered = [sum(o[4] or 0 for o in sold if o[7] == r.warehouse_id and a <= o[1] < b) for (a, _), (b, _) in zip(own, own[1:])]
        change = [b - a + n for (_, a), (_, b), n in zip(own, own[1:], ordered)]
        assert tuple(r)[2:] == (own[0][1], own[-1][1], sum(ordered), sum(max(c, 0) for c in change), sum(max(-c, 0) for c in change))
        assert r.first_units - r.ordered_units + r.received_units - r.lost_units == r.last_units


def test_spikes_count_absent_days(spark):
    pick = random.Random(5)
    units = {("A", d): 10 for d in range(80)} | {("A", 50): 11, ("B", 3): 1, ("B", 60): 2, ("C", 29): 7}
    units |= {("D", d): pick.randint(1, 9) * (9 if d == 70 else 1) for d in range(0, 80, 3)} | {("D", 70): 95}
    rows = [(f"{sku}{d}-{part}", str(START + d * DAY), "West", sku, n, None, None, None, "C1")
            for (sku, d), total in units.items() for part, n in enumerate([total - 1, 1, None])]
    got = {(r.sku, r.order_date): r for r in demand.demand_spikes(builders.orders(spark, rows)).collect()}
    want = {}
    for (sku, d), total in units.items():
        before = [units.get((sku, d - i), 0) for i in range(1, 29)]
        if d >= 28 and total > fmean(before) + 3 * pstdev(before):
            want[sku, START + d * DAY] = (total, fmean(before), pstdev(before), max(total - 1, 1))
    assert set(got) == set(want) and {"A", "B", "C", "D"} == {sku for sku, _ in want}
    for key, (total, mean, spread, largest) in want.items():
        r = got[key]
        assert (r.ordered_units, r.largest_order_units) == (total, largest)
        assert (r.baseline_mean, r.baseline_sd) == (pytest.approx(mean), pytest.approx(spread))


def test_closed_months_keep_what_was_known(spark):
    def row(oid, day, units, loaded, site="W1", actual="2026-01-09"):
        return (oid, day, "West", "A", units, "2026-01-10", actual, site, "C1", dt.datetime.fromisoformat(loaded), 1)

    rows = [
        row("late", "2026-01-30", 5, "2026-02-06T00:00:00"), row("in time", "2026-01-30", 7, "2026-02-05T23:59:59"),
        row("corrected", "2026-01-03", 1, "2026-01-04T08:00:00", actual=None), row("corrected", "2026-01-03", 2, "2026-01-05T08:00:00", actual=None),
        row("corrected", "2026-01-03", 3, "2026-03-01T08:00:00"), row("moved month", "2026-01-31", 10, "2026-02-01T08:00:00"),
        row("moved month", "2026-02-01", 10, "2026-02-20T08:00:00"), row("moved site", "2026-01-15", None, "2026-01-16T08:00:00"),
        row("moved site", "2026-01-15", None, "2026-04-01T08:00:00", site=None),
    ]
    # One order that arrives again and again.
    rows += [row("hot", "2026-01-02", i, (dt.datetime(2026, 1, 3) + i * dt.timedelta(hours=4)).isoformat()) for i in range(400)] + rows[:4]
    known = (dt.datetime(2026, 2, 5, 23) - dt.datetime(2026, 1, 3)) // dt.timedelta(hours=4)
    got = {str(r.order_month): tuple(r)[2:] for r in restatement.month_close_restatement(builders.orders(spark, rows).repartition(4)).collect()}
    assert got == {"2026-01-01": (5, 4, 7 + 2 + 10 + known, 5 + 7 + 3 + 399, 4, 4), "2026-02-01": (1, 1, 10, 10, 1, 1)}


def test_no_rows(spark):
    orders, stock = builders.orders(spark, []), builders.snapshots(spark, [])
    for df in (supply.stock_transfer_plan(stock), supply.on_time_in_full(orders, stock), supply.stock_flow_audit(stock, orders),
               demand.demand_spikes(orders), restatement.month_close_restatement(orders)):
        assert df.filter(F.lit(True)).count() == 0
