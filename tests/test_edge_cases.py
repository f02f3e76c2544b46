"""Edge cases: nulls, duplicate dimension rows, zero capacity, ties, empty feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockside.operators import capacity, delivery, inventory, planning
from dockside.plans.scorecard import kpi_summary
from dockside.sources.tables import MissingInputsError, load_tables
from tests.builders import orders, snapshots, table

WH = [("W1", "N", "North", 100, 1), ("W2", "S", "South", 0, 1)]
CR = [("C1", "Swift", "Parcel", 2), ("C2", "Haul", "LTL", 4)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_duplicate_carrier_rows_count_orders_twice(spark):
    od = orders(spark, [("O1", "2026-01-01", "N", "A", 5, "2026-01-03", "2026-01-02", "W1", "C1")])
    cr = table(spark, "carriers", CR + [CR[0]])
    assert rows(delivery.carrier_performance(od, cr)) == [("W1", "C1", "Swift", "Parcel", 2, 10, 2, 0.0, 100.0)]


def test_zero_capacity_days(spark):
    od = orders(spark, [
        ("O1", "2026-01-01", "N", "A", 5, None, None, "W2", "C1"),
        ("O2", "2026-01-02", "N", "A", 0, None, None, "W2", "C1"),
    ])
    days = capacity.scenario_days(capacity.daily_demand(od), table(spark, "warehouses", WH))
    base = {r["order_date"].day: r for r in days.filter(F.col("scenario") == "Baseline").collect()}
    assert base[1]["utilization_percent"] is None and base[1]["capacity_risk_flag"] == "HIGH RISK"
    assert base[2]["utilization_percent"] is None and base[2]["capacity_risk_flag"] == "NORMAL"


def test_missing_capacity_fails_naming_the_warehouse(spark):
    od = orders(spark, [("O1", "2026-01-01", "N", "A", 5, None, None, "W9", "C1")])
    days = capacity.scenario_days(capacity.daily_demand(od), table(spark, "warehouses", WH))
    with pytest.raises(Exception, match="W9"):
        days.collect()


def test_missing_inputs_are_reported_together(spark, small_dir, scratch):
    with pytest.raises(MissingInputsError) as err:
        load_tables(spark, scratch, ["customer_orders", "inventory"])
    assert "customer_orders" in str(err.value) and "inventory" in str(err.value)
    assert err.value.missing == ["customer_orders", "inventory"]


def test_calendar_spine_rejects_delivery_before_order(spark):
    od = orders(spark, [("O1", "2026-01-05", "N", "A", 5, None, "2026-01-03", "W1", "C1")])
    with pytest.raises(Exception, match="O1"):
        planning.calendar_spine(od).collect()


def test_backlog_matches_a_day_by_day_loop(spark):
    # Made-up demand with a zero-capacity site and days without orders.
    demand = {("W1", 1): 150, ("W1", 2): 20, ("W1", 5): 300, ("W2", 3): 4}
    od = orders(spark, [(f"O{w}{dday}", f"2026-01-{dday:02d}", "N", "A", u, None, None, w, "C1")
                        for (w, dday), u in demand.items()])
    wh = table(spark, "warehouses", WH + [("W3", "X", "West", None, 1)])
    got = {(r[0], r[1].day if r[1].month == 1 else None): tuple(r[2:])
           for r in capacity.capacity_backlog(capacity.daily_demand(od), wh,
                                              dt.date(2026, 1, 1), dt.date(2026, 1, 10)).collect()}
    for w, cap in [("W1", 100), ("W2", 0)]:
        backlog = 0
        for day in range(1, 11):
            d = demand.get((w, day), 0)
            available = backlog + d
            shipped = min(available, cap)
            backlog = available - shipped
            assert got[(w, day)] == (d, shipped, backlog)
    assert not any(k[0] == "W3" for k in got)


def test_order_stock_asof_matches_brute_force(spark):
    inv = snapshots(spark, [
        ("2026-01-01", "W1", "A", 10, 5, 1.0), ("2026-01-03", "W1", "A", 2, 5, 1.0),
        ("2026-01-04", "W1", "A", None, 5, 1.0), ("2026-01-02", "W1", "B", 7, None, 1.0),
    ])
    od = orders(spark, [
        ("O1", "2026-01-01", "N", "A", 1, None, None, "W1", "C1"),
        ("O2", "2026-01-02", "N", "A", 1, None, None, "W1", "C1"),
        ("O3", "2026-01-03", "N", "A", 1, None, None, "W1", "C1"),
        ("O4", "2026-01-09", "N", "A", 1, None, None, "W1", "C1"),
        ("O5", "2026-01-01", "N", "B", 1, None, None, "W1", "C1"),
        ("O6", "2026-01-05", "N", "B", 1, None, None, "W1", "C1"),
        ("O7", "2026-01-05", "N", "a", 1, None, None, "W1", "C1"),
        ("O8", "2026-01-05", "N", "A", 1, None, None, None, "C1"),
    ])
    got = {r["order_id"]: (r["snapshot_date"], r["on_hand_units"], r["reorder_point"], r["below_reorder"])
           for r in inventory.order_stock_asof(od, inv).collect()}
    D = dt.date
    assert got == {
        "O1": (D(2026, 1, 1), 10, 5, False), "O2": (D(2026, 1, 1), 10, 5, False),
        "O3": (D(2026, 1, 3), 2, 5, True), "O4": (D(2026, 1, 4), None, 5, False),
        "O5": (None, None, None, None), "O6": (D(2026, 1, 2), 7, None, False),
        "O7": (None, None, None, None),
    }


def test_planning_properties(spark, small_dir):
    t = load_tables(spark, small_dir, ["customer_orders", "carrier_risk", "warehouse_surcharge",
                                       "warehouses", "inventory"])
    from dockside.operators.current import current_orders
    od = current_orders(t["customer_orders"])
    out = planning.delivery_outcomes(od, t["carrier_risk"], t["warehouse_surcharge"])
    sums = out.groupBy("order_id").agg(F.sum("probability").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    assert all(abs(r["p"] - 1.0) < 1e-12 and r["n"] == 4 for r in sums)
    placed = od.filter(F.col("warehouse_id").isNotNull())
    assert (planning.daily_actuals(od).agg(F.sum("actual_units")).first()[0]
            == placed.agg(F.sum("ordered_units")).first()[0])
    grid = planning.snapshot_grid(t["warehouses"], t["inventory"])
    n_wh = t["warehouses"].select("warehouse_id").distinct().count()
    n_sku = t["inventory"].select("sku").distinct().count()
    assert grid.count() == 90 * n_wh * n_sku


def test_repartitioning_changes_no_report(spark, small_dir):
    t = load_tables(spark, small_dir, ["customer_orders", "carriers", "inventory"])
    from dockside.operators.current import current_orders, current_snapshots
    a = delivery.carrier_performance(current_orders(t["customer_orders"]), t["carriers"]).collect()
    b = delivery.carrier_performance(current_orders(t["customer_orders"].repartition(7)), t["carriers"]).collect()
    assert a == b
    k1 = inventory.inventory_kpis(current_snapshots(t["inventory"]), current_orders(t["customer_orders"])).collect()
    k2 = inventory.inventory_kpis(current_snapshots(t["inventory"].repartition(5)),
                                  current_orders(t["customer_orders"].repartition(3))).collect()
    assert k1 == k2


def test_weekly_headroom_uses_iso_weeks_across_new_year(spark):
    # 2026-12-31 is a Thursday of ISO week 53 of 2026; 2027-01-01 and -03 share it.
    od = orders(spark, [
        ("O1", "2026-12-31", "N", "A", 60, None, None, "W1", "C1"),
        ("O2", "2027-01-01", "N", "A", 130, None, None, "W1", "C1"),
        ("O3", "2027-01-03", "N", "A", 10, None, None, "W1", "C1"),
        ("O4", "2027-01-04", "N", "A", 10, None, None, "W1", "C1"),
    ])
    wh = table(spark, "warehouses", WH[:1])
    days = capacity.scenario_days(capacity.daily_demand(od), wh)
    out = capacity.capacity_headroom_by_week(days).filter(F.col("scenario") == "Baseline")
    got = sorted(rows(out.select("iso_year", "iso_week", "days_with_orders", "headroom_units",
                                 "min_daily_headroom_units", "days_over_capacity", "avg_daily_headroom_units")))
    assert got == [(2026, 53, 3, 100, -30, 1, 33.33), (2027, 1, 1, 90, 90, 0, 90.0)]


def test_lane_breaches_follow_the_asof_snapshot(spark):
    od = orders(spark, [
        ("O1", "2026-01-01", "N", "A", 5, None, None, "W1", "C1"),   # before any snapshot
        ("O2", "2026-01-03", "N", "A", 7, None, None, "W1", "C1"),   # sees the low 01-02 count
        ("O3", "2026-01-05", "N", "A", 9, None, None, "W1", "C1"),   # sees the restocked 01-04 count
        ("O4", "2026-01-05", "N", "A", 4, None, None, "W1", None),   # lane with no carrier
    ])
    inv = snapshots(spark, [
        ("2026-01-02", "W1", "A", 3, 10, 1.0),
        ("2026-01-04", "W1", "A", 50, 10, 1.0),
    ])
    got = sorted(rows(inventory.reorder_breaches_by_lane(od, inv)), key=lambda r: (r[1] is None, r[1]))
    assert got == [("W1", "C1", 3, 2, 1, 7, 0.5), ("W1", None, 1, 1, 0, 0, 0.0)]


def test_monthly_turnover_keeps_stock_months_only(spark):
    od = orders(spark, [
        ("O1", "2026-01-10", "N", "A", 20, None, None, "W1", "C1"),
        ("O2", "2026-02-10", "N", "A", 99, None, None, "W1", "C1"),  # no February snapshot
    ])
    inv = snapshots(spark, [
        ("2026-01-01", "W1", "A", 10, 5, 1.0),
        ("2026-01-02", "W1", "A", 30, 5, 1.0),
        ("2026-03-01", "W1", "A", 2, 5, 1.0),
    ])
    out = inventory.inventory_turnover_monthly(inv, od).select(
        "month", "snapshot_days", "ordered_units", "inventory_turnover", "inventory_status")
    assert sorted(rows(out)) == [("2026-01", 2, 20, 1.0, "HEALTHY"), ("2026-03", 1, 0, 0.0, "REORDER RISK")]
