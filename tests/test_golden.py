"""Reports on a small hand-worked fixture, compared with hand-computed rows."""

from __future__ import annotations

import pytest

from dockside.operators import capacity, delivery, inventory
from dockside.plans.scorecard import kpi_summary
from tests.builders import forecasts, orders, snapshots, table


@pytest.fixture(scope="module")
def fx(spark):
    wh = table(spark, "warehouses", [("W1", "North Hub", "North", 100, 80), ("W2", "South Hub", "South", 45, 40)])
    cr = table(spark, "carriers", [("C1", "Swift", "Parcel", 2), ("C2", "Haul", "LTL", 4)])
    od = orders(spark, [
        ("O1", "2026-01-01", "North", "A", 30, "2026-01-03", "2026-01-03", "W1", "C1"),
        ("O2", "2026-01-01", "South", "B", 20, "2026-01-03", "2026-01-02", "W1", "C1"),
        ("O3", "2026-01-02", "North", "A", 85, "2026-01-04", "2026-01-06", "W1", "C1"),
        ("O4", "2026-01-01", "South", "A", 10, "2026-01-03", "2026-01-03", "W2", "C1"),
        ("O5", "2026-01-03", "South", "A", 15, "2026-01-07", "2026-01-10", "W2", "C2"),
        ("O6", "2026-01-03", "North", "B", 15, "2026-01-07", None, "W2", "C2"),
        ("O7", "2026-01-03", "North", "B", 4, "2026-01-05", "2026-01-05", "W2", "C9"),
    ])
    inv = snapshots(spark, [
        ("2026-01-01", "W1", "A", 100, 50, 10.00), ("2026-01-02", "W1", "A", 60, 80, 12.00),
        ("2026-01-01", "W1", "B", 40, 50, 2.50), ("2026-01-02", "W1", "B", 60, 30, 3.50),
        ("2026-01-01", "W2", "A", 0, 10, 5.00), ("2026-01-01", "W2", "C", 30, 10, 4.00),
    ])
    fc = forecasts(spark, [
        ("2026-01-01", "A", "W1", 40, 30), ("2026-01-02", "A", "W1", 75, 85),
        ("2026-01-01", "B", "W1", 50, 20), ("2026-01-01", "A", "W2", 12, 10),
        ("2026-01-03", "A", "W2", 16, 15), ("2026-01-01", "C", "W2", 5, 0),
    ])
    return {"warehouses": wh, "carriers": cr, "orders": od, "inventory": inv, "forecast": fc}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_carrier_performance(fx):
    got = rows(delivery.carrier_performance(fx["orders"], fx["carriers"]))
    assert got == [
        ("W2", "C2", "Haul", "LTL", 2, 30, 0, 3.0, 0.0),
        ("W1", "C1", "Swift", "Parcel", 3, 135, 2, 0.67, 66.67),
        ("W2", "C1", "Swift", "Parcel", 1, 10, 1, 0.0, 100.0),
    ]


def test_inventory_kpis(fx):
    got = rows(inventory.inventory_kpis(fx["inventory"], fx["orders"]))
    assert got == [
        ("W1", "A", 80.0, 60, 65.0, 11.0, 115, 1.44, 880.0, "REORDER RISK"),
        ("W2", "A", 0.0, 0, 10.0, 5.0, 25, None, 0.0, "REORDER RISK"),
        ("W1", "B", 50.0, 40, 40.0, 3.0, 20, 0.4, 150.0, "HEALTHY"),
        ("W2", "C", 30.0, 30, 10.0, 4.0, 0, 0.0, 120.0, "HEALTHY"),
    ]


def _analysis(fx):
    days = capacity.scenario_days(capacity.daily_demand(fx["orders"]), fx["warehouses"])
    return capacity.scenario_analysis(days)


def test_scenario_analysis(fx):
    assert rows(_analysis(fx)) == [
        ("W1", "Baseline", 67.5, 85.0, 1),
        ("W1", "Capacity Constraint -10%", 75.0, 94.44, 1),
        ("W1", "Peak Demand +15%", 77.5, 98.0, 1),
        ("W1", "Promotion Surge +25%", 84.0, 106.0, 1),
        ("W2", "Baseline", 48.89, 75.56, 0),
        ("W2", "Capacity Constraint -10%", 55.0, 85.0, 1),
        ("W2", "Peak Demand +15%", 56.67, 86.67, 1),
        ("W2", "Promotion Surge +25%", 60.0, 93.33, 1),
    ]


def test_chart_extracts(fx):
    perf = delivery.carrier_performance(fx["orders"], fx["carriers"])
    otif = rows(delivery.otif_by_carrier(perf))
    assert [r[0] for r in otif] == ["Haul", "Swift"]
    assert otif[0][1] == pytest.approx(0.0, abs=1e-9)
    assert otif[1][1] == pytest.approx(83.335, abs=1e-9)
    util = rows(capacity.scenario_utilization(_analysis(fx)))
    want = [("Baseline", 58.195), ("Capacity Constraint -10%", 65.0),
            ("Peak Demand +15%", 67.085), ("Promotion Surge +25%", 72.0)]
    assert [r[0] for r in util] == [w[0] for w in want]
    for (_, g), (_, w) in zip(util, want):
        assert g == pytest.approx(w, abs=1e-9)
