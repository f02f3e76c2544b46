"""Models are judged on held-out data against simple baselines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dockside.operators import models
from dockside.operators.current import current_forecasts, current_orders
from dockside.sources.tables import load_tables
from tests import builders


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    t = load_tables(spark, folder, ["customer_orders", "demand_forecast", "carriers", "warehouses"])
    return t, current_orders(t["customer_orders"])


def test_demand_model_beats_flat_history_on_held_out_days(inputs):
    _, orders = inputs
    rows = models.demand_forecast_backtest(orders)
    assert rows.select("forecast_date").distinct().count() == 14
    errors = models.forecast_errors(rows).first()
    assert errors["model_rmse"] < errors["flat_rmse"]


def test_demand_model_forecasts_unseen_days_for_every_pair(inputs):
    t, orders = inputs
    rows = models.demand_forecast_model(orders, current_forecasts(t["demand_forecast"]))
    last = orders.agg(F.max("order_date")).first()[0]
    assert {r[0] for r in rows.select("forecast_date").distinct().collect()} == {
        last + dt.timedelta(days=i) for i in range(1, 15)}
    pairs = orders.filter("warehouse_id is not null").select("warehouse_id", "sku").distinct().count()
    assert rows.count() == 14 * pairs


def _weekly_orders(spark, held_out_units):
    # Four weeks of history from Thursday, January 1: W1 sells 7 units of A each Monday.
    rows = [(f"M{day}", f"2026-01-{day:02d}", "N", "A", 7, None, None, "W1", "C1") for day in (5, 12, 19, 26)]
    rows += [("first", "2026-01-01", "N", "B", None, None, None, "W1", "C1"),
             ("nowhere", "2026-03-01", "N", "A", 5, None, None, None, "C1"),
             ("held", "2026-02-02", "N", "A", held_out_units, None, None, "W1", "C1"),
             ("new", "2026-02-03", "N", "C", 4, None, None, "W1", "C1"),
             ("last", "2026-02-11", "N", "A", None, None, None, "W1", "C1")]
    return builders.orders(spark, rows)


def test_backtest_by_hand(spark):
    rows = {(r["sku"], r["forecast_date"].isoformat()): r for r in
            models.demand_forecast_backtest(_weekly_orders(spark, 9)).collect()}
    # History: January 1 to 28, 28 days with four of each weekday.
    assert len(rows) == 2 * 14 and {day for _, day in rows} == {f"2026-01-{i}" for i in (29, 30, 31)} | {
        f"2026-02-{i:02d}" for i in range(1, 12)}
    assert {k for k, r in rows.items() if r["actual_units"]} == {("A", "2026-02-02")}
    assert rows["A", "2026-02-02"]["actual_units"] == 9
    assert all(r["flat_units"] == (1.0 if sku == "A" else 0.0) for (sku, _), r in rows.items())
    weights = {day: 0.5 ** ((28 - day) / 60) for day in range(1, 29)}
    level = sum(7 * weights[day] for day in (5, 12, 19, 26)) / sum(weights.values())
    assert rows["A", "2026-02-02"]["model_units"] == pytest.approx(level * (28 + 20) / (4 + 20))
    assert rows["A", "2026-02-03"]["model_units"] == pytest.approx(level * 20 / (4 + 20))
    assert rows["B", "2026-02-02"]["model_units"] == 0


def test_backtest_forecasts_do_not_see_held_out_units(spark):
    forecasts = lambda units: sorted(models.demand_forecast_backtest(_weekly_orders(spark, units)).drop("actual_units").collect())
    assert forecasts(9) == forecasts(9000)


def test_backtest_without_history_is_empty(spark):
    rows = [("O1", "2026-01-01", "N", "A", 7, None, None, "W1", "C1")]
    assert models.demand_forecast_backtest(builders.orders(spark, rows)).count() == 0
    assert models.demand_forecast_backtest(builders.orders(spark, [])).count() == 0


def test_delay_model_ranks_late_orders_above_chance(inputs):
    t, orders = inputs
    examples = models.delivered_examples(orders, t["carriers"], t["warehouses"])
    held_out = F.abs(F.xxhash64("order_id")) % 5 == 0
    model = models.delay_model_pipeline().fit(examples.filter(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction").evaluate(
        model.transform(examples.filter(held_out)))
    assert auc > 0.55


def test_delay_model_scores_every_open_order_once(inputs):
    t, orders = inputs
    scored = models.delivery_delay_model(orders, t["carriers"], t["warehouses"])
    open_orders = orders.filter(F.col("actual_delivery_date").isNull() & F.col("promised_delivery_date").isNotNull())
    rows = scored.collect()
    assert len(rows) == open_orders.count() == len({r["order_id"] for r in rows})
    assert all(0.0 < r["late_probability"] < 1.0 for r in rows)
