"""Planning rules applied to real tables.

Promise dates from carrier SLAs, rule-based delay risk per lane and its
delivery-day distribution, calendar spines, the expected snapshot grid,
seasonal stock factors, and a naive factor forecast from order history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import clip0, rint_long, sum0
from dockside.operators.current import CURRENT_ORDERS_CTE, CURRENT_SNAPSHOTS_CTE
from dockside.operators.products import every_pair

BASE_DELAY_RISK = 0.10
# Share of a late delivery's probability falling on one, two and three days late.
LATE_DAY_SHARES = (0.55, 0.30, 0.15)

PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)



def promise_dates(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Promised date = order date + the carrier's contracted SLA days.

    One row per order and distinct SLA of its carrier; an order whose
    carrier is null, unlisted or without SLA gets one row with a null date.
    """
    slas = carriers.select("carrier_id", "contracted_sla_days").distinct()
    joined = orders.select("order_id", "order_date", "carrier_id").join(slas, "carrier_id", "left")
    return joined.select(
        "order_id", "order_date", "carrier_id",
        F.date_add("order_date", F.col("contracted_sla_days")).alias("promised_delivery_date"))


def with_delay_risk(orders: DataFrame, carrier_risk: DataFrame, warehouse_surcharge: DataFrame,
                    base: float = BASE_DELAY_RISK) -> DataFrame:
    """Add delay_risk: the carrier's rate (else ``base``) plus the site surcharge.

    Both rule tables hold one row per id; Spark broadcasts them when small.
    """
    risk = carrier_risk.select("carrier_id", F.col("delay_risk").alias("_carrier_rate"))
    surcharge = warehouse_surcharge.select("warehouse_id", F.col("surcharge").alias("_surcharge"))
    joined = orders.join(risk, "carrier_id", "left").join(surcharge, "warehouse_id", "left")
    rate = F.coalesce("_carrier_rate", F.lit(float(base))) + F.coalesce("_surcharge", F.lit(0.0))
    return joined.withColumn("delay_risk", rate).drop("_carrier_rate", "_surcharge")


def lane_delay_risk(orders: DataFrame, carrier_risk: DataFrame, warehouse_surcharge: DataFrame,
                    base: float = BASE_DELAY_RISK) -> DataFrame:
    """Rule-based late-delivery probability for each order."""
    return with_delay_risk(orders, carrier_risk, warehouse_surcharge, base).select(
        "order_id", "carrier_id", "warehouse_id", "delay_risk")


def delivery_outcomes(orders: DataFrame, carrier_risk: DataFrame, warehouse_surcharge: DataFrame,
                      shares=LATE_DAY_SHARES, base: float = BASE_DELAY_RISK) -> DataFrame:
    """Four rows per promised order: delivery 0 to 3 days late with probabilities."""
    risky = with_delay_risk(orders.filter(F.col("promised_delivery_date").isNotNull()),
                            carrier_risk, warehouse_surcharge, base)
    risk = F.col("delay_risk")
    outcomes = F.array(
        F.struct(F.lit(0).alias("d"), (F.lit(1.0) - risk).alias("p")),
        *[F.struct(F.lit(i + 1).alias("d"), (risk * F.lit(float(s))).alias("p")) for i, s in enumerate(shares)],
    )
    out = risky.select("order_id", "promised_delivery_date", F.explode(outcomes).alias("_o"))
    return out.select(
        "order_id", F.col("_o.d").cast("int").alias("delay_days"),
        F.date_add("promised_delivery_date", F.col("_o.d")).alias("delivery_date"),
        F.col("_o.p").alias("probability"))


def calendar_spine(orders: DataFrame) -> DataFrame:
    """One row per day each delivered order spent from order to delivery.

    An order delivered before its order date fails the job, naming it.
    """
    delivered = orders.filter(F.col("order_date").isNotNull() & F.col("actual_delivery_date").isNotNull())
    start, end = F.col("order_date"), F.col("actual_delivery_date")
    days = F.when(end < start, F.raise_error(F.concat(
        F.lit("order "), F.col("order_id"), F.lit(" was delivered before its order date")))
    ).otherwise(F.sequence(start, end))
    return delivered.select("order_id", F.explode(days).alias("day"))


def snapshot_grid(warehouses: DataFrame, inventory: DataFrame,
                  start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Every expected snapshot key: each day x each warehouse x each stocked SKU.

    The SKU side is the distributed one; its rows are paired with the
    warehouses, then expanded over the days.
    """
    skus = inventory.filter(F.col("sku").isNotNull()).select("sku").distinct()
    sites = warehouses.filter(F.col("warehouse_id").isNotNull()).select("warehouse_id").distinct()
    return every_pair(skus, sites).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("snapshot_date"), "warehouse_id", "sku")


def seasonal_stock(snapshots: DataFrame, stock_factors: DataFrame) -> DataFrame:
    """Stock times the factor for its site and calendar month (else 1),
    truncated toward zero and raised to 0 if negative."""
    factors = stock_factors.select(
        "warehouse_id", F.col("month").cast("int").alias("_month"), "factor").distinct()
    keyed = snapshots.withColumn("_month", F.month("snapshot_date"))
    joined = keyed.join(factors, ["warehouse_id", "_month"], "left")
    factor = F.coalesce("factor", F.lit(1.0))
    adjusted = clip0((F.col("on_hand_units") * factor).cast("bigint"))
    return joined.select(
        "snapshot_date", "warehouse_id", "sku", "on_hand_units",
        factor.alias("factor"), adjusted.alias("adjusted_on_hand_units"))


def daily_actuals(orders: DataFrame) -> DataFrame:
    """Daily ordered units per SKU and warehouse, in the forecast table's layout."""
    return (orders.filter(F.col("warehouse_id").isNotNull())
            .groupBy(F.col("order_date").alias("forecast_date"), "sku", "warehouse_id")
            .agg(sum0("ordered_units").alias("actual_units")))


def factor_forecast(actuals: DataFrame, factor: float | Column = 1.03) -> DataFrame:
    """Naive forecast: actual units times a factor, rounded half to even, at least 0."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    units = clip0(rint_long(F.col("actual_units").cast("double") * f))
    return actuals.select("forecast_date", "sku", "warehouse_id",
                          units.alias("forecast_units"), "actual_units")


PROMISE_DATES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
slas AS (SELECT DISTINCT carrier_id, contracted_sla_days FROM carriers)
SELECT o.order_id, o.order_date, o.carrier_id,
       CAST(o.order_date + s.contracted_sla_days AS DATE) AS promised_delivery_date
FROM current_orders o LEFT JOIN slas s ON o.carrier_id = s.carrier_id
"""

LANE_DELAY_RISK_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT o.order_id, o.carrier_id, o.warehouse_id,
       coalesce(r.delay_risk, 0.10) + coalesce(s.surcharge, 0.0) AS delay_risk
FROM current_orders o
LEFT JOIN carrier_risk r ON o.carrier_id = r.carrier_id
LEFT JOIN warehouse_surcharge s ON o.warehouse_id = s.warehouse_id
"""

DELIVERY_OUTCOMES_SQL = f"""
WITH risk AS (
  SELECT o.order_id, o.promised_delivery_date,
         coalesce(r.delay_risk, 0.10) + coalesce(s.surcharge, 0.0) AS risk
  FROM (SELECT * FROM customer_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) o
  LEFT JOIN carrier_risk r ON o.carrier_id = r.carrier_id
  LEFT JOIN warehouse_surcharge s ON o.warehouse_id = s.warehouse_id
  WHERE o.promised_delivery_date IS NOT NULL
)
SELECT order_id, 0 AS delay_days, promised_delivery_date AS delivery_date, 1.0 - risk AS probability FROM risk
UNION ALL SELECT order_id, 1, CAST(promised_delivery_date + 1 AS DATE), risk * 0.55 FROM risk
UNION ALL SELECT order_id, 2, CAST(promised_delivery_date + 2 AS DATE), risk * 0.30 FROM risk
UNION ALL SELECT order_id, 3, CAST(promised_delivery_date + 3 AS DATE), risk * 0.15 FROM risk
"""

CALENDAR_SPINE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, CAST(unnest(generate_series(order_date, actual_delivery_date, INTERVAL 1 DAY)) AS DATE) AS day
FROM current_orders WHERE actual_delivery_date IS NOT NULL
"""

SNAPSHOT_GRID_SQL = """
SELECT CAST(d.day AS DATE) AS snapshot_date, w.warehouse_id, s.sku
FROM generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) AS d(day)
CROSS JOIN (SELECT DISTINCT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL) w
CROSS JOIN (SELECT DISTINCT sku FROM inventory WHERE sku IS NOT NULL) s
"""

SEASONAL_STOCK_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE},
f AS (SELECT DISTINCT warehouse_id, month, factor FROM stock_factors)
SELECT s.snapshot_date, s.warehouse_id, s.sku, s.on_hand_units, coalesce(f.factor, 1.0) AS factor,
       CASE WHEN trunc(s.on_hand_units * coalesce(f.factor, 1.0)) < 0 THEN 0
            ELSE CAST(trunc(s.on_hand_units * coalesce(f.factor, 1.0)) AS BIGINT) END AS adjusted_on_hand_units
FROM current_snapshots s
LEFT JOIN f ON f.warehouse_id = s.warehouse_id AND f.month = month(s.snapshot_date)
"""

DAILY_ACTUALS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_date AS forecast_date, sku, warehouse_id,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS actual_units
FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY 1, 2, 3
"""

FACTOR_FORECAST_SQL = f"""
SELECT forecast_date, sku, warehouse_id,
       CASE WHEN round_even(actual_units * CAST(1.03 AS DOUBLE), 0) < 0 THEN 0
            ELSE CAST(round_even(actual_units * CAST(1.03 AS DOUBLE), 0) AS BIGINT) END AS forecast_units,
       actual_units
FROM ({DAILY_ACTUALS_SQL}) a
"""
