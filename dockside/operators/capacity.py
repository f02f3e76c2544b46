"""Warehouse capacity under what-if scenarios, backlog and risk streaks.

Daily demand is the summed ordered units of the current orders per
warehouse and order day; days without orders have no row. A scenario scales
demand and capacity by its multipliers, each rounded to whole units with
ties to even; utilization is demand over capacity in percent, rounded to two
decimals with ties to even. A day is HIGH RISK at utilization of at least
85, or at zero capacity with positive demand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import r2, rint_long, safe_ratio, sum0
from dockside.operators.current import CURRENT_ORDERS_CTE
from dockside.operators.products import every_pair

# The four standard what-if scenarios: name, demand multiplier, capacity multiplier.
STANDARD_SCENARIOS: tuple[tuple[str, float, float], ...] = (
    ("Baseline", 1.00, 1.00),
    ("Peak Demand +15%", 1.15, 1.00),
    ("Promotion Surge +25%", 1.25, 1.00),
    ("Capacity Constraint -10%", 1.00, 0.90),
)

HIGH_RISK = "HIGH RISK"
NORMAL = "NORMAL"
RISK_THRESHOLD = 85.0

PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)

_RULE_TYPE = "array<struct<scenario:string,demand_multiplier:double,capacity_multiplier:double>>"


def daily_demand(orders: DataFrame) -> DataFrame:
    """Units and orders per (warehouse_id, order_date) over days with orders."""
    return (orders.filter(F.col("warehouse_id").isNotNull())
            .groupBy("warehouse_id", "order_date")
            .agg(sum0("ordered_units").alias("ordered_units"), F.count(F.lit(1)).alias("orders")))


def scenario_rule_list(rules: Sequence[tuple[str, float, float]] = STANDARD_SCENARIOS) -> Column:
    """Scenario rules given in code, as one array literal."""
    return F.array(*[
        F.struct(F.lit(name).alias("scenario"),
                 F.lit(float(dm)).cast("double").alias("demand_multiplier"),
                 F.lit(float(cm)).cast("double").alias("capacity_multiplier"))
        for name, dm, cm in rules
    ]).cast(_RULE_TYPE)


def scenario_days(daily: DataFrame, warehouses: DataFrame, scenarios: DataFrame | None = None) -> DataFrame:
    """Utilization and risk flag per warehouse, order day and scenario.

    Scenarios are the standard four, or all rows of a scenario table.

    A warehouse with orders but no capacity (null or not listed) fails the
    job with an error naming it, as soon as its first day is evaluated.
    """
    capacity = warehouses.select("warehouse_id", "daily_capacity_units")
    cap = F.col("daily_capacity_units")
    checked = daily.join(capacity, "warehouse_id", "left").withColumn(
        "daily_capacity_units",
        F.when(cap.isNull(), F.raise_error(F.concat(
            F.lit("warehouse "), F.col("warehouse_id"),
            F.lit(" has orders but no daily capacity")))).otherwise(cap).cast("bigint"))
    if scenarios is None:
        expanded = checked.withColumn("_rule", F.explode(scenario_rule_list()))
    else:
        expanded = every_pair(checked, scenarios.select(F.struct(
            "scenario", F.col("demand_multiplier").cast("double").alias("demand_multiplier"),
            F.col("capacity_multiplier").cast("double").alias("capacity_multiplier")).alias("_rule")))
    demand = rint_long(F.col("ordered_units") * F.col("_rule.demand_multiplier"))
    capacity_units = rint_long(F.col("daily_capacity_units") * F.col("_rule.capacity_multiplier"))
    scaled = expanded.select(
        "warehouse_id", "order_date", F.col("_rule.scenario").alias("scenario"),
        "ordered_units", "daily_capacity_units",
        demand.alias("scenario_demand_units"), capacity_units.alias("scenario_capacity_units"))
    util = r2(safe_ratio("scenario_demand_units", "scenario_capacity_units") * F.lit(100.0))
    risky = (F.col("utilization_percent") >= RISK_THRESHOLD) | (
        (F.col("scenario_capacity_units") == 0) & (F.col("scenario_demand_units") > 0))
    return scaled.withColumn("utilization_percent", util).withColumn(
        "capacity_risk_flag", F.when(risky, F.lit(HIGH_RISK)).otherwise(F.lit(NORMAL)))


def _hundredths_mean(c: str) -> Column:
    # Mean of two-decimal values in whole hundredths: exact and independent
    # of partitioning. The caller decides whether to round it.
    return F.try_divide(F.sum(rint_long(F.col(c) * 100)).cast("double"), F.count(c).cast("double"))


def scenario_analysis(days: DataFrame) -> DataFrame:
    """Mean and peak utilization and high-risk days per warehouse and scenario."""
    return (days.groupBy("warehouse_id", "scenario").agg(
        (F.rint(_hundredths_mean("utilization_percent")) / F.lit(100.0)).alias("avg_utilization_percent"),
        r2(F.max("utilization_percent")).alias("max_utilization_percent"),
        F.count_if(F.col("capacity_risk_flag") == HIGH_RISK).alias("high_risk_days"),
    ).orderBy("warehouse_id", "scenario"))


def scenario_utilization(analysis: DataFrame) -> DataFrame:
    """Unweighted, unrounded mean of warehouse utilization per scenario."""
    return (analysis.groupBy("scenario")
            .agg((_hundredths_mean("avg_utilization_percent") / F.lit(100.0)).alias("avg_utilization_percent"))
            .orderBy("scenario"))


def capacity_backlog(daily: DataFrame, warehouses: DataFrame,
                     start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Day-by-day backlog when demand beyond capacity carries over.

    With S the running sum of (demand - capacity), the backlog after day t
    is S_t - min(0, min of S up to t): the carry-over recursion
    b_t = max(0, b_{t-1} + d_t - c) in closed form, so it runs as two
    running-window aggregates per warehouse instead of a sequential loop.
    """
    # Warehouses with at least one order, on whatever day.
    caps = (warehouses.filter(F.col("daily_capacity_units").isNotNull())
            .select("warehouse_id", F.col("daily_capacity_units").alias("_cap"))
            .join(daily.select("warehouse_id").distinct(), "warehouse_id", "left_semi"))
    days = caps.withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    demand = daily.select("warehouse_id", F.col("order_date").alias("day"), F.col("ordered_units").alias("_d"))
    joined = days.join(demand, ["warehouse_id", "day"], "left").withColumn(
        "demand_units", F.coalesce("_d", F.lit(0).cast("bigint")))
    running = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy("warehouse_id").orderBy("day")
    s = joined.withColumn("_s", F.sum(F.col("demand_units") - F.col("_cap")).over(running))
    b = s.withColumn("backlog_units", F.col("_s") - F.least(F.min("_s").over(running), F.lit(0)))
    prev = F.coalesce(F.lag("backlog_units", 1).over(ordered), F.lit(0))
    return b.select(
        "warehouse_id", "day", "demand_units",
        F.least(prev + F.col("demand_units"), F.col("_cap")).cast("bigint").alias("shipped_units"),
        F.col("backlog_units").cast("bigint").alias("backlog_units"),
    )


def high_risk_streaks(days: DataFrame, scenario: str = "Baseline") -> DataFrame:
    """Longest run of consecutive high-risk days per warehouse.

    Consecutive days minus their rank within the warehouse give one constant
    per run (gaps and islands), so runs are found by grouping.
    """
    base = days.filter(F.col("scenario") == scenario)
    warehouses = base.groupBy("warehouse_id").agg(
        F.count_if(F.col("capacity_risk_flag") == HIGH_RISK).alias("high_risk_days"))
    risky = base.filter(F.col("capacity_risk_flag") == HIGH_RISK)
    w = Window.partitionBy("warehouse_id").orderBy("order_date")
    runs = (risky.withColumn("_run", F.date_sub("order_date", F.row_number().over(w)))
            .groupBy("warehouse_id", "_run")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("order_date").alias("_start")))
    best_w = Window.partitionBy("warehouse_id").orderBy(F.desc("_len"), F.asc("_start"))
    best = runs.withColumn("_pick", F.row_number().over(best_w)).filter(F.col("_pick") == 1)
    joined = warehouses.join(best.select("warehouse_id", "_len", "_start"), "warehouse_id", "left")
    return joined.select(
        "warehouse_id",
        F.coalesce("_len", F.lit(0)).cast("int").alias("longest_streak_days"),
        F.col("_start").alias("streak_start"),
        "high_risk_days",
    )


def peak_utilization_days(days: DataFrame, k: int = 10, scenario: str = "Baseline") -> DataFrame:
    """The k warehouse-days with the highest utilization under a scenario."""
    order = [F.desc("utilization_percent"), F.asc("warehouse_id"), F.asc("order_date")]
    top = (days.filter((F.col("scenario") == scenario) & F.col("utilization_percent").isNotNull())
           .orderBy(*order).limit(k))
    # The ranking window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "warehouse_id", "order_date", "ordered_units", "daily_capacity_units", "utilization_percent")


def rolling_demand_7d(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day units, orders and active days per warehouse day."""
    w = Window.partitionBy("warehouse_id").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select(
        "warehouse_id", "order_date",
        F.sum("ordered_units").over(w).alias("units_7d"),
        F.sum("orders").over(w).alias("orders_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def _rules_sql(rules) -> str:
    rows = ", ".join(f"('{n}', CAST({dm!r} AS DOUBLE), CAST({cm!r} AS DOUBLE))" for n, dm, cm in rules)
    return f"(VALUES {rows}) AS r(scenario, demand_multiplier, capacity_multiplier)"


DAILY_DEMAND_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT warehouse_id, order_date, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units,
       CAST(count(*) AS BIGINT) AS orders
FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id, order_date
"""


def scenario_days_sql(rules_from: str) -> str:
    return f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
d AS (
  SELECT d.warehouse_id, d.order_date, r.scenario, d.ordered_units, w.daily_capacity_units,
         CAST(round_even(d.ordered_units * r.demand_multiplier, 0) AS BIGINT) AS scenario_demand_units,
         CAST(round_even(w.daily_capacity_units * r.capacity_multiplier, 0) AS BIGINT) AS scenario_capacity_units
  FROM daily d LEFT JOIN warehouses w ON d.warehouse_id = w.warehouse_id, {rules_from}
), u AS (
  SELECT *, round_even(CAST(scenario_demand_units AS DOUBLE) / nullif(scenario_capacity_units, 0) * 100 * 100, 0) / 100
           AS utilization_percent
  FROM d
)
SELECT *, CASE WHEN utilization_percent >= 85 OR (scenario_capacity_units = 0 AND scenario_demand_units > 0)
               THEN 'HIGH RISK' ELSE 'NORMAL' END AS capacity_risk_flag
FROM u
"""


def scenario_analysis_sql(rules_from: str) -> str:
    return f"""
SELECT warehouse_id, scenario,
       round_even(CAST(sum(round_even(utilization_percent * 100, 0)) AS DOUBLE) / nullif(count(utilization_percent), 0), 0) / 100
         AS avg_utilization_percent,
       round_even(max(utilization_percent) * 100, 0) / 100 AS max_utilization_percent,
       CAST(count(CASE WHEN capacity_risk_flag = 'HIGH RISK' THEN 1 END) AS BIGINT) AS high_risk_days
FROM ({scenario_days_sql(rules_from)}) s
GROUP BY warehouse_id, scenario
"""


SCENARIO_DAYS_SQL = scenario_days_sql(_rules_sql(STANDARD_SCENARIOS))
SCENARIO_ANALYSIS_SQL = scenario_analysis_sql(_rules_sql(STANDARD_SCENARIOS))
CUSTOM_SCENARIO_ANALYSIS_SQL = scenario_analysis_sql(
    "(SELECT scenario, CAST(demand_multiplier AS DOUBLE) AS demand_multiplier, "
    "CAST(capacity_multiplier AS DOUBLE) AS capacity_multiplier FROM scenarios) AS r")

SCENARIO_UTILIZATION_SQL = f"""
SELECT scenario,
       CAST(sum(round_even(avg_utilization_percent * 100, 0)) AS DOUBLE) / nullif(count(avg_utilization_percent), 0) / 100
         AS avg_utilization_percent
FROM ({SCENARIO_ANALYSIS_SQL}) a GROUP BY scenario
"""

ROLLING_DEMAND_7D_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL})
SELECT a.warehouse_id, a.order_date,
       CAST(sum(b.ordered_units) AS BIGINT) AS units_7d,
       CAST(sum(b.orders) AS BIGINT) AS orders_7d,
       CAST(count(*) AS INTEGER) AS active_days_7d
FROM daily a JOIN daily b ON a.warehouse_id = b.warehouse_id
 AND b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY a.warehouse_id, a.order_date
"""

PEAK_UTILIZATION_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY utilization_percent DESC, warehouse_id, order_date) AS INTEGER) AS rank,
       warehouse_id, order_date, ordered_units, daily_capacity_units, utilization_percent
FROM ({SCENARIO_DAYS_SQL}) s
WHERE scenario = 'Baseline' AND utilization_percent IS NOT NULL
ORDER BY utilization_percent DESC, warehouse_id, order_date
LIMIT 10
"""

HIGH_RISK_STREAKS_SQL = f"""
WITH base AS (SELECT * FROM ({SCENARIO_DAYS_SQL}) s WHERE scenario = 'Baseline'),
hr AS (
  SELECT warehouse_id, order_date,
         order_date - CAST(row_number() OVER (PARTITION BY warehouse_id ORDER BY order_date) AS INTEGER) AS grp
  FROM base WHERE capacity_risk_flag = 'HIGH RISK'
), runs AS (
  SELECT warehouse_id, grp, count(*) AS len, min(order_date) AS start FROM hr GROUP BY 1, 2
), best AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY len DESC, start) = 1
), wh AS (
  SELECT warehouse_id, CAST(count(CASE WHEN capacity_risk_flag = 'HIGH RISK' THEN 1 END) AS BIGINT) AS high_risk_days
  FROM base GROUP BY warehouse_id
)
SELECT wh.warehouse_id, CAST(coalesce(best.len, 0) AS INTEGER) AS longest_streak_days,
       best.start AS streak_start, wh.high_risk_days
FROM wh LEFT JOIN best ON wh.warehouse_id = best.warehouse_id
"""

CAPACITY_BACKLOG_SQL = f"""
WITH RECURSIVE daily AS ({DAILY_DEMAND_SQL}),
caps AS (
  SELECT warehouse_id, daily_capacity_units AS c FROM warehouses
  WHERE daily_capacity_units IS NOT NULL AND warehouse_id IN (SELECT warehouse_id FROM daily)
), cal AS (
  SELECT caps.warehouse_id, caps.c, CAST(g.day AS DATE) AS day, coalesce(d.ordered_units, 0) AS demand_units,
         row_number() OVER (PARTITION BY caps.warehouse_id ORDER BY g.day) AS n
  FROM caps CROSS JOIN generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) AS g(day)
  LEFT JOIN daily d ON d.warehouse_id = caps.warehouse_id AND d.order_date = CAST(g.day AS DATE)
), rec AS (
  SELECT warehouse_id, c, day, demand_units, n,
         least(demand_units, c) AS shipped_units, demand_units - least(demand_units, c) AS backlog_units
  FROM cal WHERE n = 1
  UNION ALL
  SELECT cal.warehouse_id, cal.c, cal.day, cal.demand_units, cal.n,
         least(rec.backlog_units + cal.demand_units, cal.c),
         rec.backlog_units + cal.demand_units - least(rec.backlog_units + cal.demand_units, cal.c)
  FROM rec JOIN cal ON cal.warehouse_id = rec.warehouse_id AND cal.n = rec.n + 1
)
SELECT warehouse_id, day, CAST(demand_units AS BIGINT) AS demand_units,
       CAST(shipped_units AS BIGINT) AS shipped_units, CAST(backlog_units AS BIGINT) AS backlog_units
FROM rec
"""

CAPACITY_ALERTS_SQL = f"""
SELECT warehouse_id, order_date, ordered_units, daily_capacity_units, utilization_percent
FROM ({SCENARIO_DAYS_SQL}) s
WHERE scenario = 'Baseline' AND capacity_risk_flag = 'HIGH RISK'
"""


def warehouse_utilization_monthly(days: DataFrame, scenario: str = "Baseline") -> DataFrame:
    """Utilization per warehouse and calendar month under one scenario.

    days_with_orders counts the month's scenario days; the mean and peak are
    over days with a utilization (capacity above 0), the mean summed in
    whole hundredths and rounded to two decimals with ties to even.
    """
    base = days.filter(F.col("scenario") == scenario).withColumn(
        "order_month", F.date_format("order_date", "yyyy-MM"))
    return base.groupBy("warehouse_id", "order_month").agg(
        F.count(F.lit(1)).alias("days_with_orders"),
        sum0("ordered_units").alias("ordered_units"),
        (F.rint(_hundredths_mean("utilization_percent")) / F.lit(100.0)).alias("avg_utilization_percent"),
        r2(F.max("utilization_percent")).alias("max_utilization_percent"),
        F.count_if(F.col("capacity_risk_flag") == HIGH_RISK).alias("high_risk_days"),
    )


WAREHOUSE_UTILIZATION_MONTHLY_SQL = f"""
SELECT warehouse_id, strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS days_with_orders,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units,
       round_even(CAST(sum(round_even(utilization_percent * 100, 0)) AS DOUBLE) / nullif(count(utilization_percent), 0), 0) / 100
         AS avg_utilization_percent,
       round_even(max(utilization_percent) * 100, 0) / 100 AS max_utilization_percent,
       CAST(count(CASE WHEN capacity_risk_flag = 'HIGH RISK' THEN 1 END) AS BIGINT) AS high_risk_days
FROM ({SCENARIO_DAYS_SQL}) s
WHERE scenario = 'Baseline'
GROUP BY 1, 2
"""


def capacity_headroom_by_week(days: DataFrame) -> DataFrame:
    """Spare capacity per scenario, warehouse and ISO week.

    Headroom is scenario capacity minus scenario demand on each day with
    orders; it is negative on days over capacity. The week is the ISO
    week with its ISO year, so the days around New Year fall in the week
    they belong to.
    """
    headroom = F.col("scenario_capacity_units") - F.col("scenario_demand_units")
    weeks = days.withColumns({
        "iso_year": F.extract(F.lit("YEAROFWEEK"), F.col("order_date")).cast("int"),
        "iso_week": F.weekofyear("order_date").cast("int"),
        "_headroom": headroom,
    })
    agg = weeks.groupBy("scenario", "warehouse_id", "iso_year", "iso_week").agg(
        F.min("order_date").alias("first_day"),
        F.count(F.lit(1)).alias("days_with_orders"),
        sum0("scenario_demand_units").alias("scenario_demand_units"),
        sum0("scenario_capacity_units").alias("scenario_capacity_units"),
        sum0("_headroom").alias("headroom_units"),
        F.min("_headroom").alias("min_daily_headroom_units"),
        F.count_if(F.col("_headroom") < 0).alias("days_over_capacity"),
    )
    return agg.withColumn("avg_daily_headroom_units", r2(safe_ratio("headroom_units", "days_with_orders")))


CAPACITY_HEADROOM_BY_WEEK_SQL = f"""
WITH d AS (
  SELECT *, scenario_capacity_units - scenario_demand_units AS h FROM ({SCENARIO_DAYS_SQL}) s
)
SELECT scenario, warehouse_id, CAST(isoyear(order_date) AS INTEGER) AS iso_year,
       CAST(week(order_date) AS INTEGER) AS iso_week, min(order_date) AS first_day,
       CAST(count(*) AS BIGINT) AS days_with_orders,
       CAST(coalesce(sum(scenario_demand_units), 0) AS BIGINT) AS scenario_demand_units,
       CAST(coalesce(sum(scenario_capacity_units), 0) AS BIGINT) AS scenario_capacity_units,
       CAST(coalesce(sum(h), 0) AS BIGINT) AS headroom_units,
       min(h) AS min_daily_headroom_units,
       CAST(count(CASE WHEN h < 0 THEN 1 END) AS BIGINT) AS days_over_capacity,
       round_even(CAST(coalesce(sum(h), 0) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_daily_headroom_units
FROM d GROUP BY 1, 2, 3, 4
"""


def regional_overflow(daily: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Whether a region's other sites could ship what its overloaded sites cannot, per scenario and day.

    Idle sites count with their whole capacity: the region's capacity less
    that of the sites with orders, so no row is made for them. Missing
    capacity counts as 0.
    """
    region = F.coalesce("region", F.lit("Unknown"))
    units = F.coalesce("daily_capacity_units", F.lit(0))
    scaled = lambda value, multiplier: rint_long(value * F.col(f"rule.{multiplier}_multiplier"))
    sites = warehouses.select("warehouse_id", region.alias("region"), F.explode(scenario_rule_list()).alias("rule"), units.alias("units")).select(
        "warehouse_id", "region", F.col("rule.scenario").alias("scenario"), scaled(F.col("units"), "capacity").alias("capacity"))
    whole = sites.groupBy("scenario", "region").agg(F.sum("capacity").alias("whole"))
    days = daily.select("warehouse_id", "order_date", "ordered_units", F.explode(scenario_rule_list()).alias("rule")).select(
        "warehouse_id", "order_date", F.col("rule.scenario").alias("scenario"), scaled(F.col("ordered_units"), "demand").alias("demand"))
    excess = F.col("demand") - F.coalesce("capacity", F.lit(0))
    sums = (days.join(sites, ["warehouse_id", "scenario"], "left")
            .groupBy("scenario", region.alias("region"), "order_date").agg(
                F.count_if(excess > 0).alias("overloaded_sites"),
                sum0(F.when(excess > 0, excess)).alias("overflow_units"),
                sum0(F.when(excess <= 0, -excess)).alias("left"), sum0("capacity").alias("used")))
    spare = F.col("left") + F.coalesce("whole", F.lit(0)) - F.col("used")
    return sums.join(whole, ["scenario", "region"], "left").select(
        "scenario", "region", "order_date", "overloaded_sites", "overflow_units", spare.alias("spare_units"),
        F.greatest(F.col("overflow_units") - spare, F.lit(0)).alias("unserved_units"))


REGIONAL_OVERFLOW_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, daily AS (
  SELECT warehouse_id, order_date, coalesce(sum(ordered_units), 0) AS units
  FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY ALL
), sites AS (
  SELECT warehouse_id, coalesce(region, 'Unknown') AS region, coalesce(daily_capacity_units, 0) AS units FROM warehouses
  UNION ALL
  SELECT DISTINCT warehouse_id, 'Unknown', 0 FROM daily WHERE warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
), rules(scenario, d, c) AS (
  VALUES ('Baseline', 1.0::DOUBLE, 1.0::DOUBLE), ('Peak Demand +15%', 1.15, 1), ('Promotion Surge +25%', 1.25, 1), ('Capacity Constraint -10%', 1, 0.9)
), region_days AS (
  SELECT DISTINCT region, order_date FROM daily JOIN sites USING (warehouse_id)
), grid AS (
  SELECT r.scenario, s.region, g.order_date,
         round_even(coalesce(d.units, 0)::DOUBLE * r.d, 0)::BIGINT AS demand, round_even(s.units::DOUBLE * r.c, 0)::BIGINT AS capacity
  FROM region_days g JOIN sites s USING (region) CROSS JOIN rules r
  LEFT JOIN daily d ON d.warehouse_id = s.warehouse_id AND d.order_date = g.order_date
)
SELECT scenario, region, order_date, count(*) FILTER (demand > capacity) AS overloaded_sites,
       CAST(sum(greatest(demand - capacity, 0)) AS BIGINT) AS overflow_units,
       CAST(sum(greatest(capacity - demand, 0)) AS BIGINT) AS spare_units,
       CAST(greatest(sum(demand - capacity), 0) AS BIGINT) AS unserved_units
FROM grid GROUP BY ALL
"""
