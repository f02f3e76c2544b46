"""Delivery performance: on-time rates, delays and cycle times per lane.

A lane is a (warehouse, carrier) pair. An order is on time when it was
delivered on or before its promised date; a missing date is never on time.
Delay is days late, 0 when early, and missing when either date is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import clip0, r2, safe_ratio, strip_unicode_space, sum0
from dockside.functions.numeric import rint_long
from dockside.operators.current import CURRENT_ORDERS_CTE

LANE_KEYS = ["warehouse_id", "carrier_id", "carrier_name", "mode"]


def with_delivery_flags(orders: DataFrame) -> DataFrame:
    """Add delivered_on_time (boolean, never null) and delay_days (int)."""
    actual, promised = F.col("actual_delivery_date"), F.col("promised_delivery_date")
    return orders.withColumns({
        "delivered_on_time": F.coalesce(actual <= promised, F.lit(False)),
        "delay_days": clip0(F.datediff(actual, promised)),
    })


def order_delivery_status(orders: DataFrame) -> DataFrame:
    """Per order: on time or not, and days late (0 when early)."""
    return with_delivery_flags(orders).select(
        "order_id", "warehouse_id", "carrier_id", "delivered_on_time", "delay_days")


def _lane_partials(orders: DataFrame, extra_keys: list) -> DataFrame:
    # Partial lane figures per (warehouse_id, carrier_id): additive sums and
    # counts, so the carrier join below runs on one row per lane instead of
    # one per order.
    lanes = with_delivery_flags(
        orders.filter(F.col("warehouse_id").isNotNull() & F.col("carrier_id").isNotNull()))
    return _summed_lanes(lanes, extra_keys)


def _summed_lanes(flagged: DataFrame, extra_keys: list, *more: Column) -> DataFrame:
    return flagged.groupBy(*extra_keys, "warehouse_id", "carrier_id").agg(
        *more,
        F.count("order_id").alias("_orders"),
        F.sum("ordered_units").alias("_units"),
        F.count_if(F.col("delivered_on_time")).alias("_on_time"),
        F.sum("delay_days").alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"),
    )


def lane_days(orders: DataFrame) -> DataFrame:
    """Lane figures per order day, with orders that lack a warehouse or carrier.

    Their number follows from the calendar and the lanes, not from the orders,
    so several reports can start from them after one pass.
    """
    return _summed_lanes(with_delivery_flags(orders), ["order_date"], F.count(F.lit(1)).alias("_rows"))


def _lane_metrics(orders: DataFrame, carriers: DataFrame, extra_keys: list) -> DataFrame:
    return lanes_from_partials(_lane_partials(orders, extra_keys), carriers, extra_keys)


def lane_contributions(orders: DataFrame) -> DataFrame:
    """Per order, its additive share of the lane figures (for streamed lanes)."""
    flagged = with_delivery_flags(orders)
    return flagged.select(
        "order_id", "loaded_at", "warehouse_id", "carrier_id",
        F.coalesce("ordered_units", F.lit(0).cast("bigint")).alias("_units"),
        F.col("delivered_on_time").cast("bigint").alias("_on_time"),
        F.coalesce("delay_days", F.lit(0)).cast("bigint").alias("_delay_sum"),
        F.col("delay_days").isNotNull().cast("bigint").alias("_delay_n"),
    )


LANE_MEASURES = ["_units", "_on_time", "_delay_sum", "_delay_n"]


def lanes_from_partials(partials: DataFrame, carriers: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """Lane report from partial sums per (warehouse_id, carrier_id).

    Joining carriers after the partial aggregate gives the same figures as
    joining every order: an inner equi-join drops null or unlisted
    carriers, and a carrier listed n times adds its lane n times, which the
    final aggregate sums exactly as it would n copies of each order. The
    carrier table is a small dimension; Spark broadcasts it when its
    measured size is under the broadcast limit and shuffles otherwise.
    """
    extra_keys = list(extra_keys or [])
    dims = carriers.select("carrier_id", "carrier_name", "mode").filter(
        F.col("carrier_id").isNotNull() & F.col("carrier_name").isNotNull() & F.col("mode").isNotNull())
    keys = [*extra_keys, *LANE_KEYS]
    placed = partials.filter(F.col("warehouse_id").isNotNull() & F.col("carrier_id").isNotNull())
    joined = placed.join(dims, "carrier_id", "inner")
    agg = joined.groupBy(*keys).agg(
        F.sum("_orders").alias("total_orders"),
        F.coalesce(F.sum("_units"), F.lit(0).cast("bigint")).alias("total_units"),
        F.sum("_on_time").alias("on_time_orders"),
        F.sum("_delay_sum").alias("_delay_sum"),
        F.sum("_delay_n").alias("_delay_n"),
    )
    return agg.select(
        *keys, "total_orders", "total_units", "on_time_orders",
        r2(safe_ratio("_delay_sum", "_delay_n")).alias("avg_delay_days"),
        r2(safe_ratio("on_time_orders", "total_orders") * F.lit(100.0)).alias("otif_percent"),
    )


def carrier_performance(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Volume, on-time rate and mean delay per lane, worst lanes first."""
    out = _lane_metrics(orders, carriers, [])
    return out.orderBy(F.asc_nulls_last("otif_percent"), F.asc_nulls_last("avg_delay_days"), *LANE_KEYS)


def carrier_performance_monthly(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """carrier_performance split by the calendar month of the order date."""
    monthly = orders.withColumn("order_month", F.trunc("order_date", "month"))
    return _lane_metrics(monthly, carriers, ["order_month"])


def otif_by_carrier(performance: DataFrame) -> DataFrame:
    """Mean lane on-time percent per carrier name, unweighted and unrounded.

    Percentages carry two decimals, so they are summed as whole hundredths;
    the mean then does not depend on partitioning.
    """
    return (performance.filter(F.col("carrier_name").isNotNull())
            .groupBy("carrier_name")
            .agg((F.try_divide(F.sum(rint_long(F.col("otif_percent") * 100)).cast("double"),
                               F.count("otif_percent").cast("double")) / F.lit(100.0)).alias("otif_percent"))
            .orderBy("carrier_name"))


def otif_by_warehouse(orders: DataFrame) -> DataFrame:
    """On-time rate pooled over all orders of each shipping warehouse."""
    flagged = with_delivery_flags(orders.filter(F.col("warehouse_id").isNotNull()))
    agg = flagged.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("actual_delivery_date").alias("delivered_orders"),
        F.count_if(F.col("delivered_on_time")).alias("on_time_orders"),
    )
    return agg.withColumn(
        "otif_percent", r2(safe_ratio("on_time_orders", "total_orders") * F.lit(100.0)))


def otif_by_customer_region(orders: DataFrame) -> DataFrame:
    """On-time rate per customer region, ignoring case and edge white space."""
    flagged = with_delivery_flags(orders).withColumn(
        "region", F.lower(strip_unicode_space("customer_region")))
    agg = flagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("delivered_on_time")).alias("on_time_orders"),
        sum0("ordered_units").alias("total_units"),
    )
    return agg.withColumn(
        "otif_percent", r2(safe_ratio("on_time_orders", "total_orders") * F.lit(100.0)))


def lane_delay_distribution(orders: DataFrame) -> DataFrame:
    """Histogram of delivery delay per lane; every order lands in one bucket."""
    d = F.datediff("actual_delivery_date", "promised_delivery_date")
    actual_missing = F.col("actual_delivery_date").isNull()
    promise_missing = F.col("promised_delivery_date").isNull()
    lanes = orders.filter(F.col("warehouse_id").isNotNull() & F.col("carrier_id").isNotNull())

    def bucket(cond):
        return F.count_if(~actual_missing & ~promise_missing & cond)

    return lanes.groupBy("warehouse_id", "carrier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        bucket(d < 0).alias("early"),
        bucket(d == 0).alias("on_day"),
        bucket(d == 1).alias("late_1"),
        bucket(d == 2).alias("late_2"),
        bucket(d == 3).alias("late_3"),
        bucket(d > 3).alias("late_more"),
        F.count_if(actual_missing).alias("undelivered"),
        F.count_if(~actual_missing & promise_missing).alias("no_promise"),
    )


def order_cycle_time(orders: DataFrame) -> DataFrame:
    """Days from order to delivery per lane over delivered orders."""
    delivered = orders.filter(
        F.col("warehouse_id").isNotNull() & F.col("carrier_id").isNotNull()
        & F.col("actual_delivery_date").isNotNull()
    ).withColumn("cycle_days", F.datediff("actual_delivery_date", "order_date"))
    return delivered.groupBy("warehouse_id", "carrier_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        r2(F.avg("cycle_days")).alias("avg_cycle_days"),
        F.min("cycle_days").alias("min_cycle_days"),
        F.max("cycle_days").alias("max_cycle_days"),
    )


DEFAULT_AS_OF = dt.date(2026, 4, 3)


def open_late_orders(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Undelivered orders whose promised date is before the cut-off day."""
    cutoff = F.lit(as_of)
    late = orders.filter(
        F.col("actual_delivery_date").isNull()
        & F.col("promised_delivery_date").isNotNull()
        & (F.col("promised_delivery_date") < cutoff))
    return late.select(
        "order_id", "warehouse_id", "carrier_id", "promised_delivery_date",
        F.datediff(cutoff, "promised_delivery_date").alias("days_overdue"))


def carrier_rank_by_warehouse(performance: DataFrame) -> DataFrame:
    """Rank the lanes of each warehouse by on-time percent, ties sharing a rank."""
    w = Window.partitionBy("warehouse_id").orderBy(F.desc_nulls_last("otif_percent"))
    return performance.select(
        "warehouse_id", "carrier_id", "carrier_name", "otif_percent", "total_orders",
        F.rank().over(w).cast("int").alias("otif_rank"))


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Orders delivered after their promised date, with the days late."""
    d = F.datediff("actual_delivery_date", "promised_delivery_date")
    return orders.filter(d > 0).select(
        "order_id", "warehouse_id", "carrier_id", "actual_delivery_date", d.alias("delay_days"))


def lane_delay_rate_vs_rule(orders: DataFrame, carrier_risk: DataFrame,
                            warehouse_surcharge: DataFrame) -> DataFrame:
    """Observed late-delivery rate per lane beside the rule-based delay risk.

    Lanes are aggregated first; the rule tables then join the (small)
    per-lane result rather than every order.
    """
    from dockside.operators.planning import with_delay_risk

    delivered = orders.filter(
        F.col("warehouse_id").isNotNull() & F.col("carrier_id").isNotNull()
        & F.col("actual_delivery_date").isNotNull() & F.col("promised_delivery_date").isNotNull())
    lanes = delivered.groupBy("warehouse_id", "carrier_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("actual_delivery_date") > F.col("promised_delivery_date")).alias("late_orders"))
    ruled = with_delay_risk(lanes, carrier_risk, warehouse_surcharge)
    observed = safe_ratio("late_orders", "delivered_orders")
    return ruled.select(
        "warehouse_id", "carrier_id", "delivered_orders", "late_orders",
        observed.alias("observed_late_rate"), F.col("delay_risk").alias("rule_delay_risk"),
        (observed - F.col("delay_risk")).alias("rate_gap"))


def approx_delay_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per carrier.

    percentile_approx keeps a bounded quantile summary per carrier and merges
    partial summaries across tasks, so a carrier holding most orders is no
    harder than any other. Rank error is at most 1/accuracy of the count.
    """
    delivered = orders.filter(
        F.col("carrier_id").isNotNull()
        & F.col("actual_delivery_date").isNotNull()
        & F.col("promised_delivery_date").isNotNull()
    ).withColumn("d", F.datediff("actual_delivery_date", "promised_delivery_date"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    agg = delivered.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
    return agg.select(
        "carrier_id", "delivered_orders",
        F.col("q")[0].cast("int").alias("p50_delay_days"),
        F.col("q")[1].cast("int").alias("p90_delay_days"),
        F.col("q")[2].cast("int").alias("p99_delay_days"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# r2 is written round_even(x * 100, 0) / 100.

CARRIER_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
lanes AS (
  SELECT o.*, c.carrier_name, c.mode,
         CASE WHEN o.actual_delivery_date <= o.promised_delivery_date THEN 1 ELSE 0 END AS on_time,
         CASE WHEN date_diff('day', o.promised_delivery_date, o.actual_delivery_date) < 0 THEN 0
              ELSE date_diff('day', o.promised_delivery_date, o.actual_delivery_date) END AS delay
  FROM current_orders o JOIN carriers c ON o.carrier_id = c.carrier_id
  WHERE o.warehouse_id IS NOT NULL AND c.carrier_name IS NOT NULL AND c.mode IS NOT NULL
), agg AS (
  SELECT warehouse_id, carrier_id, carrier_name, mode,
         CAST(count(order_id) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS total_units,
         CAST(sum(on_time) AS BIGINT) AS on_time_orders,
         avg(delay) AS mean_delay
  FROM lanes GROUP BY ALL
)
SELECT warehouse_id, carrier_id, carrier_name, mode, total_orders, total_units, on_time_orders,
       round_even(mean_delay * 100, 0) / 100 AS avg_delay_days,
       round_even(CAST(on_time_orders AS DOUBLE) / nullif(total_orders, 0) * 100 * 100, 0) / 100 AS otif_percent
FROM agg
"""

CARRIER_PERFORMANCE_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
lanes AS (
  SELECT o.*, c.carrier_name, c.mode, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         CASE WHEN o.actual_delivery_date <= o.promised_delivery_date THEN 1 ELSE 0 END AS on_time,
         CASE WHEN date_diff('day', o.promised_delivery_date, o.actual_delivery_date) < 0 THEN 0
              ELSE date_diff('day', o.promised_delivery_date, o.actual_delivery_date) END AS delay
  FROM current_orders o JOIN carriers c ON o.carrier_id = c.carrier_id
  WHERE o.warehouse_id IS NOT NULL AND c.carrier_name IS NOT NULL AND c.mode IS NOT NULL
), agg AS (
  SELECT order_month, warehouse_id, carrier_id, carrier_name, mode,
         CAST(count(order_id) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS total_units,
         CAST(sum(on_time) AS BIGINT) AS on_time_orders,
         avg(delay) AS mean_delay
  FROM lanes GROUP BY ALL
)
SELECT order_month, warehouse_id, carrier_id, carrier_name, mode, total_orders, total_units, on_time_orders,
       round_even(mean_delay * 100, 0) / 100 AS avg_delay_days,
       round_even(CAST(on_time_orders AS DOUBLE) / nullif(total_orders, 0) * 100 * 100, 0) / 100 AS otif_percent
FROM agg
"""

ORDER_DELIVERY_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, warehouse_id, carrier_id,
       coalesce(actual_delivery_date <= promised_delivery_date, false) AS delivered_on_time,
       CAST(CASE WHEN date_diff('day', promised_delivery_date, actual_delivery_date) < 0 THEN 0
            ELSE date_diff('day', promised_delivery_date, actual_delivery_date) END AS INTEGER) AS delay_days
FROM current_orders
"""

OTIF_BY_WAREHOUSE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
agg AS (
  SELECT warehouse_id, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(actual_delivery_date) AS BIGINT) AS delivered_orders,
         CAST(count(CASE WHEN actual_delivery_date <= promised_delivery_date THEN 1 END) AS BIGINT) AS on_time_orders
  FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id
)
SELECT *, round_even(CAST(on_time_orders AS DOUBLE) / nullif(total_orders, 0) * 100 * 100, 0) / 100 AS otif_percent
FROM agg
"""

# DuckDB's regular expressions take the same \\x{{...}} white-space class.
OTIF_BY_CUSTOMER_REGION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
agg AS (
  SELECT lower(regexp_replace(customer_region,
           '^[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$',
           '', 'g')) AS region,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(CASE WHEN actual_delivery_date <= promised_delivery_date THEN 1 END) AS BIGINT) AS on_time_orders,
         CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS total_units
  FROM current_orders GROUP BY 1
)
SELECT *, round_even(CAST(on_time_orders AS DOUBLE) / nullif(total_orders, 0) * 100 * 100, 0) / 100 AS otif_percent
FROM agg
"""

LANE_DELAY_DISTRIBUTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (
  SELECT *, date_diff('day', promised_delivery_date, actual_delivery_date) AS d
  FROM current_orders WHERE warehouse_id IS NOT NULL AND carrier_id IS NOT NULL
)
SELECT warehouse_id, carrier_id,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(CASE WHEN d < 0 THEN 1 END) AS BIGINT) AS early,
       CAST(count(CASE WHEN d = 0 THEN 1 END) AS BIGINT) AS on_day,
       CAST(count(CASE WHEN d = 1 THEN 1 END) AS BIGINT) AS late_1,
       CAST(count(CASE WHEN d = 2 THEN 1 END) AS BIGINT) AS late_2,
       CAST(count(CASE WHEN d = 3 THEN 1 END) AS BIGINT) AS late_3,
       CAST(count(CASE WHEN d > 3 THEN 1 END) AS BIGINT) AS late_more,
       CAST(count(CASE WHEN actual_delivery_date IS NULL THEN 1 END) AS BIGINT) AS undelivered,
       CAST(count(CASE WHEN actual_delivery_date IS NOT NULL AND promised_delivery_date IS NULL THEN 1 END) AS BIGINT) AS no_promise
FROM o GROUP BY warehouse_id, carrier_id
"""

ORDER_CYCLE_TIME_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT warehouse_id, carrier_id, CAST(count(*) AS BIGINT) AS delivered_orders,
       round_even(avg(date_diff('day', order_date, actual_delivery_date)) * 100, 0) / 100 AS avg_cycle_days,
       CAST(min(date_diff('day', order_date, actual_delivery_date)) AS INTEGER) AS min_cycle_days,
       CAST(max(date_diff('day', order_date, actual_delivery_date)) AS INTEGER) AS max_cycle_days
FROM current_orders
WHERE warehouse_id IS NOT NULL AND carrier_id IS NOT NULL AND actual_delivery_date IS NOT NULL
GROUP BY warehouse_id, carrier_id
"""

OPEN_LATE_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, warehouse_id, carrier_id, promised_delivery_date,
       CAST(date_diff('day', promised_delivery_date, DATE '2026-04-03') AS INTEGER) AS days_overdue
FROM current_orders
WHERE actual_delivery_date IS NULL AND promised_delivery_date < DATE '2026-04-03'
"""

CARRIER_RANK_BY_WAREHOUSE_SQL = f"""
WITH perf AS ({CARRIER_PERFORMANCE_SQL})
SELECT warehouse_id, carrier_id, carrier_name, otif_percent, total_orders,
       CAST(rank() OVER (PARTITION BY warehouse_id ORDER BY otif_percent DESC NULLS LAST) AS INTEGER) AS otif_rank
FROM perf
"""

OTIF_BY_CARRIER_SQL = f"""
WITH perf AS ({CARRIER_PERFORMANCE_SQL})
SELECT carrier_name,
       CAST(sum(round_even(otif_percent * 100, 0)) AS DOUBLE) / nullif(count(otif_percent), 0) / 100 AS otif_percent
FROM perf GROUP BY carrier_name
"""

LATE_DELIVERIES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, warehouse_id, carrier_id, actual_delivery_date,
       CAST(date_diff('day', promised_delivery_date, actual_delivery_date) AS INTEGER) AS delay_days
FROM current_orders
WHERE date_diff('day', promised_delivery_date, actual_delivery_date) > 0
"""

LANE_DELAY_RATE_VS_RULE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
l AS (
  SELECT warehouse_id, carrier_id, CAST(count(*) AS BIGINT) AS delivered_orders,
         CAST(count(CASE WHEN actual_delivery_date > promised_delivery_date THEN 1 END) AS BIGINT) AS late_orders
  FROM current_orders
  WHERE warehouse_id IS NOT NULL AND carrier_id IS NOT NULL
    AND actual_delivery_date IS NOT NULL AND promised_delivery_date IS NOT NULL
  GROUP BY warehouse_id, carrier_id
)
SELECT l.warehouse_id, l.carrier_id, delivered_orders, late_orders,
       CAST(late_orders AS DOUBLE) / delivered_orders AS observed_late_rate,
       coalesce(r.delay_risk, 0.10) + coalesce(s.surcharge, 0.0) AS rule_delay_risk,
       CAST(late_orders AS DOUBLE) / delivered_orders - (coalesce(r.delay_risk, 0.10) + coalesce(s.surcharge, 0.0)) AS rate_gap
FROM l LEFT JOIN carrier_risk r ON l.carrier_id = r.carrier_id
LEFT JOIN warehouse_surcharge s ON l.warehouse_id = s.warehouse_id
"""


def carrier_mode_performance(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """On-time rate and mean delay per carrier mode, pooled over orders.

    The mode text is trimmed and lower-cased, so a dirty ``parcel `` counts
    as parcel. Each order counts once per distinct (carrier_id, mode) of its
    carrier: a carrier listed twice identically does not double its orders.
    Orders with a null or unlisted carrier, or a carrier without mode, are
    left out. Orders are reduced per carrier id before the join.
    """
    modes = (carriers.filter(F.col("carrier_id").isNotNull() & F.col("mode").isNotNull())
             .select("carrier_id", F.lower(strip_unicode_space("mode")).alias("mode")).distinct())
    flagged = with_delivery_flags(orders.filter(F.col("carrier_id").isNotNull()))
    per_carrier = flagged.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("delivered_on_time")).alias("_on_time"),
        F.sum("delay_days").alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"),
    )
    agg = per_carrier.join(modes, "carrier_id", "inner").groupBy("mode").agg(
        F.countDistinct("carrier_id").alias("carriers"),
        F.sum("_orders").alias("total_orders"),
        F.sum("_on_time").alias("on_time_orders"),
        F.sum("_delay_sum").alias("_delay_sum"),
        F.sum("_delay_n").alias("_delay_n"),
    )
    return agg.select(
        "mode", "carriers", "total_orders", "on_time_orders",
        r2(safe_ratio("_delay_sum", "_delay_n")).alias("avg_delay_days"),
        r2(safe_ratio("on_time_orders", "total_orders") * F.lit(100.0)).alias("otif_percent"),
    )


CARRIER_MODE_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
modes AS (
  SELECT DISTINCT carrier_id, lower(regexp_replace(mode,
           '^[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$',
           '', 'g')) AS mode
  FROM carriers WHERE carrier_id IS NOT NULL AND mode IS NOT NULL
), o AS (
  SELECT m.mode, o.carrier_id,
         CASE WHEN o.actual_delivery_date <= o.promised_delivery_date THEN 1 ELSE 0 END AS on_time,
         CASE WHEN date_diff('day', o.promised_delivery_date, o.actual_delivery_date) < 0 THEN 0
              ELSE date_diff('day', o.promised_delivery_date, o.actual_delivery_date) END AS delay
  FROM current_orders o JOIN modes m ON o.carrier_id = m.carrier_id
), a AS (
  SELECT mode, CAST(count(DISTINCT carrier_id) AS BIGINT) AS carriers, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(on_time) AS BIGINT) AS on_time_orders, avg(delay) AS mean_delay
  FROM o GROUP BY mode
)
SELECT mode, carriers, total_orders, on_time_orders,
       round_even(mean_delay * 100, 0) / 100 AS avg_delay_days,
       round_even(CAST(on_time_orders AS DOUBLE) / nullif(total_orders, 0) * 100 * 100, 0) / 100 AS otif_percent
FROM a
"""
