"""Stock and orders held against each other: transfers, fill rates, stock flow.

Snapshots are current ones (one row per day, site and SKU), orders too.
Warehouse and SKU texts must match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import sum0
from dockside.operators.current import CURRENT_ORDERS_CTE, CURRENT_SNAPSHOTS_CTE
from dockside.operators.ranking import running_total_within

PAIR = ["warehouse_id", "sku"]


def stock_transfer_plan(inventory: DataFrame) -> DataFrame:
    """Transfers that lift sites below their reorder point with spare units of other sites.

    A site counts with its latest row of the stock feed, if that has both
    values. Per SKU, largest needs are served first from the largest spare stock. Laid
    end to end in this order, the needs and the spare units are two rows of
    stretches over the same line of units. One sweep along the line pairs
    them: each stretch between two neighbouring borders has one sender and one
    receiver. The work grows with the number of sites, not with its square.
    """
    latest = inventory.groupBy(*PAIR).agg(F.max_by(
        F.struct("on_hand_units", "reorder_point"), F.struct("snapshot_date", "loaded_at")).alias("stock"))
    spare = F.col("stock.on_hand_units") - F.col("stock.reorder_point")
    sites = latest.select("sku", "warehouse_id", spare.alias("spare")).filter(F.col("spare") != 0)
    sends, units = F.col("spare") > 0, F.abs("spare")
    served = Window.partitionBy("sku").orderBy(units.desc(), "warehouse_id").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.when(sends, F.sum(F.when(sends, units)).over(served)).otherwise(F.sum(F.when(~sends, units)).over(served))
    whole = Window.partitionBy("sku")
    total = lambda side: F.coalesce(F.sum(F.when(side, units)).over(whole), F.lit(0))
    moved = F.least(total(sends), total(~sends))
    borders = sites.select(
        "sku", F.coalesce(begin, F.lit(0)).alias("at"), moved.alias("moved"),
        F.when(sends, F.col("warehouse_id")).alias("sender"), F.when(~sends, F.col("warehouse_id")).alias("receiver"))
    line = Window.partitionBy("sku").orderBy("at", "sender", "receiver")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretch = F.least(F.coalesce(F.lead("at").over(line), "moved"), "moved") - F.col("at")
    return borders.select(
        "sku", F.last("sender", ignorenulls=True).over(so_far).alias("from_warehouse_id"),
        F.last("receiver", ignorenulls=True).over(so_far).alias("to_warehouse_id"),
        stretch.alias("transfer_units"),
    ).filter(F.col("transfer_units") > 0)


def on_time_in_full(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Orders per warehouse and carrier that were on time and covered by their day's stock.

    Orders of one day, site and SKU draw on the same stock in the order of
    their ids. An order is in full while the units drawn so far, its own
    included, do not exceed it.
    """
    drawn = running_total_within(
        orders.filter(F.col("warehouse_id").isNotNull()).select(
            "order_date", *PAIR, "order_id", "carrier_id",
            F.greatest(F.coalesce("ordered_units", F.lit(0)), F.lit(0)).alias("units"),
            F.coalesce(F.col("actual_delivery_date") <= F.col("promised_delivery_date"), F.lit(False)).alias("on_time")),
        ["order_date", *PAIR], ["order_id"], "units", "drawn")
    stock = snapshots.select(F.col("snapshot_date").alias("order_date"), *PAIR, "on_hand_units")
    in_full = F.coalesce((F.col("units") > 0) & (F.col("drawn") <= F.col("on_hand_units")), F.lit(False))
    return (drawn.filter(F.col("carrier_id").isNotNull()).join(stock, ["order_date", *PAIR], "left")
            .groupBy("warehouse_id", "carrier_id").agg(
                F.count(F.lit(1)).alias("total_orders"), F.count_if("on_time").alias("on_time_orders"),
                F.count_if(in_full).alias("in_full_orders"), F.count_if(in_full & F.col("on_time")).alias("otif_orders"))
            .withColumn("otif_percent", F.col("otif_orders") / F.col("total_orders") * 100))


def stock_flow_audit(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Units that a pair must have received, and units that vanished, between its snapshots.

    Snapshots and daily orders of a pair stand on one time line, at most a row
    per day. The units ordered between two snapshots are the difference of the
    running total at both, so no order is joined to a snapshot.
    """
    nothing = F.lit(None).cast("bigint")
    counted = snapshots.filter(F.col("on_hand_units").isNotNull()).select(
        *PAIR, F.col("snapshot_date").alias("day"), "on_hand_units", nothing.alias("ordered_units"))
    shipped = orders.select(*PAIR, F.col("order_date").alias("day"), nothing.alias("on_hand_units"), "ordered_units")
    days = counted.unionByName(shipped).groupBy(*PAIR, "day").agg(
        F.max("on_hand_units").alias("on_hand_units"), sum0("ordered_units").alias("ordered_units"))
    line = Window.partitionBy(*PAIR).orderBy("day")
    before = F.coalesce(F.sum("ordered_units").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stops = days.withColumn("ordered_before", before).filter(F.col("on_hand_units").isNotNull())
    ordered = F.lead("ordered_before").over(line) - F.col("ordered_before")
    change = F.lead("on_hand_units").over(line) - F.col("on_hand_units") + ordered
    return stops.select(*PAIR, "day", "on_hand_units", ordered.alias("ordered"), change.alias("change")).groupBy(*PAIR).agg(
        F.min_by("on_hand_units", "day").alias("first_units"), F.max_by("on_hand_units", "day").alias("last_units"),
        sum0("ordered").alias("ordered_units"), sum0(F.greatest("change", F.lit(0))).alias("received_units"),
        sum0(F.greatest(-F.col("change"), F.lit(0))).alias("lost_units"))


# Days that a delivery takes, and how many standard deviations of demand the stock should cover in that time.
LEAD_DAYS, SAFETY = 7, 1.65


def reorder_point_review(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Each pair's mean reorder point beside the one that its demand calls for.

    Days without orders count as 0, without a row for each: the sums over the
    days that exist and the length of the period give mean and deviation.
    """
    period = orders.select((F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days")).scalar()
    days = F.coalesce(period, F.lit(1))
    stock = snapshots.groupBy(*PAIR).agg(F.avg("reorder_point").alias("avg_reorder_point"))
    daily = orders.groupBy(*PAIR, "order_date").agg(sum0("ordered_units").cast("decimal(18,0)").alias("units"))
    sums = daily.groupBy(*PAIR).agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    total, squares = (F.coalesce(c, F.lit(0)) for c in ("total", "squares"))
    rows = stock.join(sums, PAIR, "left").select(
        *PAIR, (total.cast("double") / days).alias("mean_daily_units"),
        (F.sqrt((squares * days - total * total).cast("double")) / days).alias("sd_daily_units"), "avg_reorder_point")
    needed = LEAD_DAYS * F.col("mean_daily_units") + SAFETY * F.col("sd_daily_units") * LEAD_DAYS ** 0.5
    return rows.select(*PAIR, "mean_daily_units", "sd_daily_units", needed.alias("needed_reorder_point"),
                       "avg_reorder_point", (needed - F.col("avg_reorder_point")).alias("shortfall_units"))


REORDER_POINT_REVIEW_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE}, days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM current_orders
), pairs AS (
  SELECT warehouse_id, sku, avg(reorder_point) AS avg_reorder_point FROM current_snapshots GROUP BY ALL
), daily AS (
  SELECT warehouse_id, sku, order_date, sum(ordered_units) AS units FROM current_orders GROUP BY ALL
), spread AS (
  SELECT p.warehouse_id, p.sku, any_value(p.avg_reorder_point) AS avg_reorder_point,
         avg(coalesce(d.units, 0)) AS mean_daily_units, stddev_pop(coalesce(d.units, 0)) AS sd_daily_units
  FROM pairs p CROSS JOIN days
  LEFT JOIN daily d ON d.warehouse_id = p.warehouse_id AND d.sku = p.sku AND d.order_date = days.day
  GROUP BY p.warehouse_id, p.sku
)
SELECT warehouse_id, sku, mean_daily_units, sd_daily_units,
       7 * mean_daily_units + 1.65::DOUBLE * sd_daily_units * sqrt(7) AS needed_reorder_point, avg_reorder_point,
       7 * mean_daily_units + 1.65::DOUBLE * sd_daily_units * sqrt(7) - avg_reorder_point AS shortfall_units
FROM spread
"""

STOCK_TRANSFER_PLAN_SQL = """
WITH stock AS (
  SELECT sku, warehouse_id, on_hand_units - reorder_point AS spare FROM inventory
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), sides AS (
  SELECT sku, warehouse_id, spare > 0 AS sends, abs(spare) AS units,
         sum(abs(spare)) OVER (PARTITION BY sku, spare > 0 ORDER BY abs(spare) DESC, warehouse_id
                               ROWS UNBOUNDED PRECEDING) AS until
  FROM stock WHERE spare <> 0
)
SELECT s.sku, s.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
       CAST(least(s.until, r.until) - greatest(s.until - s.units, r.until - r.units) AS BIGINT) AS transfer_units
FROM sides s JOIN sides r ON s.sku = r.sku AND s.sends AND NOT r.sends
WHERE least(s.until, r.until) > greatest(s.until - s.units, r.until - r.units)
"""

ON_TIME_IN_FULL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE}, drawn AS (
  SELECT *, sum(greatest(coalesce(ordered_units, 0), 0)) OVER (
           PARTITION BY order_date, warehouse_id, sku ORDER BY order_id ROWS UNBOUNDED PRECEDING) AS units_drawn
  FROM current_orders WHERE warehouse_id IS NOT NULL
), flags AS (
  SELECT d.warehouse_id, d.carrier_id,
         coalesce(d.actual_delivery_date <= d.promised_delivery_date, false) AS on_time,
         coalesce(d.ordered_units > 0 AND d.units_drawn <= s.on_hand_units, false) AS in_full
  FROM drawn d LEFT JOIN current_snapshots s
    ON s.snapshot_date = d.order_date AND s.warehouse_id = d.warehouse_id AND s.sku = d.sku
  WHERE d.carrier_id IS NOT NULL
)
SELECT warehouse_id, carrier_id, count(*) AS total_orders, count(*) FILTER (on_time) AS on_time_orders,
       count(*) FILTER (in_full) AS in_full_orders, count(*) FILTER (on_time AND in_full) AS otif_orders,
       count(*) FILTER (on_time AND in_full) / count(*) * 100 AS otif_percent
FROM flags GROUP BY ALL
"""

STOCK_FLOW_AUDIT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE}, steps AS (
  SELECT warehouse_id, sku, snapshot_date, on_hand_units,
         lead(snapshot_date) OVER w AS next_date, lead(on_hand_units) OVER w AS next_units
  FROM current_snapshots WHERE on_hand_units IS NOT NULL
  WINDOW w AS (PARTITION BY warehouse_id, sku ORDER BY snapshot_date)
), daily AS (
  SELECT warehouse_id, sku, order_date, sum(ordered_units) AS units FROM current_orders GROUP BY ALL
), flows AS (
  SELECT s.warehouse_id, s.sku, s.snapshot_date, any_value(s.on_hand_units) AS units, any_value(s.next_units) AS next_units,
         coalesce(sum(d.units), 0) AS ordered
  FROM steps s LEFT JOIN daily d ON d.warehouse_id = s.warehouse_id AND d.sku = s.sku
    AND d.order_date >= s.snapshot_date AND d.order_date < s.next_date
  GROUP BY ALL
)
SELECT warehouse_id, sku, min_by(units, snapshot_date) AS first_units, max_by(units, snapshot_date) AS last_units,
       CAST(sum(ordered) AS BIGINT) AS ordered_units,
       CAST(coalesce(sum(greatest(next_units - units + ordered, 0)) FILTER (next_units IS NOT NULL), 0) AS BIGINT) AS received_units,
       CAST(coalesce(sum(greatest(units - next_units - ordered, 0)) FILTER (next_units IS NOT NULL), 0) AS BIGINT) AS lost_units
FROM flows GROUP BY ALL
"""
