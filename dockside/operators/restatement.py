"""What late and corrected rows changed in months that were already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.operators.current import CURRENT_ORDERS_CTE

# A month is open until the end of this day of the next month.
LAST_OPEN_DAY = 5


def month_close_restatement(customer_orders: DataFrame) -> DataFrame:
    """Orders, units and on-time deliveries of each month and warehouse at its close and now.

    One pass serves both views. Rows are reduced to the last version of an
    order in each closing period, the time in which one month closes; that
    version stood at the close of its own order month if it was there by then
    and no later period brought another one in time. The last period's version
    is the one that stands now.
    """
    month = lambda date: F.trunc(date, "month")
    values = ["order_date", "warehouse_id", "ordered_units", "promised_delivery_date", "actual_delivery_date"]
    versions = (customer_orders.groupBy("order_id", month(F.date_sub(F.to_date("loaded_at"), LAST_OPEN_DAY)).alias("period"))
                .agg(F.max_by(F.struct(*values), "loaded_at").alias("order")))
    following = F.lead("period").over(Window.partitionBy("order_id").orderBy("period"))
    own = month(F.col("order.order_date"))
    views = versions.select("order.*", own.alias("order_month"), following.isNull().alias("final"), (
        (F.col("period") <= own) & F.coalesce(following > own, F.lit(True))).alias("closed"))
    on_time = F.col("actual_delivery_date") <= F.col("promised_delivery_date")
    sums = []
    for name, value in (("orders", F.lit(1)), ("units", F.col("ordered_units")), ("on_time", on_time.cast("int"))):
        for view in ("closed", "final"):
            sums.append(F.coalesce(F.sum(F.when(F.col(view), value)), F.lit(0)).cast("bigint").alias(f"{view}_{name}"))
    return (views.filter(F.col("warehouse_id").isNotNull() & (F.col("closed") | F.col("final")))
            .groupBy("order_month", "warehouse_id").agg(*sums))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM customer_orders
), closed AS (
  SELECT m.order_month, o.* FROM months m JOIN customer_orders o
    ON o.loaded_at < m.order_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
  QUALIFY row_number() OVER (PARTITION BY m.order_month, o.order_id ORDER BY o.loaded_at DESC) = 1
), views AS (
  SELECT order_month, warehouse_id, true AS at_close, ordered_units, actual_delivery_date <= promised_delivery_date AS on_time
  FROM closed WHERE date_trunc('month', order_date) = order_month
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE, warehouse_id, false, ordered_units, actual_delivery_date <= promised_delivery_date
  FROM current_orders
)
SELECT order_month, warehouse_id,
       count(*) FILTER (at_close) AS closed_orders, count(*) FILTER (NOT at_close) AS final_orders,
       CAST(coalesce(sum(ordered_units) FILTER (at_close), 0) AS BIGINT) AS closed_units,
       CAST(coalesce(sum(ordered_units) FILTER (NOT at_close), 0) AS BIGINT) AS final_units,
       count(*) FILTER (at_close AND on_time) AS closed_on_time, count(*) FILTER (NOT at_close AND on_time) AS final_on_time
FROM views WHERE warehouse_id IS NOT NULL GROUP BY ALL
"""
