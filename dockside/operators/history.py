"""Current-state and history tables maintained from the feeds.

Merges keep, per business key, the row with the greatest ``loaded_at``.
That rule is commutative and idempotent, so applying batches in any order,
in one pass or several, or the same batch twice, yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockside.schemas import FEED_KEYS
from dockside.session import checkpoint_root
from dockside.sources.bucketed import BucketedTable
from dockside.sources.versioned import VersionedTable


def upsert(spark: SparkSession, batch: DataFrame, table_root: str, keys: Sequence[str]) -> DataFrame:
    """Merge a batch of feed rows into the current table at ``table_root``, one bucket of keys at a time."""
    table = BucketedTable(spark, table_root, keys)
    table.merge_latest(batch, note="upsert")
    current = table.read()
    return batch.limit(0) if current is None else current


def upsert_feed(spark: SparkSession, feed_name: str, batch: DataFrame, table_root: str) -> DataFrame:
    return upsert(spark, batch, table_root, FEED_KEYS[feed_name])


def version_history(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every distinct (order_id, loaded_at) version with its validity interval.

    Versions are range partitioned on (order_id, loaded_at), so an order
    with a huge number of versions is spread over several tasks instead of
    one window partition. The partitioned versions are checkpointed once, so
    every branch below sees the same partition of each row. Each task
    numbers and links its versions locally; the orders cut by a partition
    boundary are then fixed from one small row per partition: an order seen
    in an earlier partition is that partition's last order, so its offset is
    the sum of those partitions' last-order counts, and a partition's last
    version takes as valid_to the first version of the next partition when
    it is the same order.
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    versions = rows.dropDuplicates(["order_id", "loaded_at"])
    tagged = (versions.repartitionByRange(n, "order_id", "loaded_at")
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy("_part", "order_id").orderBy("loaded_at")
    numbered = tagged.withColumns({
        "_rn": F.row_number().over(local),
        "_next": F.lead("loaded_at").over(local),
    })
    # One row per partition: its first version, and its last order with the
    # number of versions that order has in the partition.
    per_order = tagged.groupBy("_part", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_order.groupBy("_part").agg(
        F.max(F.struct("order_id", "_n")).alias("_last"),
        F.min("order_id").alias("_first_id"),
    )
    firsts = tagged.groupBy("_part").agg(F.min(F.struct("order_id", "loaded_at")).alias("_first"))
    by_part = Window.orderBy("_part")
    later = stats.join(firsts, "_part").select(
        "_part", "_first_id", F.col("_last.order_id").alias("_last_id"),
        F.lead("_first").over(by_part).alias("_next_first"))
    earlier = stats.select(F.col("_part").alias("_q"), F.col("_last.order_id").alias("_q_last"),
                           F.col("_last._n").alias("_q_n"))
    offsets = (later.join(earlier, (earlier["_q_last"] == later["_first_id"]) & (earlier["_q"] < later["_part"]), "left")
               .groupBy("_part", "_first_id", "_last_id", "_next_first")
               .agg(F.coalesce(F.sum("_q_n"), F.lit(0)).alias("_offset")))
    joined = numbered.join(F.broadcast(offsets), "_part")
    carried = F.when(F.col("order_id") == F.col("_first_id"), F.col("_offset")).otherwise(F.lit(0))
    crossing = F.when((F.col("order_id") == F.col("_last_id")) & (F.col("_next_first.order_id") == F.col("order_id")),
                      F.col("_next_first.loaded_at"))
    return joined.withColumns({
        "version_number": (F.col("_rn") + carried).cast("int"),
        "valid_to": F.coalesce(F.col("_next"), crossing),
    }).withColumn("is_current", F.col("valid_to").isNull()).drop(
        "_part", "_rn", "_next", "_first_id", "_last_id", "_next_first", "_offset")


HISTORY_BASE_COLUMNS = ["order_id", "order_date", "customer_region", "sku", "ordered_units",
                        "promised_delivery_date", "actual_delivery_date", "warehouse_id", "carrier_id",
                        "loaded_at", "load_batch"]


def merge_history(spark: SparkSession, batch: DataFrame, table_root: str) -> DataFrame:
    """Add a batch of order rows to the versioned order history table.

    A newer version closes the previous one (its valid_to is set); a batch
    applied twice adds nothing.
    """
    table = VersionedTable(spark, table_root)
    existing = table.read()
    fresh = batch.select(*HISTORY_BASE_COLUMNS)
    if existing is None:
        table.commit(version_history(fresh), note="history")
        return table.read()
    # Orders the batch does not touch keep their stored versions as they
    # are; only touched orders are renumbered.
    touched = fresh.select("order_id").distinct()
    untouched = existing.join(touched, "order_id", "left_anti")
    contested = existing.join(touched, "order_id", "left_semi").select(*HISTORY_BASE_COLUMNS).unionByName(fresh)
    table.commit(untouched.unionByName(version_history(contested)), note="history")
    return table.read()


def incremental_load(spark: SparkSession, feed: DataFrame, table_root: str,
                     batches_per_commit: int = 32) -> DataFrame:
    """Append the feed to a raw history table, load batch by load batch.

    Pending load batches (those no log entry names) are staged in one pass
    over the feed: their distinct rows are written once to a new folder. The
    staged batches are then committed in ascending load_batch order, up to
    ``batches_per_commit`` per log entry. Readers see the rows of a folder up
    to its last committed batch, so a batch is present whole or not at all and
    a rerun after a stop resumes at the first uncommitted batch (restaging
    only what is still pending). A row's load_batch is one of its columns, so
    a row of an uncommitted batch cannot equal a stored row; duplicates
    within a batch are dropped.
    """
    import uuid

    table = VersionedTable(spark, table_root)
    done = _committed_batches(table)
    fresh = feed.filter(~F.col("load_batch").isin(done)) if done else feed
    pending = [r[0] for r in fresh.select("load_batch").distinct().orderBy("load_batch").collect()]
    if pending:
        staging = f"{table.root}/staged-{uuid.uuid4().hex[:12]}"
        staged = fresh.filter(F.col("load_batch") <= pending[-1]).distinct()
        staged.sortWithinPartitions("load_batch").write.parquet(staging)
        version = _next_version(table)
        for n, start in enumerate(range(0, len(pending), batches_per_commit)):
            chunk = pending[start:start + batches_per_commit]
            table.append_log(version + n, staging, ",".join(str(b) for b in chunk))
    return read_loaded(spark, table_root, feed.schema)


def _committed_batches(table: VersionedTable) -> set[int]:
    done: set[int] = set()
    for _, _, note in table.log_entries():
        done.update(int(b) for b in note.split(",") if b)
    return done


def _next_version(table: VersionedTable) -> int:
    cur = table.current()
    return 1 if cur is None else cur[0] + 1


def read_loaded(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """Every committed batch of an incrementally loaded table."""
    last = {path: int(note.split(",")[-1]) for _, path, note in VersionedTable(spark, table_root).log_entries()}
    if not last:
        return spark.createDataFrame([], schema)
    committed = spark.createDataFrame([(path.rsplit("staged-", 1)[-1], b) for path, b in last.items()],
                                      "_folder string, _last bigint")
    # Folders may hold one more level, a folder for each batch.
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*last)
    folder = F.substring_index(F.substring_index("_metadata.file_path", "staged-", -1), "/", 1)
    return rows.withColumn("_folder", folder).join(F.broadcast(committed), "_folder").filter(
        F.col("load_batch") <= F.col("_last")).select(*schema.names)


# Reference SQL (DuckDB dialect) for the tables these merges produce.
CURRENT_ORDERS_SQL = """
SELECT * FROM customer_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

CURRENT_SNAPSHOTS_SQL = """
SELECT snapshot_date, warehouse_id, sku, on_hand_units, reorder_point,
       CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost, loaded_at, load_batch
FROM inventory
QUALIFY row_number() OVER (PARTITION BY snapshot_date, warehouse_id, sku ORDER BY loaded_at DESC) = 1
"""

CURRENT_FORECASTS_SQL = """
SELECT * FROM demand_forecast
QUALIFY row_number() OVER (PARTITION BY forecast_date, sku, warehouse_id ORDER BY loaded_at DESC) = 1
"""

ORDER_VERSION_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_number,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (order_id, loaded_at) * FROM customer_orders)
WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""

INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM customer_orders"
