"""Learned models: daily demand per pair, and late-delivery probability.

Both are fitted and applied with distributed Spark operations: the demand
model's parameters are aggregates (a weighted level per pair and weekday
factors per warehouse), and the delay model is a Spark ML logistic
regression whose gradient sums run as tree aggregations over the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import r2, sum0

PAIR = ["warehouse_id", "sku"]

# Days that a forecast covers.
HORIZON = 14


def _expected_demand(orders: DataFrame, cut: Column, horizon: int,
                     half_life_days: float = 60.0, weekday_prior_days: float = 20.0) -> DataFrame:
    """Units expected per pair on the ``horizon`` days after ``cut``, learned from the days up to it.

    Model: units(pair, day) = level(pair) x factor(warehouse, weekday).
    The level is an exponentially weighted mean of the pair's daily units
    (weights halve every ``half_life_days``); weekday factors compare a
    warehouse's mean units on each weekday with its overall mean, shrunk
    toward 1 by ``weekday_prior_days`` days of pseudo-evidence. Days without
    orders count as 0 units: they add nothing to a sum, and the divisors
    follow from the calendar. ``flat_units`` is the plain daily mean.
    """
    first_day = orders.agg(F.min("order_date")).scalar()
    n_days = F.datediff(cut, first_day) + 1
    decay = 0.5 ** (1 / half_life_days)
    units = F.coalesce("ordered_units", F.lit(0).cast("bigint"))
    weekday = F.dayofweek("order_date")
    pairs = (orders.filter(F.col("order_date") <= cut)
             .groupBy(*PAIR).agg(
                 F.sum(F.pow(F.lit(decay), F.datediff(cut, "order_date")) * units).alias("_weighted"),
                 F.sum(units).alias("_units"),
                 *[F.sum(F.when(weekday == d, units).otherwise(0)).alias(f"_units{d}") for d in range(1, 8)]))

    mean = F.col("_total") / n_days
    prior = F.lit(float(weekday_prior_days))

    def factor(d: int) -> Column:
        # How often weekday d occurs in the history.
        times = F.floor((n_days + 6 - F.pmod(F.lit(d) - F.dayofweek(first_day), F.lit(7))) / 7)
        return F.coalesce(F.try_divide(F.col(f"_total{d}") + prior * mean, (times + prior) * mean), F.lit(1.0))

    sites = (pairs.groupBy("warehouse_id").agg(
        F.sum("_units").alias("_total"), *[F.sum(f"_units{d}").alias(f"_total{d}") for d in range(1, 8)])
        .select("warehouse_id", F.array(*[factor(d) for d in range(1, 8)]).alias("_factors")))
    return (pairs.join(sites, "warehouse_id")
            .select(*PAIR, (F.col("_units") / n_days).alias("flat_units"),
                    (F.col("_weighted") * (1 - decay) / (1 - F.pow(F.lit(decay), n_days))).alias("level_units"), "_factors",
                    F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, horizon))).alias("forecast_date"))
            .withColumn("weekday_factor", F.element_at("_factors", F.dayofweek("forecast_date")))
            .withColumn("model_units", F.greatest(F.col("level_units") * F.col("weekday_factor"), F.lit(0.0)))
            .drop("_factors"))


def demand_forecast_model(orders: DataFrame, feed: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Learn from all orders and forecast the ``horizon`` days after the last one.

    The feed's own forecast stands beside the learned one where it has the day.
    """
    placed = orders.filter(F.col("warehouse_id").isNotNull())
    expected = _expected_demand(placed, placed.agg(F.max("order_date")).scalar(), horizon)
    given = feed.select(*PAIR, "forecast_date", F.col("forecast_units").alias("feed_forecast_units"))
    return expected.join(given, [*PAIR, "forecast_date"], "left").select(
        *PAIR, "forecast_date", r2("model_units").alias("predicted_units"), "feed_forecast_units",
        r2("level_units").alias("level_units"), "weekday_factor")


def demand_forecast_backtest(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The learned and the flat forecast of the last ``horizon`` days, beside what was ordered.

    Both forecasts know the earlier days only. Pairs without an order in them
    have no row.
    """
    placed = orders.filter(F.col("warehouse_id").isNotNull())
    cut = F.date_sub(placed.agg(F.max("order_date")).scalar(), horizon)
    actual = placed.filter(F.col("order_date") > cut).groupBy(*PAIR, F.col("order_date").alias("forecast_date")).agg(
        sum0("ordered_units").alias("actual_units"))
    return _expected_demand(placed, cut, horizon).join(actual, [*PAIR, "forecast_date"], "left").select(
        *PAIR, "forecast_date", F.coalesce("actual_units", F.lit(0).cast("bigint")).alias("actual_units"),
        "flat_units", "model_units")


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Root mean squared error of the learned and the flat forecast, in one row."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_units"), F.lit(2.0))))
    return backtest.agg(error("model_units").alias("model_rmse"), error("flat_units").alias("flat_rmse"))


def _delay_features(orders: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    # One attribute row per carrier id and per warehouse id, so listing a
    # carrier twice does not duplicate its orders.
    carrier_attrs = carriers.filter(F.col("carrier_id").isNotNull()).groupBy("carrier_id").agg(
        F.max(F.lower(F.trim("mode"))).alias("mode"), F.max("contracted_sla_days").alias("sla_days"))
    site_attrs = warehouses.filter(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.max("region").alias("site_region"))
    return (orders.join(carrier_attrs, "carrier_id", "left").join(site_attrs, "warehouse_id", "left")
            .withColumns({
                "carrier_key": F.coalesce("carrier_id", F.lit("none")),
                "warehouse_key": F.coalesce("warehouse_id", F.lit("none")),
                "mode_key": F.coalesce("mode", F.lit("none")),
                "region_key": F.coalesce("site_region", F.lit("none")),
                "weekday": F.dayofweek("order_date").cast("string"),
                "sla": F.coalesce(F.col("sla_days").cast("double"), F.lit(0.0)),
                "sku_key": F.coalesce("sku", F.lit("none")),
            }))


def delay_model_pipeline(sku_buckets: int = 1 << 12, reg: float = 0.01) -> Pipeline:
    """Index and one-hot encode lane attributes, hash SKUs, fit a logistic regression."""
    cats = ["carrier_key", "warehouse_key", "mode_key", "region_key", "weekday"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    hasher = FeatureHasher(inputCols=["sku_key"], outputCol="sku_vec", numFeatures=sku_buckets)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["sku_vec", "sla"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="late", regParam=reg, maxIter=30)
    return Pipeline(stages=[indexer, encoder, hasher, assembler, model])


def delivered_examples(orders: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Delivered orders with a promise, labelled late (1.0) or not (0.0)."""
    done = orders.filter(F.col("actual_delivery_date").isNotNull() & F.col("promised_delivery_date").isNotNull())
    return _delay_features(done, carriers, warehouses).withColumn(
        "late", (F.col("actual_delivery_date") > F.col("promised_delivery_date")).cast("double"))


def delivery_delay_model(orders: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Fit on delivered orders and score the open ones (promised, not yet delivered)."""
    model = delay_model_pipeline().fit(delivered_examples(orders, carriers, warehouses))
    open_orders = orders.filter(F.col("actual_delivery_date").isNull() & F.col("promised_delivery_date").isNotNull())
    scored = model.transform(_delay_features(open_orders, carriers, warehouses))
    return scored.select(
        "order_id", "warehouse_id", "carrier_id", "sku", "order_date", "promised_delivery_date",
        vector_to_array("probability")[1].alias("late_probability"))
