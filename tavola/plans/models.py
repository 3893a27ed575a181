"""Predictive reports built with Spark ML: models, forecast and segments.

Features are assembled with DataFrame expressions and aggregations (no
driver-side loops); training uses Spark ML estimators, which fit on
distributed data.  Orders are held out by date and ratings by a hash of their
key, so the split is stable across runs and partitionings. Every output row
says which side it was on, so held-out quality can be measured.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.cleaning import delivered
from tavola.sources import store
from tavola.sources.tables import Tables

TEST_SHARE_BUCKETS = 5  # one bucket in five is held out
SEED = 42


def _split(key: str) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(TEST_SHARE_BUCKETS))
    return F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train"))


def _pipeline(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        estimator,
    ])


def cancellation_features(items: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per dispatched order with items: whether it was cancelled, and what was known when it was placed.

    The customer's record covers orders placed at an earlier time. An order's
    own trip is left out, as only delivered trips have a distance.
    """
    per_order = items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time")
    )
    orders = per_order.join(trips.select("order_id", "pickup_time", "distance"), "order_id").withColumns({
        "cancelled": F.col("pickup_time").isNull(), "order_date": F.to_date("order_time"),
    })
    # Sums per moment, then per day: a customer with very many orders is divided by day.
    sums = ("orders", "cancels", "distance", "distances")
    moments = orders.groupBy("customer_id", "order_date", "order_time").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("cancelled").alias("cancels"),
        F.sum("distance").alias("distance"), F.count("distance").alias("distances"),
    )
    days = moments.groupBy("customer_id", "order_date").agg(*(F.sum(c).alias(c) for c in sums))
    before = Window.unboundedPreceding, -1
    by_day = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(*before)
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_time").rowsBetween(*before)
    earlier_days = days.select("customer_id", "order_date", *(F.sum(c).over(by_day).alias(f"{c}_before") for c in sums))
    record = moments.withColumns({c: F.sum(c).over(in_day) for c in sums}).join(earlier_days, ["customer_id", "order_date"]).select(
        "customer_id", "order_time",
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in sums),
    )
    angle = F.hour("order_time") * F.lit(math.tau / 24)
    return orders.select("order_id", "customer_id", "order_time", "order_date", "cancelled", "pizzas").join(
        record, ["customer_id", "order_time"]
    ).select(
        "order_id", "order_date", "cancelled", F.col("pizzas").cast("double").alias("pizzas"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.sin(2 * angle).alias("half_day_sin"), F.cos(2 * angle).alias("half_day_cos"),
        F.expr("cast(cancels / nullif(orders, 0) as double)").alias("cancelled_share"),
        F.expr("cast(distance / nullif(distances, 0) as double)").alias("mean_distance"),
    )


CUSTOMER_RECORD = ["cancelled_share", "mean_distance"]
CANCELLATION_FEATURES = ["pizzas", "hour_sin", "hour_cos", "half_day_sin", "half_day_cos", *CUSTOMER_RECORD]
#: Keeps probabilities away from 0 and 1, also where all orders to learn from ended alike.
LEAST_CHANCE = 1e-6


def cancellation_model(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Probability that each dispatched order is cancelled.

    The orders of the latest fifth of days are held out; a logistic model
    learns from the others. Customers without earlier orders count as average.
    """
    data = store.materialize(cancellation_features(items, trips))
    # One row a day.
    days = sorted(row.order_date for row in data.select("order_date").distinct().collect())
    if not days:
        return data.select("order_id", "cancelled", F.lit(False).alias("held_out"), F.lit(0.5).alias("p_cancelled"))
    kept = days[: len(days) - len(days) // 5]
    data = data.withColumn("held_out", F.col("order_date") > F.lit(kept[-1]))
    average = data.where(~F.col("held_out")).agg(*(F.avg(c).alias(c) for c in CUSTOMER_RECORD)).first()
    data = data.fillna({c: average[c] or 0.0 for c in CUSTOMER_RECORD}).withColumn("label", F.col("cancelled").cast("int"))
    model = _pipeline(
        CANCELLATION_FEATURES, LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001, maxIter=50)
    ).fit(data.where(~F.col("held_out")))
    chance = vector_to_array("probability")[1]
    return model.transform(data).select(
        "order_id", "cancelled", "held_out",
        F.greatest(F.lit(LEAST_CHANCE), F.least(chance, F.lit(1 - LEAST_CHANCE))).alias("p_cancelled"),
    )


def rating_features(items: DataFrame, trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per valid (order, courier, rating) of a delivered trip, with delivery features."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(F.col("exclusions").isNotNull() | F.col("extras").isNotNull()).alias("modified"),
        F.min("order_time").alias("order_time"),
    )
    done = delivered(trips).where(F.col("distance").isNotNull() & (F.col("duration") > 0))
    rated = (
        ratings.where(F.col("rating").between(1, 5))
        .select("order_id", "runner_id", "rating")
        .distinct()
        .join(done, ["order_id", "runner_id"], "inner")
        .join(per_order, "order_id", "inner")
    )
    return rated.select(
        "order_id",
        "runner_id",
        F.col("rating").cast("double").alias("rating"),
        C.minutes(C.wait_micros("order_time", "pickup_time")).alias("wait_minutes"),
        C.speed_kmh("distance", "duration").alias("speed_km_h"),
        "distance",
        F.col("duration").cast("double").alias("duration"),
        F.col("pizzas").cast("double").alias("pizzas"),
        (F.col("modified") / F.col("pizzas")).alias("modified_share"),
        _split("order_id").alias("split"),
    )


RATING_FEATURES = ["wait_minutes", "speed_km_h", "distance", "duration", "pizzas", "modified_share"]


def rating_model(items: DataFrame, trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted rating (1-5) per rated delivery from a linear model fit on the train split."""
    data = store.materialize(rating_features(items, trips, ratings))
    model = _pipeline(
        RATING_FEATURES, LinearRegression(labelCol="rating", featuresCol="features", regParam=0.01)
    ).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "order_id",
        "runner_id",
        F.col("rating").cast("int").alias("rating"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
        "split",
    )


def hourly_pizzas(items: DataFrame) -> DataFrame:
    """Pizzas per clock hour of order_time (hours without orders are absent)."""
    return items.groupBy(C.hour_start("order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("pizzas")
    )


#: What a week counts for next to the week after it.
WEEKLY_FADE = 0.8


def demand_forecast(items: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Pizzas expected in each hour of the week after the data ends (or after ``as_of``).

    The forecast for an hour is the weighted mean count of the same weekday and
    hour over the whole history; every week back weighs ``WEEKLY_FADE`` as much
    as the one after it. Hours without orders count as zero from the first
    order on. An hour of the week that the history does not reach gets the mean
    of all hours. The first and last order time are the only values brought to
    the driver; the 168 hours are generated from them on the cluster.
    """
    history = items if as_of is None else items.where(F.col("order_time") < C.ntz(as_of))
    span = history.agg(F.min("order_time").alias("first"), F.max("order_time").alias("last")).first()
    if span["last"] is None:
        return history.sparkSession.createDataFrame(
            [], "forecast_hour timestamp_ntz, iso_weekday int, order_hour int, forecast_pizzas double"
        )
    start = span["first"].replace(minute=0, second=0, microsecond=0)
    end = span["last"].replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    hourly = hourly_pizzas(history.where(F.col("order_time").isNotNull()))
    weeks_back = F.floor((F.timestamp_diff("HOUR", F.col("hour"), C.ntz(end)) - 1) / (7 * 24))
    profile = hourly.groupBy(
        C.iso_weekday("hour").alias("iso_weekday"), F.hour("hour").alias("order_hour")
    ).agg(F.sum(F.col("pizzas") * F.pow(F.lit(WEEKLY_FADE), weeks_back)).alias("weighted"))
    hours = hourly.agg((F.sum("pizzas") / ((end - start) / dt.timedelta(hours=1))).alias("mean_hour")).select(
        F.explode(
            F.sequence(C.ntz(end), C.ntz(end + dt.timedelta(hours=167)), F.expr("INTERVAL 1 HOUR"))
        ).alias("forecast_hour"),
        "mean_hour",
    )
    weeks = F.floor(F.timestamp_diff("HOUR", C.ntz(start), F.col("forecast_hour")) / (7 * 24))
    total_weight = (1 - F.pow(F.lit(WEEKLY_FADE), weeks)) / (1 - WEEKLY_FADE)
    return (
        hours.withColumn("iso_weekday", C.iso_weekday("forecast_hour"))
        .withColumn("order_hour", F.hour("forecast_hour"))
        .join(profile, ["iso_weekday", "order_hour"], "left")
        .select(
            "forecast_hour",
            "iso_weekday",
            "order_hour",
            F.when(weeks > 0, F.coalesce("weighted", F.lit(0.0)) / total_weight)
            .otherwise(F.col("mean_hour")).alias("forecast_pizzas"),
        )
    )


def customer_features(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Spend, visit frequency and product mix per purchasing customer."""
    priced = purchases.join(menu, "product_id", "left")
    per_product = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    mix = per_product.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_products"), F.max("n").alias("top_product_items")
    )
    totals = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("items_bought"),
        F.count_distinct("order_date").alias("number_of_visits"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_amount_spent"),
    )
    return (
        totals.join(mix, "customer_id", "inner")
        .join(members.select("customer_id", F.lit(1).alias("is_member")), "customer_id", "left")
        .select(
            "customer_id",
            "total_amount_spent",
            "number_of_visits",
            "items_bought",
            "distinct_products",
            (F.col("top_product_items") / F.col("items_bought")).alias("top_product_share"),
            F.coalesce("is_member", F.lit(0)).alias("member"),
        )
    )


SEGMENT_FEATURES = ["log_spend", "log_visits", "log_items", "log_products", "top_product_share"]


def customer_segments(purchases: DataFrame, menu: DataFrame, members: DataFrame, k: int = 4) -> DataFrame:
    """k-means segments of customers by spend, visit frequency and product mix."""
    features = customer_features(purchases, menu, members).select(
        "*",
        F.log1p("total_amount_spent").alias("log_spend"),
        F.log1p("number_of_visits").alias("log_visits"),
        F.log1p("items_bought").alias("log_items"),
        F.log1p("distinct_products").alias("log_products"),
    )
    data = store.materialize(features)
    model = _pipeline(
        SEGMENT_FEATURES, KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    ).fit(data)
    return model.transform(data).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "total_amount_spent",
        "number_of_visits",
        "items_bought",
        "distinct_products",
        "top_product_share",
        "member",
    )


# Jobs over a table folder ---------------------------------------------------


def cancellation_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cancellation_model(t.items, t.trips)


def rating_model_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rating_model(t.items, t.trips, t.ratings)


def demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return demand_forecast(Tables(spark, base).items)


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_segments(t.purchases, t.menu, t.members)
