"""Courier and delivery-experience reports.

Waits and distances are order-level facts; reports "weighted by pizzas"
count an order once per pizza, the ``*_per_order`` variants once per order.
Item rows are first rolled up to one row per order (pizza count, sum of
order times) so the join with trips moves one row per order, not per pizza,
and every mean stays exact: the sum of waits over an order's n pizzas is
``n * pickup - sum(order_time)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.cleaning import clean_trips, delivered
from tavola.operators.sessions import session_events
from tavola.plans.sql_fragments import with_cleaned
from tavola.sources.tables import Tables

SIGNUP_ANCHOR = dt.date(2021, 1, 1)
def _epoch_micros(ts: str | F.Column) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, C.col(ts))


def order_rollup(items: DataFrame) -> DataFrame:
    """One row per order_id: pizzas, sum of order times (epoch µs), earliest order time."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(_epoch_micros("order_time")).alias("order_micros"),
        F.min("order_time").alias("first_order_time"),
    )


def pizzas_per_order(items: DataFrame, *keys: str) -> DataFrame:
    """Pizza count per order_id and ``keys``, left partitioned by order_id for a join on it."""
    return items.repartition("order_id").groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("pizzas"))


def _pizza_wait_sums() -> tuple[F.Column, F.Column]:
    """(total wait µs over pizzas, number of pizzas) for delivered orders, as aggregates."""
    done = F.col("pickup_time").isNotNull()
    total = F.sum(F.when(done, F.col("pizzas") * _epoch_micros("pickup_time") - F.col("order_micros")))
    count = F.sum(F.when(done, F.col("pizzas")))
    return total, count


def _rounded_mean_minutes(total_micros: F.Column, count: F.Column) -> F.Column:
    return F.round(F.try_divide(total_micros, count * F.lit(float(C.MICROS_PER_MINUTE))), 0)


def signups_by_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per week of the month ('1' = days 1-7); months and years merge."""
    week = (F.floor((F.dayofmonth("registration_date") - 1) / 7) + 1).cast("string")
    return (
        runners.where(F.col("registration_date").isNotNull())
        .groupBy(week.alias("signup_week"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_BY_WEEK_SQL = """
SELECT CAST((day(registration_date) - 1) // 7 + 1 AS VARCHAR) AS signup_week, COUNT(*) AS signups
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""


def signups_by_anchored_week(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day week from ``anchor`` (week 1 starts on it; earlier weeks <= 0)."""
    days = F.datediff(F.col("registration_date"), F.lit(anchor))
    week = (F.floor(days / 7) + 1).cast("bigint")
    return (
        runners.where(F.col("registration_date").isNotNull())
        .groupBy(week.alias("signup_week"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_BY_ANCHORED_WEEK_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS BIGINT) AS signup_week,
       COUNT(*) AS signups
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""


def pickup_wait_by_runner(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier, each order counted once per pizza."""
    total, count = _pizza_wait_sums()
    return (
        order_rollup(items)
        .join(trips, "order_id", "inner")
        .groupBy("runner_id")
        .agg(_rounded_mean_minutes(total, count).alias("avg_pickup_time"))
    )


PICKUP_WAIT_BY_RUNNER_SQL = with_cleaned("""
SELECT t.runner_id, round(avg(date_diff('microsecond', i.order_time, t.pickup_time)) / 60e6) AS avg_pickup_time
FROM items i JOIN trips t ON i.order_id = t.order_id GROUP BY 1""")


def pickup_wait_by_runner_per_order(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean minutes from (earliest) order time to pickup per courier, each order once."""
    wait = C.wait_micros("first_order_time", "pickup_time")
    return (
        order_rollup(items)
        .join(trips, "order_id", "inner")
        .groupBy("runner_id")
        .agg(C.mean_minutes_rounded(wait).alias("avg_pickup_time"))
    )


PICKUP_WAIT_BY_RUNNER_PER_ORDER_SQL = with_cleaned("""
SELECT t.runner_id, round(avg(date_diff('microsecond', o.ot, t.pickup_time)) / 60e6) AS avg_pickup_time
FROM (SELECT order_id, MIN(order_time) AS ot FROM items GROUP BY 1) o
JOIN trips t ON o.order_id = t.order_id GROUP BY 1""")


def prep_time_by_order_size(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean pizza wait in minutes by number of pizzas in the order."""
    total, count = _pizza_wait_sums()
    return (
        order_rollup(items)
        .join(trips, "order_id", "inner")
        .groupBy(F.col("pizzas").alias("pizza_count"))
        .agg(_rounded_mean_minutes(total, count).alias("avg_time"))
    )


PREP_TIME_BY_ORDER_SIZE_SQL = with_cleaned("""
SELECT s.pizza_count, round(avg(date_diff('microsecond', i.order_time, t.pickup_time)) / 60e6) AS avg_time
FROM items i JOIN (SELECT order_id, COUNT(*) AS pizza_count FROM items GROUP BY 1) s ON i.order_id = s.order_id
JOIN trips t ON i.order_id = t.order_id GROUP BY 1""")


def distance_by_customer(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean trip distance per customer, each order counted once per pizza, rounded half to even."""
    per_order = pizzas_per_order(items, "customer_id")
    known = F.col("distance").isNotNull()
    return (
        per_order.join(trips, "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.bround(
                F.try_divide(
                    F.sum(F.col("pizzas") * F.col("distance")),
                    F.sum(F.when(known, F.col("pizzas"))).cast("double"),
                ),
                0,
            ).alias("avg_distance_travelled")
        )
    )


DISTANCE_BY_CUSTOMER_SQL = with_cleaned("""
SELECT i.customer_id, round_even(avg(t.distance), 0) AS avg_distance_travelled
FROM items i JOIN trips t ON i.order_id = t.order_id GROUP BY 1""")


def distance_by_customer_per_order(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean trip distance per customer, each order once, rounded half to even."""
    return (
        pizzas_per_order(items, "customer_id").join(trips, "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.bround(F.avg("distance"), 0).alias("avg_distance_travelled"))
    )


DISTANCE_BY_CUSTOMER_PER_ORDER_SQL = with_cleaned("""
SELECT o.customer_id, round_even(avg(t.distance), 0) AS avg_distance_travelled
FROM (SELECT DISTINCT order_id, customer_id FROM items) o JOIN trips t ON o.order_id = t.order_id GROUP BY 1""")


def delivery_time_range(trips: DataFrame) -> DataFrame:
    """Longest minus shortest trip duration in minutes."""
    return trips.agg((F.max("duration") - F.min("duration")).cast("int").alias("diff_delivery_time"))


DELIVERY_TIME_RANGE_SQL = with_cleaned(
    "SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS diff_delivery_time FROM trips"
)


def delivery_speeds(trips: DataFrame) -> DataFrame:
    """km/h of every trip with a distance (NULL when duration is NULL or 0), unrounded."""
    return trips.where(F.col("distance").isNotNull()).select(
        "runner_id", "order_id", C.speed_kmh("distance", "duration").alias("speed_km_h")
    )


DELIVERY_SPEEDS_SQL = with_cleaned("""
SELECT runner_id, order_id, CASE WHEN duration <> 0 THEN distance / duration * 60 END AS speed_km_h
FROM trips WHERE distance IS NOT NULL""")


def delivery_success_rate(trips: DataFrame) -> DataFrame:
    """Truncated whole percentage of each courier's trips that have a distance."""
    return trips.groupBy("runner_id").agg(
        F.expr("(100 * count(distance)) div count(1)").cast("bigint").alias("success_pct")
    )


DELIVERY_SUCCESS_RATE_SQL = with_cleaned(
    "SELECT runner_id, CAST(100 * COUNT(distance) // COUNT(*) AS BIGINT) AS success_pct FROM trips GROUP BY 1"
)


def delivery_report(items: DataFrame, trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated order and distinct (customer, rating, order time), with its measures.

    Every matching rating row counts, so a rating sent twice doubles the pizza count.
    Pizzas, trips and ratings all meet by order_id alone: the courier is compared
    as a range, which keeps it out of the join key and saves another shuffle.
    """
    per_order = pizzas_per_order(items, "customer_id", "order_time")
    rated = ratings.select(F.col("order_id").alias("rated_order"), F.col("runner_id").alias("rated_runner"), "rating")
    same_trip = (F.col("order_id") == F.col("rated_order")) & F.col("runner_id").between(
        F.col("rated_runner"), F.col("rated_runner")
    )
    keys = ["order_id", "customer_id", "runner_id", "rating", "order_time"]
    joined = per_order.join(trips, "order_id", "inner").join(rated, same_trip, "inner")
    grouped = joined.groupBy(*keys, "pickup_time", "distance", "duration").agg(
        F.sum("pizzas").alias("total_number_of_pizza")
    )
    return grouped.select(
        *keys,
        "pickup_time",
        F.round(C.minutes(C.wait_micros("order_time", "pickup_time")), 0).alias(
            "time_between_order_and_pickup"
        ),
        F.col("duration").alias("delivery_duration"),
        C.speed_kmh_rounded("distance", "duration").alias("avg_speed_kmph"),
        "total_number_of_pizza",
    )


DELIVERY_REPORT_SQL = with_cleaned("""
SELECT i.order_id, i.customer_id, t.runner_id, r.rating, i.order_time, t.pickup_time,
       round(date_diff('microsecond', i.order_time, t.pickup_time) / 60e6) AS time_between_order_and_pickup,
       t.duration AS delivery_duration,
       CASE WHEN t.duration <> 0 THEN
         CAST(floor((CAST(t.distance AS BIGINT) * 12000 + t.duration) / (2 * t.duration)) / 100 AS DOUBLE)
       END AS avg_speed_kmph,
       COUNT(*) AS total_number_of_pizza
FROM items i JOIN trips t ON i.order_id = t.order_id
JOIN runner_ratings r ON r.order_id = i.order_id AND r.runner_id = t.runner_id
GROUP BY i.order_id, i.customer_id, t.runner_id, r.rating, i.order_time, t.pickup_time, t.distance, t.duration""")


def runner_scorecard(runners: DataFrame, trips: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per courier: trips, deliveries, success rate, mean speed and mean valid rating.

    A valid rating is a distinct (order, rating) pair with rating 1-5 whose
    (order, courier) matches one of the courier's trips.
    """
    moving = F.col("distance").isNotNull() & (F.col("duration") > 0)
    trip_stats = trips.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("pickup_time").alias("delivered"),
        F.expr("(100 * count(distance)) div count(1)").cast("bigint").alias("success_pct"),
        F.avg(F.when(moving, F.col("distance") / F.col("duration") * F.lit(60.0))).alias("avg_speed_km_h"),
    )
    valid = (
        ratings.where(F.col("rating").between(1, 5))
        .join(trips.select("order_id", "runner_id"), ["order_id", "runner_id"], "left_semi")
        .select("runner_id", "order_id", "rating")
        .distinct()
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
    return (
        runners.join(trip_stats, "runner_id", "full_outer")
        .join(valid, "runner_id", "left")
        .select(
            "runner_id",
            "registration_date",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
            "success_pct",
            "avg_speed_km_h",
            F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
            "avg_rating",
        )
    )


RUNNER_SCORECARD_SQL = with_cleaned("""
, ts AS (SELECT runner_id, COUNT(*) AS trips, COUNT(pickup_time) AS delivered,
                100 * COUNT(distance) // COUNT(*) AS success_pct,
                AVG(CASE WHEN distance IS NOT NULL AND duration > 0 THEN distance / duration * 60 END) AS avg_speed_km_h
         FROM trips GROUP BY 1),
v AS (SELECT runner_id, COUNT(*) AS ratings, AVG(rating) AS avg_rating FROM (
        SELECT DISTINCT r.runner_id, r.order_id, r.rating FROM runner_ratings r
        JOIN trips t ON r.order_id = t.order_id AND r.runner_id = t.runner_id
        WHERE r.rating BETWEEN 1 AND 5) x GROUP BY 1)
SELECT COALESCE(rn.runner_id, ts.runner_id) AS runner_id, rn.registration_date,
       CAST(COALESCE(ts.trips, 0) AS BIGINT) AS trips, CAST(COALESCE(ts.delivered, 0) AS BIGINT) AS delivered,
       CAST(ts.success_pct AS BIGINT) AS success_pct, ts.avg_speed_km_h,
       CAST(COALESCE(v.ratings, 0) AS BIGINT) AS ratings, v.avg_rating
FROM runners rn FULL OUTER JOIN ts ON rn.runner_id = ts.runner_id
LEFT JOIN v ON v.runner_id = COALESCE(rn.runner_id, ts.runner_id)""")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows per courier and rating value ('1'-'5', else 'invalid')."""
    label = F.when(F.col("rating").between(1, 5), F.col("rating").cast("string")).otherwise(F.lit("invalid"))
    return (
        ratings.distinct()
        .groupBy("runner_id", label.alias("rating"))
        .agg(F.count(F.lit(1)).alias("ratings"))
    )


RATING_DISTRIBUTION_SQL = """
SELECT runner_id, CASE WHEN rating BETWEEN 1 AND 5 THEN CAST(rating AS VARCHAR) ELSE 'invalid' END AS rating,
       COUNT(*) AS ratings
FROM (SELECT DISTINCT * FROM runner_ratings) r GROUP BY 1, 2"""


def cancellation_reasons(trips: DataFrame) -> DataFrame:
    """Trips, couriers and delivered trips per exact cancellation text."""
    return (
        trips.where(F.col("cancellation").isNotNull())
        .groupBy("cancellation")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("runner_id").alias("runners"),
            F.count("pickup_time").alias("delivered"),
        )
    )


CANCELLATION_REASONS_SQL = with_cleaned("""
SELECT cancellation, COUNT(*) AS orders, COUNT(DISTINCT runner_id) AS runners, COUNT(pickup_time) AS delivered
FROM trips WHERE cancellation IS NOT NULL GROUP BY 1""")


def delivery_customer_summary(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, delivered and cancelled orders, mean delivered distance."""
    per_order = items.groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("pizzas"))
    dispatched = trips.select("order_id", "pickup_time", "distance", F.lit(True).alias("has_trip"))
    done = F.col("pickup_time").isNotNull()
    return (
        per_order.join(dispatched, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("pizzas").alias("pizzas"),
            F.count_if(done).alias("delivered_orders"),
            F.count_if(F.col("has_trip") & ~done).alias("cancelled_orders"),
            F.avg(F.when(done, F.col("distance"))).alias("avg_distance"),
        )
    )


DELIVERY_CUSTOMER_SUMMARY_SQL = with_cleaned("""
, po AS (SELECT customer_id, order_id, COUNT(*) AS pizzas FROM items GROUP BY 1, 2)
SELECT po.customer_id, COUNT(*) AS orders, CAST(SUM(po.pizzas) AS BIGINT) AS pizzas,
       COUNT(*) FILTER (WHERE t.pickup_time IS NOT NULL) AS delivered_orders,
       COUNT(*) FILTER (WHERE t.order_id IS NOT NULL AND t.pickup_time IS NULL) AS cancelled_orders,
       AVG(CASE WHEN t.pickup_time IS NOT NULL THEN t.distance END) AS avg_distance
FROM po LEFT JOIN trips t ON po.order_id = t.order_id GROUP BY 1""")


def order_fulfilment_status(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Every order in items or trips: customer, courier, pizzas and delivered/cancelled/unassigned."""
    per_order = items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("pizzas")
    )
    dispatched = trips.select("order_id", "runner_id", "pickup_time", F.lit(True).alias("has_trip"))
    status = (
        F.when(F.col("pickup_time").isNotNull(), F.lit("delivered"))
        .when(F.col("has_trip"), F.lit("cancelled"))
        .otherwise(F.lit("unassigned"))
    )
    return per_order.join(dispatched, "order_id", "full_outer").select(
        "order_id",
        "customer_id",
        "runner_id",
        F.coalesce("pizzas", F.lit(0)).cast("bigint").alias("pizzas"),
        status.alias("status"),
    )


ORDER_FULFILMENT_STATUS_SQL = with_cleaned("""
, po AS (SELECT order_id, MIN(customer_id) AS customer_id, COUNT(*) AS pizzas FROM items GROUP BY 1)
SELECT COALESCE(po.order_id, t.order_id) AS order_id, po.customer_id, t.runner_id,
       CAST(COALESCE(po.pizzas, 0) AS BIGINT) AS pizzas,
       CASE WHEN t.pickup_time IS NOT NULL THEN 'delivered' WHEN t.order_id IS NOT NULL THEN 'cancelled'
            ELSE 'unassigned' END AS status
FROM po FULL OUTER JOIN trips t ON po.order_id = t.order_id""")


def duration_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line duration = intercept + slope * distance over delivered trips.

    Uses Spark's single-pass co-moment aggregates, which combine partial
    results from every partition; NULL fit when n < 2 or distances are constant.
    """
    points = delivered(trips).where(F.col("distance").isNotNull() & F.col("duration").isNotNull())
    y, x = F.col("duration").cast("double"), F.col("distance")
    fit = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
        F.var_pop(x).alias("vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return fit.select(
        "n", *[F.when(ok, F.col(c)).alias(c) for c in ("intercept", "slope", "r2")]
    )


DURATION_FIT_SQL = with_cleaned("""
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop(distance) > 0 THEN regr_intercept(duration, distance) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_pop(distance) > 0 THEN regr_slope(duration, distance) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_pop(distance) > 0 THEN regr_r2(duration, distance) END AS r2
FROM trips WHERE pickup_time IS NOT NULL AND distance IS NOT NULL AND duration IS NOT NULL""")


def approx_wait_quantiles(items: DataFrame, trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per courier: number of delivered orders and approximate median / 90th-percentile wait.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    a courier with a huge share of orders is never sorted in one task.
    """
    wait = C.minutes(C.wait_micros("first_order_time", "pickup_time"))
    return (
        order_rollup(items)
        .join(delivered(trips), "order_id", "inner")
        .groupBy("runner_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(wait, [0.5, 0.9], accuracy).alias("q"),
        )
        .select("runner_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


SHIFT_GAP_MINUTES = 45


def runner_shift_report(trips: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Per courier shift (pickups less than ``gap_minutes`` apart): deliveries, distance, mean speed.

    Shifts are cut per (courier, day) and merged across midnight, so a busy
    courier's pickups are never sorted in a single task.
    """
    done = delivered(trips).select("runner_id", "pickup_time", "distance", "duration")
    moving = F.col("distance").isNotNull() & (F.col("duration") > 0)
    return (
        session_events(done, "runner_id", "pickup_time", gap_minutes)
        .groupBy("runner_id", F.col("session_start").alias("shift_start"))
        .agg(
            F.max("pickup_time").alias("last_pickup"),
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("distance").alias("distance_km"),
            F.avg(F.when(moving, F.col("distance") / F.col("duration") * F.lit(60.0))).alias("avg_speed_km_h"),
        )
    )


def runner_daily_load(trips: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Per courier and pickup day: deliveries, minutes driving, kilometres and shifts started."""
    done = delivered(trips).select("runner_id", "pickup_time", "distance", "duration")
    tagged = session_events(done, "runner_id", "pickup_time", gap_minutes)
    starts = F.col("pickup_time") == F.col("session_start")
    return tagged.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("duration").alias("delivery_minutes"),
        F.sum("distance").alias("distance_km"),
        F.count_distinct(F.when(starts, F.col("session_start"))).alias("shifts_started"),
    )


RUNNER_DAILY_LOAD_SQL = with_cleaned("""
, p AS (SELECT runner_id, pickup_time, distance, duration FROM trips WHERE pickup_time IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(pickup_time) OVER w IS NULL
                       OR date_diff('second', LAG(pickup_time) OVER w, pickup_time) >= 2700 THEN 1 ELSE 0 END AS nw
      FROM p WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time))
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS deliveries,
       CAST(SUM(duration) AS BIGINT) AS delivery_minutes, SUM(distance) AS distance_km,
       COUNT(DISTINCT CASE WHEN nw = 1 THEN pickup_time END) AS shifts_started
FROM f GROUP BY 1, 2""")


def runner_utilisation(trips: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Per courier and day: minutes on deliveries against the length of the day's shifts.

    A shift lasts from its first pickup to the latest end of its trips and
    belongs to the day on which it began. A trip without a duration counts as
    0 minutes. Overlapping trips count in full, so the share may exceed 100 %;
    it is NULL for shifts without length.
    """
    done = delivered(trips).select("runner_id", "pickup_time", F.coalesce("duration", F.lit(0)).alias("duration"))
    shifts = (
        session_events(done, "runner_id", "pickup_time", gap_minutes)
        .groupBy("runner_id", "session_start")
        .agg(
            F.sum("duration").alias("minutes"),
            F.max(F.timestamp_add("MINUTE", F.col("duration"), F.col("pickup_time"))).alias("end"),
        )
    )
    seconds = F.sum(F.timestamp_diff("SECOND", F.col("session_start"), F.col("end")))
    return (
        shifts.groupBy("runner_id", F.to_date("session_start").alias("shift_date"))
        .agg(F.sum("minutes").alias("delivery_minutes"), (seconds / F.lit(60.0)).alias("shift_minutes"))
        .withColumn("utilisation_pct", F.try_divide(F.lit(100.0) * F.col("delivery_minutes"), F.col("shift_minutes")))
    )


RUNNER_UTILISATION_SQL = with_cleaned("""
, p AS (SELECT runner_id, pickup_time, COALESCE(duration, 0) AS duration FROM trips WHERE pickup_time IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(pickup_time) OVER w IS NULL
                       OR date_diff('second', LAG(pickup_time) OVER w, pickup_time) >= 2700 THEN 1 ELSE 0 END AS nw
      FROM p WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time)),
g AS (SELECT *, SUM(nw) OVER (PARTITION BY runner_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS sid FROM f),
h AS (SELECT runner_id, MIN(pickup_time) AS begun, SUM(duration) AS minutes,
             MAX(pickup_time + to_minutes(duration)) AS ended FROM g GROUP BY runner_id, sid)
SELECT runner_id, CAST(begun AS DATE) AS shift_date, CAST(SUM(minutes) AS BIGINT) AS delivery_minutes,
       SUM(date_diff('second', begun, ended)) / 60.0::DOUBLE AS shift_minutes,
       100.0::DOUBLE * SUM(minutes) / NULLIF(SUM(date_diff('second', begun, ended)) / 60.0::DOUBLE, 0) AS utilisation_pct
FROM h GROUP BY 1, 2""")


RUNNER_SHIFT_REPORT_SQL = with_cleaned("""
, p AS (SELECT runner_id, pickup_time, distance, duration FROM trips WHERE pickup_time IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(pickup_time) OVER w IS NULL
                       OR date_diff('second', LAG(pickup_time) OVER w, pickup_time) >= 2700 THEN 1 ELSE 0 END AS nw
      FROM p WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time)),
g AS (SELECT *, SUM(nw) OVER (PARTITION BY runner_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT runner_id, MIN(pickup_time) AS shift_start, MAX(pickup_time) AS last_pickup, COUNT(*) AS deliveries,
       SUM(distance) AS distance_km,
       AVG(CASE WHEN distance IS NOT NULL AND duration > 0 THEN distance / duration * 60 END) AS avg_speed_km_h
FROM g GROUP BY runner_id, sid""")


def open_orders_by_hour(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Orders waiting for pickup in each clock hour: most at once, since when, and on average.

    An order waits from its order time until just before its pickup. Changes
    are added up per instant first. One running total then covers the hours,
    of which there are as many as the calendar has, and another the instants
    within each hour.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    waits = (
        items.groupBy("order_id").agg(F.min("order_time").alias("start"))
        .join(delivered(trips).select("order_id", F.col("pickup_time").alias("end")), "order_id", "inner")
        .where(F.col("end") > F.col("start"))
    )
    steps = [("start", 1), ("end", -1)]
    events = F.array(
        *[F.struct(F.col(c).alias("at"), F.lit(by).alias("change")) for c, by in steps],
        # The start of an hour is an instant too: orders may be waiting since an earlier one.
        *[F.struct(C.hour_start(c).alias("at"), F.lit(0).alias("change")) for c, _ in steps],
    )
    changes = (
        waits.select(F.explode(events).alias("e")).groupBy(F.col("e.at").alias("at"))
        .agg(F.sum("e.change").alias("change")).withColumn("hour", C.hour_start("at"))
    )
    in_order = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour",
        F.sum("change").over(in_order).alias("after"),
        (F.sum("change").over(in_order) - F.col("change")).alias("before"),
        F.lead("hour").over(in_order).alias("next_hour"),
    )
    within = Window.partitionBy("hour").orderBy("at")
    waiting = changes.join(hours.select("hour", "before"), "hour").select(
        "hour", "at",
        (F.col("before") + F.sum("change").over(within)).alias("open"),
        F.coalesce(F.lead("at").over(within), F.col("hour") + hour).alias("until"),
    )
    first_peak = F.min(F.struct((-F.col("open")).alias("fewer"), "at"))
    busy = waiting.groupBy("hour").agg(
        F.max("open").alias("peak_open"),
        first_peak["at"].alias("peak_time"),
        (F.sum(F.col("open") * C.wait_micros("at", "until")) / F.lit(60.0 * C.MICROS_PER_MINUTE)).alias("avg_open"),
    ).where("peak_open > 0")
    spanned = (
        hours.where((F.col("after") > 0) & (F.col("next_hour") > F.col("hour") + hour))
        .select("after", F.explode(F.sequence(F.col("hour") + hour, F.col("next_hour") - hour, hour)).alias("hour"))
        .select("hour", F.col("after").alias("peak_open"), F.col("hour").alias("peak_time"),
                F.col("after").cast("double").alias("avg_open"))
    )
    return busy.unionByName(spanned)


OPEN_ORDERS_BY_HOUR_SQL = with_cleaned("""
, w AS (SELECT o.t AS s, t.pickup_time AS e FROM (SELECT order_id, MIN(order_time) AS t FROM items GROUP BY 1) o
        JOIN trips t ON o.order_id = t.order_id WHERE t.pickup_time > o.t),
h AS (SELECT s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
      FROM w),
p AS (SELECT hour, GREATEST(s, hour) AS s, LEAST(e, hour + INTERVAL 1 HOUR) AS e FROM h),
n AS (SELECT a.hour, a.s, COUNT(*) AS open FROM (SELECT DISTINCT hour, s FROM p) a
      JOIN p ON p.hour = a.hour AND p.s <= a.s AND p.e > a.s GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY hour ORDER BY open DESC, s) AS place FROM n)
SELECT r.hour, r.open AS peak_open, r.s AS peak_time, avg_open
FROM r JOIN (SELECT hour, SUM(epoch_us(e) - epoch_us(s)) / 3.6e9 AS avg_open FROM p GROUP BY 1) a ON r.hour = a.hour
WHERE place = 1""")


# Jobs over a table folder ---------------------------------------------------


def signups_by_week_job(spark: SparkSession, base: str) -> DataFrame:
    return signups_by_week(Tables(spark, base).runners)


def signups_by_anchored_week_job(spark: SparkSession, base: str) -> DataFrame:
    return signups_by_anchored_week(Tables(spark, base).runners)


def pickup_wait_by_runner_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pickup_wait_by_runner(t.items, t.trips)


def pickup_wait_by_runner_per_order_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pickup_wait_by_runner_per_order(t.items, t.trips)


def prep_time_by_order_size_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return prep_time_by_order_size(t.items, t.trips)


def distance_by_customer_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return distance_by_customer(t.items, t.trips)


def distance_by_customer_per_order_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return distance_by_customer_per_order(t.items, t.trips)


def delivery_time_range_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_time_range(Tables(spark, base).trips)


def delivery_speeds_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_speeds(Tables(spark, base).trips)


def delivery_success_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_success_rate(Tables(spark, base).trips)


def delivery_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery_report(t.items, t.trips, t.ratings)


def runner_scorecard_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return runner_scorecard(t.runners, t.trips, t.ratings)


def rating_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_distribution(Tables(spark, base).ratings)


def cancellation_reasons_job(spark: SparkSession, base: str) -> DataFrame:
    # Re-sent rows are exact copies, so filtering raw rows before the
    # one-row-per-order step is equivalent and lets Parquet skip the rest.
    raw = Tables(spark, base).runner_orders
    reason = F.col("cancellation")
    given = reason.isNotNull() & (reason != "") & (reason != "null")
    return cancellation_reasons(clean_trips(raw.where(given)))


def delivery_customer_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery_customer_summary(t.items, t.trips)


def order_fulfilment_status_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_fulfilment_status(t.items, t.trips)


def duration_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return duration_fit(Tables(spark, base).trips)


def approx_wait_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_wait_quantiles(t.items, t.trips)


def runner_shift_report_job(spark: SparkSession, base: str) -> DataFrame:
    return runner_shift_report(Tables(spark, base).trips)


def runner_daily_load_job(spark: SparkSession, base: str) -> DataFrame:
    return runner_daily_load(Tables(spark, base).trips)


def runner_utilisation_job(spark: SparkSession, base: str) -> DataFrame:
    return runner_utilisation(Tables(spark, base).trips)


def open_orders_by_hour_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return open_orders_by_hour(t.items, t.trips)
