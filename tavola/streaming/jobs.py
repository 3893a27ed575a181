"""Streaming reports.

Sources are folders (or globs) of Parquet files read with the declared
schemas.  Sinks are exactly-once: Spark's file sink for append-only tables,
and a table replaced by every batch for aggregates.  State lives in the
checkpoint folder, so a restarted query continues where the last committed
batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import columns as C
from tavola.operators.cleaning import clean_order_items, clean_trips
from tavola.operators.sessions import sessions
from tavola.plans.loyalty import BONUS_MULTIPLIER, BONUS_PRODUCT, POINTS_RATE
from tavola.plans.pricing import DAILY_DELIVERY_REVENUE_SQL, PRICES
from tavola.plans.sql_fragments import with_cleaned
from tavola.sources import schemas, store
from tavola.sources.tables import read_catalogue
from tavola.streaming import runtime

SHIFT_GAP_MINUTES = 45
PICKUP_LIMIT_MINUTES = 60
# Files per micro-batch: a backlog is worked off in bounded batches instead
# of one batch holding everything that arrived while the job was down.
MAX_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def ingest_orders(
    spark: SparkSession, source: str, items_dir: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Append cleaned order rows to ``items_dir`` exactly once; return the items table.

    Identical input rows stay separate rows; nothing is dropped for lateness.
    """
    items = clean_order_items(_stream(spark, source, schemas.CUSTOMER_ORDERS, max_files))
    return runtime.append_to_table(items, items_dir, checkpoint)


def dedupe_trips(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Pass each order_id of the courier feed once, raw text unchanged; return the output table."""
    trips = _stream(spark, source, schemas.RUNNER_ORDERS, max_files).dropDuplicates(["order_id"])
    return runtime.append_to_table(trips, out_dir, checkpoint)


def hourly_volume(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Pizzas per clock hour of order_time, kept current as rows arrive; return current counts."""
    counts = (
        _stream(spark, source, schemas.CUSTOMER_ORDERS, max_files)
        .groupBy(F.window("order_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("pizzas_ordered"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "pizzas_ordered",
        )
    )
    return runtime.keep_current(counts, out_dir, checkpoint)


def loyalty_points(
    spark: SparkSession, source: str, menu: DataFrame, out_dir: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Running loyalty points per customer (menu joined to the stream); return current totals."""
    base = F.col("price").cast("bigint") * F.lit(POINTS_RATE)
    points = F.when(F.col("product_name") == F.lit(BONUS_PRODUCT), base * F.lit(BONUS_MULTIPLIER)).otherwise(base)
    totals = (
        _stream(spark, source, schemas.DINER_PURCHASES, max_files)
        .join(menu, "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(points).alias("total_points"))
    )
    return runtime.keep_current(totals, out_dir, checkpoint)


def _pickup_time() -> Column:
    return C.parse_pickup(F.when(F.col("pickup_time") != "null", F.col("pickup_time")))


def _arrived_trips(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None) -> DataFrame:
    """Append the courier feed to ``out_dir`` exactly once; return each order's trip with whether it was ``delivered``.

    Re-sent copies are collapsed when the table is read.
    """
    trips = _stream(spark, source, schemas.RUNNER_ORDERS, max_files).select("order_id", _pickup_time().isNotNull().alias("delivered"))
    return runtime.append_to_table(trips, out_dir, checkpoint).groupBy("order_id").agg(F.bool_or("delivered").alias("delivered"))


def daily_revenue(
    spark: SparkSession,
    orders_source: str,
    trips_source: str,
    names: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Delivered pizzas and revenue per order day from two streams; return the current totals.

    Either side may arrive first, days apart, and no row may be dropped, so
    both are kept in tables under ``out_dir``, which grow on disk and not in
    the memory of a state store. The table ``days`` is renewed from them when
    the streams have caught up.
    """
    pizzas = (
        clean_order_items(_stream(spark, orders_source, schemas.CUSTOMER_ORDERS, max_files))
        .join(names, "pizza_id", "inner")
        .select("order_id", F.to_date("order_time").alias("order_date"),
                C.price_of("pizza_name", PRICES).cast("bigint").alias("price"))
    )
    arrived = runtime.append_to_table(pizzas, f"{out_dir}/items", f"{checkpoint}/items")
    trips = _arrived_trips(spark, trips_source, f"{out_dir}/trips", f"{checkpoint}/trips", max_files)
    days = arrived.join(trips.where("delivered"), "order_id").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("pizzas_delivered"), F.sum("price").alias("revenue")
    )
    store.replace_table(days, f"{out_dir}/days")
    return spark.read.schema(days.schema).parquet(f"{out_dir}/days")


def cancellation_rate(
    spark: SparkSession,
    orders_source: str,
    trips_source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Dispatched and cancelled orders per order day (earliest day of the order's pizzas).

    As in :func:`daily_revenue`, the rows of both streams are kept in tables.
    """
    dated = _stream(spark, orders_source, schemas.CUSTOMER_ORDERS, max_files).select(
        "order_id", F.to_date("order_time").alias("order_date")
    )
    arrived = runtime.append_to_table(dated, f"{out_dir}/dates", f"{checkpoint}/dates")
    trips = _arrived_trips(spark, trips_source, f"{out_dir}/trips", f"{checkpoint}/trips", max_files)
    cancelled = F.count_if(~F.col("delivered"))
    # A later file may hold an earlier day of an order, so the day is settled here.
    per_order = arrived.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    return per_order.join(trips, "order_id").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("dispatched_orders"),
        cancelled.alias("cancelled_orders"),
        (F.lit(100.0) * cancelled / F.count(F.lit(1))).alias("cancel_pct"),
    )


def runner_shifts(
    spark: SparkSession, source: str, pickups_dir: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Courier shifts from the courier feed.

    The stream collapses re-sent copies, parses pickups and appends delivered
    (courier, pickup) rows exactly once to ``pickups_dir``; shifts are then
    cut from that table, so late pickups land in the right shift.
    """
    delivered = (
        clean_trips(_stream(spark, source, schemas.RUNNER_ORDERS, max_files))
        .where(F.col("pickup_time").isNotNull())
        .select("runner_id", "pickup_time")
    )
    pickups = runtime.append_to_table(delivered, pickups_dir, checkpoint)
    return sessions(pickups, "runner_id", "pickup_time", SHIFT_GAP_MINUTES).select(
        "runner_id",
        F.col("start").alias("shift_start"),
        F.col("end").alias("last_pickup"),
        F.col("events").cast("bigint").alias("deliveries"),
    )


def undelivered_orders(
    spark: SparkSession,
    orders_source: str,
    trips_source: str,
    out_dir: str,
    checkpoint: str,
    limit_minutes: int = PICKUP_LIMIT_MINUTES,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Orders that no courier has picked up within ``limit_minutes``, kept current; return the table.

    ``raised`` is true once an order more than the limit later has been seen:
    those rows are the alerts. The others still have time. A pickup in time that
    arrives late takes its order out of the table again, and either stream may
    be days behind, so the state store keeps one row for every order.
    """
    orders = _stream(spark, orders_source, schemas.CUSTOMER_ORDERS, max_files).select("order_id", "customer_id", "order_time")
    trips = _stream(spark, trips_source, schemas.RUNNER_ORDERS, max_files).select(
        "order_id", "runner_id", _pickup_time().alias("pickup_time"), F.lit(True).alias("assigned")
    )
    # Re-sent trips are equal, so any of their values is the trip's.
    known = orders.unionByName(trips, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.max("runner_id").alias("runner_id"), F.max("pickup_time").alias("pickup_time"),
        F.max("assigned").alias("assigned"),
    )
    limit = F.expr(f"INTERVAL {int(limit_minutes)} MINUTES")

    def not_in_time(known: DataFrame) -> DataFrame:
        # As text, because a Python datetime would pass through the time zone of the machine.
        latest = known.agg(F.max("order_time").cast("string")).first()[0]
        due = F.col("order_time") + limit
        reason = F.when(F.col("assigned").isNull(), "unassigned").when(F.col("pickup_time").isNull(), "cancelled")
        return known.where(F.col("order_time").isNotNull() & (F.col("pickup_time").isNull() | (F.col("pickup_time") > due))).select(
            "order_id", "customer_id", "order_time", "runner_id", "pickup_time", reason.otherwise("late").alias("reason"),
            (due < F.lit(latest).cast("timestamp_ntz")).alias("raised"),
        )

    return runtime.keep_current(known, out_dir, checkpoint, not_in_time)


# Jobs over a table folder ---------------------------------------------------
# Each run keeps its checkpoint and outputs in a fresh folder under the
# session's shared work folder.


def stream_ingest_orders_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_ingest_orders")
    return ingest_orders(spark, runtime.source_path(spark, base, "customer_orders"), f"{run}/items", f"{run}/checkpoint")


def stream_dedupe_trips_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_dedupe_trips")
    return dedupe_trips(spark, runtime.source_path(spark, base, "runner_orders"), f"{run}/trips", f"{run}/checkpoint")


def stream_hourly_volume_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_hourly_volume")
    return hourly_volume(
        spark, runtime.source_path(spark, base, "customer_orders"), f"{run}/table", f"{run}/checkpoint"
    )


def stream_loyalty_points_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_loyalty_points")
    return loyalty_points(
        spark,
        runtime.source_path(spark, base, "diner_purchases"),
        read_catalogue(spark, base, "menu"),
        f"{run}/table",
        f"{run}/checkpoint",
    )


def stream_daily_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_daily_revenue")
    return daily_revenue(
        spark,
        runtime.source_path(spark, base, "customer_orders"),
        runtime.source_path(spark, base, "runner_orders"),
        read_catalogue(spark, base, "pizza_names"),
        f"{run}/tables",
        f"{run}/checkpoint",
    )


def stream_cancellation_rate_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_cancellation_rate")
    return cancellation_rate(
        spark,
        runtime.source_path(spark, base, "customer_orders"),
        runtime.source_path(spark, base, "runner_orders"),
        f"{run}/tables",
        f"{run}/checkpoint",
    )


def stream_runner_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    run = store.new_run_dir(spark, "stream_runner_shifts")
    return runner_shifts(
        spark, runtime.source_path(spark, base, "runner_orders"), f"{run}/pickups", f"{run}/checkpoint"
    )


def undelivered_order_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """All orders not picked up in time, as of when the limit has passed for the last one too."""
    run = store.new_run_dir(spark, "undelivered_order_alerts")
    return undelivered_orders(
        spark,
        runtime.source_path(spark, base, "customer_orders"),
        runtime.source_path(spark, base, "runner_orders"),
        f"{run}/table",
        f"{run}/checkpoint",
    ).drop("raised")


STREAM_INGEST_ORDERS_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras, order_time
FROM customer_orders"""
STREAM_DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM runner_orders"
STREAM_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS pizzas_ordered
FROM customer_orders GROUP BY 1, 2"""
STREAM_LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT)
         AS total_points
FROM diner_purchases s JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id"""
STREAM_DAILY_REVENUE_SQL = f"""
SELECT order_date, pizzas_delivered, revenue FROM ({DAILY_DELIVERY_REVENUE_SQL}) AS d"""
STREAM_RUNNER_SHIFTS_SQL = with_cleaned("""
, p AS (SELECT runner_id, pickup_time FROM trips WHERE pickup_time IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(pickup_time) OVER w IS NULL
                       OR date_diff('second', LAG(pickup_time) OVER w, pickup_time) >= 2700 THEN 1 ELSE 0 END AS nw
      FROM p WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time)),
g AS (SELECT *, SUM(nw) OVER (PARTITION BY runner_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT runner_id, MIN(pickup_time) AS shift_start, MAX(pickup_time) AS last_pickup, COUNT(*) AS deliveries
FROM g GROUP BY runner_id, sid""")
STREAM_CANCELLATION_RATE_SQL = with_cleaned("""
, o AS (SELECT order_id, MIN(CAST(order_time AS DATE)) AS order_date FROM customer_orders GROUP BY 1)
SELECT o.order_date, COUNT(*) AS dispatched_orders,
       COUNT(*) FILTER (WHERE t.pickup_time IS NULL) AS cancelled_orders,
       100.0 * COUNT(*) FILTER (WHERE t.pickup_time IS NULL) / COUNT(*) AS cancel_pct
FROM o JOIN trips t ON o.order_id = t.order_id GROUP BY 1""")
UNDELIVERED_ORDER_ALERTS_SQL = with_cleaned("""
, o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_time, t.runner_id, t.pickup_time,
       CASE WHEN t.order_id IS NULL THEN 'unassigned' WHEN t.pickup_time IS NULL THEN 'cancelled' ELSE 'late' END AS reason
FROM o LEFT JOIN trips t ON o.order_id = t.order_id
WHERE t.pickup_time IS NULL OR t.pickup_time > o.order_time + INTERVAL 60 MINUTE""")
