"""Order-volume reports over cleaned items (one row per pizza) and trips.

Counts are pizzas unless a report says orders.  A delivered order is a trip
with a pickup_time.  Joins between items and trips are on order_id, which is
never hot (an order has a handful of pizzas), so the shuffle join on it is
balanced even when one customer holds a tenth of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.cleaning import delivered
from tavola.plans.sql_fragments import with_cleaned
from tavola.sources.tables import Tables


def _delivered_ids(trips: DataFrame) -> DataFrame:
    return delivered(trips).select("order_id")


def item_count(items: DataFrame) -> DataFrame:
    """Number of pizzas ordered, whatever happened to them."""
    return items.agg(F.count(F.lit(1)).alias("pizzas_ordered"))


ITEM_COUNT_SQL = "SELECT COUNT(*) AS pizzas_ordered FROM customer_orders"


def order_count(items: DataFrame) -> DataFrame:
    """Number of distinct order ids among the pizzas."""
    return items.agg(F.count_distinct("order_id").alias("unique_orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM customer_orders"


def deliveries_by_runner(trips: DataFrame) -> DataFrame:
    """Delivered orders per courier (the column name says pizzas; it counts orders)."""
    return delivered(trips).groupBy("runner_id").agg(F.count(F.lit(1)).alias("pizzas_delivered"))


DELIVERIES_BY_RUNNER_SQL = with_cleaned(
    "SELECT runner_id, COUNT(*) AS pizzas_delivered FROM trips WHERE pickup_time IS NOT NULL GROUP BY 1"
)


def delivered_by_product(items: DataFrame, trips: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per exact pizza name."""
    return (
        items.join(_delivered_ids(trips), "order_id", "left_semi")
        .join(names, "pizza_id", "inner")
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("pizzas_delivered"))
    )


DELIVERED_BY_PRODUCT_SQL = with_cleaned("""
SELECT n.pizza_name, COUNT(*) AS pizzas_delivered
FROM items i JOIN trips t ON i.order_id = t.order_id JOIN pizza_names n ON i.pizza_id = n.pizza_id
WHERE t.pickup_time IS NOT NULL GROUP BY 1""")


def customer_product_mix(items: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and exact pizza name, delivered or not."""
    return (
        items.join(names, "pizza_id", "inner")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("pizzas_ordered"))
    )


CUSTOMER_PRODUCT_MIX_SQL = """
SELECT c.customer_id, n.pizza_name, COUNT(*) AS pizzas_ordered
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id GROUP BY 1, 2"""


def largest_delivery(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Pizzas in the largest delivered order; no row when nothing with pizzas was delivered."""
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        sizes.join(_delivered_ids(trips), "order_id", "left_semi")
        .agg(F.max("n").alias("max_pizzas"))
        .where(F.col("max_pizzas").isNotNull())
    )


LARGEST_DELIVERY_SQL = with_cleaned("""
SELECT MAX(n) AS max_pizzas FROM (
  SELECT i.order_id, COUNT(*) AS n FROM items i JOIN trips t ON i.order_id = t.order_id
  WHERE t.pickup_time IS NOT NULL GROUP BY 1) s
HAVING MAX(n) IS NOT NULL""")


def changes_by_customer(items: DataFrame, trips: DataFrame, delivered_only: bool = False) -> DataFrame:
    """Per customer, dispatched pizzas with at least one modifier and with none.

    Pizzas of orders without a trip drop; cancelled ones count unless
    ``delivered_only``.
    """
    dispatched = _delivered_ids(trips) if delivered_only else trips.select("order_id")
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return (
        items.join(dispatched, "order_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count_if(changed).alias("atleast_1_change"), F.count_if(~changed).alias("no_change"))
    )


_CHANGES_SQL = """
SELECT i.customer_id,
       COUNT(*) FILTER (WHERE i.exclusions IS NOT NULL OR i.extras IS NOT NULL) AS atleast_1_change,
       COUNT(*) FILTER (WHERE i.exclusions IS NULL AND i.extras IS NULL) AS no_change
FROM items i JOIN trips t ON i.order_id = t.order_id {where} GROUP BY 1"""
CHANGES_BY_CUSTOMER_SQL = with_cleaned(_CHANGES_SQL.format(where=""))
CHANGES_BY_CUSTOMER_DELIVERED_SQL = with_cleaned(
    _CHANGES_SQL.format(where="WHERE t.pickup_time IS NOT NULL")
)


def delivered_with_both_changes(items: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered pizzas whose exclusions and extras are both present."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return (
        items.join(_delivered_ids(trips), "order_id", "left_semi")
        .agg(F.count_if(both).alias("pizza_with_both_exclusion_and_extras"))
    )


DELIVERED_WITH_BOTH_CHANGES_SQL = with_cleaned("""
SELECT COUNT(*) FILTER (WHERE i.exclusions IS NOT NULL AND i.extras IS NOT NULL)
         AS pizza_with_both_exclusion_and_extras
FROM items i JOIN trips t ON i.order_id = t.order_id WHERE t.pickup_time IS NOT NULL""")


def volume_by_hour(items: DataFrame) -> DataFrame:
    """Pizzas per hour of day (0-23) of order_time as stored."""
    return items.groupBy(F.hour("order_time").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("pizzas_ordered")
    )


VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, COUNT(*) AS pizzas_ordered
FROM customer_orders GROUP BY 1"""


def volume_by_weekday(items: DataFrame) -> DataFrame:
    """Pizzas per ISO weekday (Monday 1 .. Sunday 7)."""
    return items.groupBy(C.iso_weekday("order_time").alias("iso_weekday")).agg(
        F.count(F.lit(1)).alias("pizzas_ordered")
    )


VOLUME_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS iso_weekday, COUNT(*) AS pizzas_ordered
FROM customer_orders GROUP BY 1"""


def order_volume_by_weekday(items: DataFrame) -> DataFrame:
    """Distinct orders per ISO weekday."""
    return items.groupBy(C.iso_weekday("order_time").alias("iso_weekday")).agg(
        F.count_distinct("order_id").alias("orders_placed")
    )


ORDER_VOLUME_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS iso_weekday, COUNT(DISTINCT order_id) AS orders_placed
FROM customer_orders GROUP BY 1"""


def weekday_hour_volume(items: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per (ISO weekday, hour of day)."""
    return items.groupBy(
        C.iso_weekday("order_time").alias("iso_weekday"), F.hour("order_time").alias("order_hour")
    ).agg(F.count(F.lit(1)).alias("pizzas_ordered"), F.count_distinct("order_id").alias("orders_placed"))


WEEKDAY_HOUR_VOLUME_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS iso_weekday, CAST(hour(order_time) AS INTEGER) AS order_hour,
       COUNT(*) AS pizzas_ordered, COUNT(DISTINCT order_id) AS orders_placed
FROM customer_orders GROUP BY 1, 2"""


# Jobs over a table folder ---------------------------------------------------


def item_count_job(spark: SparkSession, base: str) -> DataFrame:
    return item_count(Tables(spark, base).items)


def order_count_job(spark: SparkSession, base: str) -> DataFrame:
    return order_count(Tables(spark, base).items)


def deliveries_by_runner_job(spark: SparkSession, base: str) -> DataFrame:
    return deliveries_by_runner(Tables(spark, base).trips)


def delivered_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivered_by_product(t.items, t.trips, t.names)


def customer_product_mix_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_product_mix(t.items, t.names)


def largest_delivery_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return largest_delivery(t.items, t.trips)


def changes_by_customer_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return changes_by_customer(t.items, t.trips)


def changes_by_customer_delivered_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return changes_by_customer(t.items, t.trips, delivered_only=True)


def delivered_with_both_changes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivered_with_both_changes(t.items, t.trips)


def volume_by_hour_job(spark: SparkSession, base: str) -> DataFrame:
    return volume_by_hour(Tables(spark, base).items)


def volume_by_weekday_job(spark: SparkSession, base: str) -> DataFrame:
    return volume_by_weekday(Tables(spark, base).items)


def order_volume_by_weekday_job(spark: SparkSession, base: str) -> DataFrame:
    return order_volume_by_weekday(Tables(spark, base).items)


def weekday_hour_volume_job(spark: SparkSession, base: str) -> DataFrame:
    return weekday_hour_volume(Tables(spark, base).items)
