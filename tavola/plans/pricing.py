"""Revenue reports over delivered pizzas.

Prices are looked up by exact pizza name from a small price list; a name
missing from it is unpriced (NULL, never 0), so it adds nothing to revenue.
Courier pay for a trip is ``distance * per_km`` rounded to cents, half up,
in exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.cleaning import delivered
from tavola.operators.joins import deal_out
from tavola.plans.sql_fragments import with_cleaned
from tavola.sources import store
from tavola.sources.tables import Tables

# Price per pizza name, in whole currency units.
PRICES = {"Meatlovers": 12, "Vegetarian": 10}
EXTRA_FEE = 1
PER_KM = 0.30


def delivered_items(items: DataFrame, trips: DataFrame, names: DataFrame, prices: dict[str, int]) -> DataFrame:
    """Items of delivered orders whose pizza is named, with the trip's courier, distance and the price."""
    done = delivered(trips).select("order_id", "runner_id", "distance")
    return (
        items.join(done, "order_id", "inner")
        .join(names, "pizza_id", "inner")
        .withColumn("price", C.price_of("pizza_name", prices))
    )


def revenue(items: DataFrame, trips: DataFrame, names: DataFrame, prices: dict[str, int] = PRICES) -> DataFrame:
    """Sum of prices of delivered pizzas; NULL when none is priced."""
    return delivered_items(items, trips, names, prices).agg(F.sum("price").cast("bigint").alias("revenue"))


_DELIVERED_SQL = """
FROM items i JOIN trips t ON i.order_id = t.order_id JOIN pizza_names n ON i.pizza_id = n.pizza_id
WHERE t.pickup_time IS NOT NULL"""
_PRICE_SQL = "CASE n.pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 END"

REVENUE_SQL = with_cleaned(f"SELECT CAST(SUM({_PRICE_SQL}) AS BIGINT) AS revenue {_DELIVERED_SQL}")


def revenue_with_extras(
    items: DataFrame,
    trips: DataFrame,
    names: DataFrame,
    prices: dict[str, int] = PRICES,
    extra_fee: int = EXTRA_FEE,
) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` per extras entry; unpriced pizzas add nothing."""
    worth = F.col("price") + F.lit(extra_fee) * C.list_entry_count("extras")
    return delivered_items(items, trips, names, prices).agg(F.sum(worth).cast("bigint").alias("revenue"))


REVENUE_WITH_EXTRAS_SQL = with_cleaned(
    f"SELECT CAST(SUM({_PRICE_SQL} + COALESCE(len(string_split(i.extras, ',')), 0)) AS BIGINT) AS revenue "
    + _DELIVERED_SQL
)


def net_revenue(
    items: DataFrame,
    trips: DataFrame,
    names: DataFrame,
    prices: dict[str, int] = PRICES,
    per_km: float = PER_KM,
    per_order: bool = False,
) -> DataFrame:
    """Delivered revenue minus courier pay.

    Pay is charged once per delivered pizza by default, or once per delivered
    trip with ``per_order``.  NULL when no delivered pizza is priced.
    """
    sold = delivered_items(items, trips, names, prices)
    pay = C.trip_pay("distance", per_km)
    total = sold.agg(F.sum("price").alias("takings"), F.sum(pay).alias("pay"))
    if per_order:
        per_trip = (
            sold.groupBy("order_id")
            .agg(F.sum("price").alias("takings"), F.first("distance").alias("distance"))
        )
        total = per_trip.agg(F.sum("takings").alias("takings"), F.sum(pay).alias("pay"))
    net = F.col("takings").cast("decimal(38,2)") - F.coalesce(F.col("pay"), F.lit(0))
    return total.select(net.cast("decimal(38,2)").alias("net_revenue"))


NET_REVENUE_SQL = with_cleaned(f"""
SELECT CAST(SUM({_PRICE_SQL}) - COALESCE(SUM(round(CAST(t.distance AS DECIMAL(18,3)) * 0.30, 2)), 0)
            AS DECIMAL(38,2)) AS net_revenue {_DELIVERED_SQL}""")

NET_REVENUE_PER_ORDER_SQL = with_cleaned(f"""
, d AS (SELECT i.order_id, SUM({_PRICE_SQL}) AS takings, ANY_VALUE(t.distance) AS distance {_DELIVERED_SQL}
        GROUP BY 1)
SELECT CAST(SUM(takings) - COALESCE(SUM(round(CAST(distance AS DECIMAL(18,3)) * 0.30, 2)), 0)
            AS DECIMAL(38,2)) AS net_revenue FROM d""")


def daily_delivery_revenue(
    items: DataFrame,
    trips: DataFrame,
    names: DataFrame,
    prices: dict[str, int] = PRICES,
    per_km: float = PER_KM,
) -> DataFrame:
    """Per order day: delivered pizzas, revenue, extras entries and courier pay (once per trip)."""
    sold = delivered_items(items, trips, names, prices).withColumn("order_date", F.to_date("order_time"))
    per_trip_day = sold.groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.sum("price").alias("takings"),
        F.sum(C.list_entry_count("extras")).alias("extras"),
        F.first("distance").alias("distance"),
    )
    return per_trip_day.groupBy("order_date").agg(
        F.sum("pizzas").alias("pizzas_delivered"),
        F.sum("takings").cast("bigint").alias("revenue"),
        F.sum("extras").cast("bigint").alias("extras_fee"),
        F.sum(C.trip_pay("distance", per_km)).cast("decimal(38,2)").alias("runner_pay"),
    )


DAILY_DELIVERY_REVENUE_SQL = with_cleaned(f"""
, d AS (SELECT CAST(i.order_time AS DATE) AS order_date, i.order_id, COUNT(*) AS pizzas,
               SUM({_PRICE_SQL}) AS takings, SUM(COALESCE(len(string_split(i.extras, ',')), 0)) AS extras,
               ANY_VALUE(t.distance) AS distance {_DELIVERED_SQL} GROUP BY 1, 2)
SELECT order_date, CAST(SUM(pizzas) AS BIGINT) AS pizzas_delivered, CAST(SUM(takings) AS BIGINT) AS revenue,
       CAST(SUM(extras) AS BIGINT) AS extras_fee,
       CAST(SUM(round(CAST(distance AS DECIMAL(18,3)) * 0.30, 2)) AS DECIMAL(38,2)) AS runner_pay
FROM d GROUP BY 1""")


def revenue_cube(items: DataFrame, trips: DataFrame, names: DataFrame, prices: dict[str, int] = PRICES) -> DataFrame:
    """Delivered pizzas, orders and revenue by order day, pizza name and courier, with all subtotals.

    A column that is totalled is NULL. An order has one courier but may have
    several days and names, so its first row overall, of each day and of each
    name are marked: orders are then sums like the rest, and no level has to
    keep order ids apart.
    """
    levels = ["order_date", "pizza_name", "runner_id"]
    sold = delivered_items(deal_out(items, "order_id"), trips, names, prices).withColumn("order_date", F.to_date("order_time"))
    per_order = sold.groupBy("order_id", *levels).agg(F.count(F.lit(1)).alias("pizzas"), F.sum("price").alias("takings"))
    by_day = Window.partitionBy("order_id").orderBy("order_date", "pizza_name")
    by_name = Window.partitionBy("order_id").orderBy("pizza_name", "order_date")

    def first_of(column: str, order: Window) -> F.Column:
        return (F.row_number().over(order) == 1) | ~F.lag(column).over(order).eqNullSafe(F.col(column))

    marked = per_order.select(
        *levels, "pizzas", "takings", (F.row_number().over(by_day) == 1).alias("first"),
        first_of("order_date", by_day).alias("first_of_day"), first_of("pizza_name", by_name).alias("first_of_name"),
    )
    no_day, no_name = F.grouping("order_date") == 1, F.grouping("pizza_name") == 1
    orders = (
        F.when(no_day & no_name, F.count_if("first")).when(no_name, F.count_if("first_of_day"))
        .when(no_day, F.count_if("first_of_name")).otherwise(F.count(F.lit(1)))
    )
    return marked.cube(*levels).agg(
        F.sum("pizzas").alias("pizzas"), orders.alias("orders"), F.sum("takings").cast("bigint").alias("revenue")
    )


REVENUE_CUBE_SQL = with_cleaned(f"""
SELECT CAST(i.order_time AS DATE) AS order_date, n.pizza_name, t.runner_id, COUNT(*) AS pizzas,
       COUNT(DISTINCT i.order_id) AS orders, CAST(SUM({_PRICE_SQL}) AS BIGINT) AS revenue
{_DELIVERED_SQL} GROUP BY CUBE (1, 2, 3) HAVING COUNT(*) > 0""")


def payslips(trips: DataFrame, per_km: float = PER_KM) -> DataFrame:
    """Each courier's delivered trips, kilometres and pay per month of pickup.

    Pay is rounded to cents for every trip. Trips without a distance are
    counted as unpaid and pay nothing.
    """
    pay = F.sum(C.trip_pay("distance", per_km)).cast("decimal(38,2)")
    return delivered(trips).groupBy("runner_id", F.trunc(F.to_date("pickup_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("distance").isNull()).alias("unpaid_deliveries"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("kilometres"),
        F.coalesce(pay, F.lit(0).cast("decimal(38,2)")).alias("pay"),
    )


def courier_payroll(trips: DataFrame, out: str, per_km: float = PER_KM) -> DataFrame:
    """Write all payslips, and the delivered trips that no payslip pays; return the payslips.

    The tables are ``payslips`` and ``unpaid_deliveries`` under ``out``; both
    replace those of an earlier run.
    """
    store.replace_table(delivered(trips).where(F.col("distance").isNull()), f"{out}/unpaid_deliveries")
    store.replace_table(payslips(trips, per_km), f"{out}/payslips")
    return trips.sparkSession.read.parquet(f"{out}/payslips")


COURIER_PAYROLL_SQL = with_cleaned("""
SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS month, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE distance IS NULL) AS unpaid_deliveries, COALESCE(SUM(distance), 0) AS kilometres,
       COALESCE(SUM(round(CAST(distance AS DECIMAL(18,3)) * 0.30, 2)), 0) AS pay
FROM trips WHERE pickup_time IS NOT NULL GROUP BY 1, 2""")


# Jobs over a table folder ---------------------------------------------------


def revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue(t.items, t.trips, t.names)


def revenue_with_extras_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_with_extras(t.items, t.trips, t.names)


def net_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return net_revenue(t.items, t.trips, t.names)


def net_revenue_per_order_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return net_revenue(t.items, t.trips, t.names, per_order=True)


def daily_delivery_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_delivery_revenue(t.items, t.trips, t.names)


def revenue_cube_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_cube(t.items, t.trips, t.names)


def courier_payroll_job(spark: SparkSession, base: str) -> DataFrame:
    return courier_payroll(Tables(spark, base).trips, store.new_run_dir(spark, "payroll"))
