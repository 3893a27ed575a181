"""Loading jobs: typed tables, cleaned relations, ratings and catalogue appends.

Tables are written under a *table root* as ``<name>.parquet``, the layout that
all report jobs read. A rerun replaces the previous contents, and a job that
fails half way leaves the previous tables readable (see
:mod:`tavola.sources.store`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.operators.cleaning import clean_order_items, clean_trips, trip_quarantine
from tavola.plans.sql_fragments import ITEMS_CTE, trips_cte
from tavola.sources import schemas, store
from tavola.sources.tables import check_schema, read_table, table_path

_COUNTS = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())])


def _counts(spark: SparkSession, pairs: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(pairs), _COUNTS)


def load_tables(
    spark: SparkSession, source: str, table_root: str, names: Sequence[str], changed: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Copy raw tables into typed tables under ``table_root``, replacing earlier loads.

    Every stored schema is checked against its declaration before anything is
    written; a mismatch raises and leaves ``table_root`` untouched.  Rows are
    copied unchanged (no trimming, deduplication or dropping), or taken from
    ``changed`` where it has the table. Each table is written once, so after a
    failure it holds its old or its new rows. Returns one row per table with
    the number of rows written.
    """
    changed = changed or {}
    for name in names:
        check_schema(spark.read.parquet(table_path(source, name)).schema, schemas.ALL_TABLES[name], name)
    written = []
    for name in names:
        rows = changed[name] if name in changed else read_table(spark, source, name)
        store.replace_table(rows, table_path(table_root, name))
        written.append((name, read_table(spark, table_root, name).count()))
    return _counts(spark, written)


def load_loyalty_tables(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Load diner_purchases, menu and members."""
    return load_tables(spark, source, table_root, list(schemas.LOYALTY_TABLES))


def load_delivery_tables(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Load the seven delivery tables."""
    return load_tables(spark, source, table_root, list(schemas.DELIVERY_TABLES))


def write_items(customer_orders: DataFrame, table_root: str, buckets: int | None = None) -> DataFrame:
    """Write the cleaned items table and return it as read back.

    With ``buckets`` the table is bucketed by order_id, so joins with trips
    bucketed the same way need no shuffle.
    """
    items = clean_order_items(customer_orders)
    if buckets:
        return store.replace_bucketed_table(items, table_path(table_root, "items"), "items", "order_id", buckets)
    store.replace_table(items, table_path(table_root, "items"))
    return customer_orders.sparkSession.read.schema(schemas.ITEMS).parquet(table_path(table_root, "items"))


def write_trips(
    runner_orders: DataFrame, table_root: str, keep_fraction: bool = False, buckets: int | None = None
) -> DataFrame:
    """Write trips and their quarantine of unreadable raw rows; return trips as read back.

    Each reads the source: only unreadable rows are de-duplicated for the
    quarantine, so nothing needs to be stored in between.  With ``buckets``
    trips are bucketed by order_id.
    """
    spark = runner_orders.sparkSession
    unreadable = trip_quarantine(runner_orders, keep_fraction).dropDuplicates(["order_id"])
    store.replace_table(unreadable, table_path(table_root, "trip_quarantine"))
    trips = clean_trips(runner_orders, keep_fraction)
    path = table_path(table_root, "trips")
    if buckets:
        return store.replace_bucketed_table(trips, path, "trips", "order_id", buckets)
    store.replace_table(trips, path)
    return spark.read.schema(schemas.TRIPS).parquet(path)


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with the columns and types of the ratings table."""
    return ratings.select(
        F.col("order_id").cast("bigint"), F.col("runner_id").cast("bigint"), F.col("rating").cast("int")
    )


def replace_ratings(ratings: DataFrame, path: str) -> DataFrame:
    """Recreate the ratings table from ``ratings`` (every row kept) and read it back."""
    store.replace_table(typed_ratings(ratings), path)
    return ratings.sparkSession.read.schema(schemas.RUNNER_RATINGS).parquet(path)


def catalogue_rows(
    spark: SparkSession,
    new_names: Sequence[tuple[int, str]] = (),
    new_recipes: Sequence[tuple[int, str]] = (),
    new_toppings: Sequence[tuple[int, str]] = (),
) -> dict[str, DataFrame]:
    """New rows of pizza_names, pizza_recipes and pizza_toppings by table; empty ones are left out."""
    added = {"pizza_names": new_names, "pizza_recipes": new_recipes, "pizza_toppings": new_toppings}
    return {name: spark.createDataFrame(list(rows), schemas.ALL_TABLES[name]) for name, rows in added.items() if rows}


def extend_catalogue(
    spark: SparkSession,
    table_root: str,
    new_names: Sequence[tuple[int, str]] = (),
    new_recipes: Sequence[tuple[int, str]] = (),
    new_toppings: Sequence[tuple[int, str]] = (),
) -> DataFrame:
    """Append rows to pizza_names, pizza_recipes and pizza_toppings without checks.

    The tables must already be loaded under ``table_root``.  Returns the row
    count of each table after the append; appending twice adds the rows twice.
    """
    for name, rows in catalogue_rows(spark, new_names, new_recipes, new_toppings).items():
        rows.write.mode("append").parquet(table_path(table_root, name))
    tables = ("pizza_names", "pizza_recipes", "pizza_toppings")
    return _counts(spark, [(name, read_table(spark, table_root, name).count()) for name in tables])


CLEAN_ORDER_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT * FROM items"
CLEAN_TRIPS_SQL = f"WITH {trips_cte()} SELECT * FROM trips"
CLEAN_TRIPS_KEEP_FRACTION_SQL = f"WITH {trips_cte(keep_fraction=True)} SELECT * FROM trips"
REPLACE_RATINGS_SQL = "SELECT order_id, runner_id, rating FROM runner_ratings"
LOAD_LOYALTY_TABLES_SQL = """
SELECT 'diner_purchases' AS "table", COUNT(*) AS rows FROM diner_purchases
UNION ALL SELECT 'menu', COUNT(*) FROM menu UNION ALL SELECT 'members', COUNT(*) FROM members"""
LOAD_DELIVERY_TABLES_SQL = """
SELECT 'runners' AS "table", COUNT(*) AS rows FROM runners
UNION ALL SELECT 'customer_orders', COUNT(*) FROM customer_orders
UNION ALL SELECT 'runner_orders', COUNT(*) FROM runner_orders
UNION ALL SELECT 'runner_ratings', COUNT(*) FROM runner_ratings
UNION ALL SELECT 'pizza_names', COUNT(*) FROM pizza_names
UNION ALL SELECT 'pizza_recipes', COUNT(*) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', COUNT(*) FROM pizza_toppings"""


# Jobs over a table folder ---------------------------------------------------
# Outputs go to the shared work folder of the session (spark.checkpoint.dir).


def _tables_root(spark: SparkSession) -> str:
    return f"{store.work_root(spark)}/tavola/tables"


def load_loyalty_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return load_loyalty_tables(spark, base, _tables_root(spark))


def load_delivery_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return load_delivery_tables(spark, base, _tables_root(spark))


def clean_order_items_job(spark: SparkSession, base: str) -> DataFrame:
    return write_items(read_table(spark, base, "customer_orders"), _tables_root(spark))


def clean_trips_job(spark: SparkSession, base: str) -> DataFrame:
    return write_trips(read_table(spark, base, "runner_orders"), _tables_root(spark))


def clean_trips_keep_fraction_job(spark: SparkSession, base: str) -> DataFrame:
    root = f"{_tables_root(spark)}/keep_fraction"
    return write_trips(read_table(spark, base, "runner_orders"), root, keep_fraction=True)


def replace_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return replace_ratings(read_table(spark, base, "runner_ratings"), table_path(_tables_root(spark), "runner_ratings"))
