"""Shared fixtures: a local Spark session, the test-data folder and comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tavola.sources import schemas


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tavola-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tavola-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    """Rows normalised for comparison and sorted, so equal multisets compare equal."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows) -> None:
    got = as_bag(df.collect())
    want = as_bag(expected_rows)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")


# Small public sample tables: a three-customer loyalty programme and a
# ten-order pizza delivery service with its dirty courier text.
SALES = [
    ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2), ("A", "2021-01-10", 3),
    ("A", "2021-01-11", 3), ("A", "2021-01-11", 3), ("B", "2021-01-01", 2), ("B", "2021-01-02", 2),
    ("B", "2021-01-04", 1), ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
    ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3),
]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]
RUNNERS = [(1, "2021-01-01"), (2, "2021-01-03"), (3, "2021-01-08"), (4, "2021-01-15")]
CUSTOMER_ORDERS = [
    (1, 101, 1, "", "", "2020-01-01 18:05:02"),
    (2, 101, 1, "", "", "2020-01-01 19:00:52"),
    (3, 102, 1, "", "", "2020-01-02 23:51:23"),
    (3, 102, 2, "", None, "2020-01-02 23:51:23"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
    (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
    (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
    (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
    (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
    (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
    (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
    (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
RUNNER_ORDERS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [
    (1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
    (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce"),
]
RUNNER_RATINGS = [(1, 1, 5), (2, 1, 4), (3, 1, 5), (4, 2, 3), (5, 3, 1), (7, 2, 3), (8, 2, 4), (10, 1, 5)]


def _typed(value, field):
    name = field.dataType.typeName()
    if value is None:
        return None
    if name == "date":
        return dt.date.fromisoformat(value)
    if name == "timestamp_ntz":
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark, table: str, rows):
    """DataFrame of ``rows`` with the declared schema of ``table`` (ISO text becomes dates/times)."""
    schema = schemas.ALL_TABLES[table]
    typed = [tuple(_typed(v, f) for v, f in zip(r, schema.fields)) for r in rows]
    return spark.createDataFrame(typed, schema)


@pytest.fixture(scope="session")
def seed(spark):
    """The seed rows as DataFrames keyed by table name."""
    return {
        "diner_purchases": frame(spark, "diner_purchases", SALES),
        "menu": frame(spark, "menu", MENU),
        "members": frame(spark, "members", MEMBERS),
        "runners": frame(spark, "runners", RUNNERS),
        "customer_orders": frame(spark, "customer_orders", CUSTOMER_ORDERS),
        "runner_orders": frame(spark, "runner_orders", RUNNER_ORDERS),
        "pizza_names": frame(spark, "pizza_names", PIZZA_NAMES),
        "pizza_recipes": frame(spark, "pizza_recipes", PIZZA_RECIPES),
        "pizza_toppings": frame(spark, "pizza_toppings", PIZZA_TOPPINGS),
        "runner_ratings": frame(spark, "runner_ratings", RUNNER_RATINGS),
    }


@pytest.fixture(scope="session")
def seed_dir(spark, seed):
    """The seed tables written as Parquet under a fresh folder, one file set per table."""
    folder = tempfile.mkdtemp(prefix="tavola-seed-")
    for name, df in seed.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
