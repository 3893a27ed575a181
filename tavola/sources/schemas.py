"""Declared schemas of the ten input tables.

Every column is nullable and no key is enforced; ids are 64-bit integers.
Raw courier text (pickup_time, distance, duration, cancellation) and the
comma-separated topping lists stay strings until the cleaning step parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DINER_PURCHASES = _schema(
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product_id", T.LongType()),
)
MENU = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("price", T.IntegerType()),
)
MEMBERS = _schema(
    ("customer_id", T.StringType()),
    ("join_date", T.DateType()),
)
RUNNERS = _schema(
    ("runner_id", T.LongType()),
    ("registration_date", T.DateType()),
)
CUSTOMER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.LongType()),
    ("exclusions", T.StringType()),
    ("extras", T.StringType()),
    ("order_time", T.TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.StringType()),
    ("distance", T.StringType()),
    ("duration", T.StringType()),
    ("cancellation", T.StringType()),
)
RUNNER_RATINGS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("rating", T.IntegerType()),
)
PIZZA_NAMES = _schema(
    ("pizza_id", T.LongType()),
    ("pizza_name", T.StringType()),
)
PIZZA_RECIPES = _schema(
    ("pizza_id", T.LongType()),
    ("toppings", T.StringType()),
)
PIZZA_TOPPINGS = _schema(
    ("topping_id", T.LongType()),
    ("topping_name", T.StringType()),
)

# Cleaned relations produced by tavola.operators.cleaning.
ITEMS = CUSTOMER_ORDERS
TRIPS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.TimestampNTZType()),
    ("distance", T.DoubleType()),
    ("duration", T.IntegerType()),
    ("cancellation", T.StringType()),
)

LOYALTY_TABLES: dict[str, T.StructType] = {
    "diner_purchases": DINER_PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
}
DELIVERY_TABLES: dict[str, T.StructType] = {
    "runners": RUNNERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
ALL_TABLES: dict[str, T.StructType] = {**LOYALTY_TABLES, **DELIVERY_TABLES}

# Catalogue tables hold a fixed, small number of rows (tens to a few hundred)
# whatever the size of the fact tables, so joins against them may broadcast.
FIXED_SIZE_TABLES = frozenset({"menu", "pizza_names", "pizza_recipes", "pizza_toppings"})
