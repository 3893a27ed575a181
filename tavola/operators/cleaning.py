"""Cleaning of the raw delivery tables into ``items`` and ``trips``.

``items``: one row per ordered pizza, with the '' and 'null' spellings of a
missing modifier list turned into NULL.  ``trips``: one row per dispatched
order, courier-app text parsed into typed columns.  Rows whose measures cannot
be read keep NULL in the trip and are also listed in a quarantine relation so
the raw text can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import columns as C


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Sentinel '' / 'null' modifier lists become NULL; every row kept, nothing else changes."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        C.missing_to_null("exclusions").alias("exclusions"),
        C.missing_to_null("extras").alias("extras"),
        "order_time",
    )


def _measure_text(name: str) -> F.Column:
    # 'null' and SQL NULL both mean "not recorded"; anything else must parse.
    return F.when(F.col(name) != "null", F.col(name))


def _parsed_columns(keep_fraction: bool) -> dict[str, F.Column]:
    distance_text = C.leading_number_text(_measure_text("distance"), keep_fraction)
    duration_text = C.leading_number_text(_measure_text("duration"))
    return {
        "pickup_time": C.parse_pickup(_measure_text("pickup_time")),
        "distance": F.when(distance_text != "", distance_text.try_cast("double")),
        "duration": F.when(duration_text != "", duration_text.try_cast("int")),
    }


def _unreadable_flags(keep_fraction: bool) -> dict[str, F.Column]:
    parsed = _parsed_columns(keep_fraction)
    return {
        name: _measure_text(name).isNotNull() & expr.isNull()
        for name, expr in parsed.items()
    }


def _one_row_per_order(runner_orders: DataFrame) -> DataFrame:
    # Rows sharing an order_id are re-sent copies of one dispatch, so any one
    # of them stands for the order; partial aggregation keeps this cheap, and
    # parsed numbers and times spare it the sort that text columns need.
    return runner_orders.dropDuplicates(["order_id"])


def clean_trips(runner_orders: DataFrame, keep_fraction: bool = False, strict: bool = False) -> DataFrame:
    """Parse courier text into typed trips, one row per order_id.

    distance and duration take the leading run of ASCII digits ('13.4km' is 13)
    unless ``keep_fraction`` keeps one decimal fraction ('13.4km' is 13.4).
    Unreadable values become NULL (see :func:`trip_quarantine`), or fail the
    job with ``strict``.
    """
    parsed = _parsed_columns(keep_fraction)
    if strict:
        flags = _unreadable_flags(keep_fraction)
        parsed = {
            name: F.when(flags[name], F.raise_error(F.concat(F.lit(f"unreadable {name}: "), F.col(name))))
            .otherwise(expr)
            for name, expr in parsed.items()
        }
    return _one_row_per_order(runner_orders.select(
        "order_id",
        "runner_id",
        parsed["pickup_time"].alias("pickup_time"),
        parsed["distance"].alias("distance"),
        parsed["duration"].alias("duration"),
        C.missing_to_null("cancellation").alias("cancellation"),
    ))


def trip_quarantine(runner_orders: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Raw rows (one per order_id) with an unreadable pickup_time, distance or duration.

    ``unreadable`` lists the offending column names, comma-separated.
    """
    flags = _unreadable_flags(keep_fraction)
    problem = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    any_bad = None
    for flag in flags.values():
        any_bad = flag if any_bad is None else (any_bad | flag)
    return (
        _one_row_per_order(runner_orders.where(any_bad))
        .select(*runner_orders.columns, problem.alias("unreadable"))
    )


def delivered(trips: DataFrame) -> DataFrame:
    """Trips whose pickup_time is known."""
    return trips.where(F.col("pickup_time").isNotNull())
