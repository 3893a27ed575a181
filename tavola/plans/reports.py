"""Entry points that run a whole family of reports and write each to its own folder.

The cleaned inputs are written once and read back, which cuts the lineage:
every report then starts from the stored tables instead of re-running the
cleaning, and a lost executor only recomputes from those tables.  Each
report is written beside ``<out>/<report>`` and moved there once complete, so a
rerun replaces the previous results; any failing report raises and fails the
run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.plans import delivery, ingredients, loading, loyalty, pricing, volumes
from tavola.sources import schemas, store
from tavola.sources.tables import Tables, read_catalogue, read_table

def _asc(c: str) -> tuple[str, str]:
    return (c, "asc")


def _desc(c: str) -> tuple[str, str]:
    return (c, "desc")


# Presentation order of each report (NULLs last ascending, first descending).
DISPLAY_ORDER: dict[str, list[tuple[str, str]]] = {
    "customer_spend": [_asc("customer_id")],
    "customer_visit_days": [_asc("customer_id")],
    "first_purchases": [_asc("customer_id"), _asc("first_purchased_item")],
    "favourite_products": [_asc("customer_id"), _asc("popular_item")],
    "first_purchase_as_member": [_asc("customer_id")],
    "last_purchase_before_joining": [_asc("customer_id")],
    "spend_before_joining": [_asc("customer_id")],
    "loyalty_points": [_asc("customer_id")],
    "promo_points": [_asc("customer_id")],
    "membership_ledger": [_asc("customer_id"), _asc("order_date"), _desc("price")],
    "ranked_membership_ledger": [_asc("customer_id"), _asc("order_date"), _desc("price")],
    "deliveries_by_runner": [_asc("runner_id")],
    "delivered_by_product": [_asc("pizza_name")],
    "customer_product_mix": [_asc("customer_id"), _asc("pizza_name")],
    "volume_by_hour": [_asc("order_hour")],
    "volume_by_weekday": [_asc("iso_weekday")],
    "signups_by_week": [_asc("signup_week")],
    "pickup_wait_by_runner": [_asc("runner_id")],
    "prep_time_by_order_size": [_asc("pizza_count")],
    "distance_by_customer": [_asc("customer_id")],
    "delivery_speeds": [_asc("runner_id"), _asc("order_id")],
    "delivery_success_rate": [_asc("runner_id")],
    "recipe_ingredients": [_asc("pizza_name")],
    "item_labels": [_asc("order_id"), _asc("customer_id"), _asc("order_string")],
    "item_ingredient_lists": [_asc("order_id"), _asc("customer_id"), _asc("ingredient_list")],
    "ingredient_usage": [_desc("ingredient_usage_count"), _asc("ingredient_name")],
    "delivery_report": [_asc("order_id"), _asc("customer_id"), _asc("runner_id")],
}


def in_display_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted the way report ``name`` is presented; unchanged if it has no order.

    Sorting is a range-partitioned shuffle, so large outputs are better
    written unsorted and ordered only when read for display.
    """
    spec = DISPLAY_ORDER.get(name)
    if not spec:
        return df
    return df.orderBy(*[
        F.col(c).asc_nulls_last() if way == "asc" else F.col(c).desc_nulls_first() for c, way in spec
    ])


_COUNTS = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def write_reports(
    spark: SparkSession, out: str, reports: dict[str, Callable[[], DataFrame]], sort: bool = False
) -> DataFrame:
    """Write every report to ``<out>/<name>`` and return (report, rows written).

    With ``sort`` each report is written in its display order (files in
    part order hold the rows in order).
    """
    written = []
    for name, build in reports.items():
        df = in_display_order(name, build()) if sort else build()
        store.replace_table(df, f"{out}/{name}")
        written.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, _COUNTS)


def run_loyalty_reports(
    spark: SparkSession, source: str, table_root: str, out: str, sort: bool = False
) -> DataFrame:
    """Load the loyalty tables, then write all twelve loyalty reports."""
    loading.load_loyalty_tables(spark, source, table_root)
    return write_loyalty_reports(spark, table_root, out, sort)


def write_loyalty_reports(spark: SparkSession, table_root: str, out: str, sort: bool = False) -> DataFrame:
    """Write all twelve loyalty reports from the tables stored in ``table_root``."""
    stored = Tables(spark, table_root)
    purchases, members, menu = stored.purchases, stored.members, stored.menu
    reports = {
        "customer_spend": lambda: loyalty.customer_spend(purchases, menu),
        "customer_visit_days": lambda: loyalty.customer_visit_days(purchases),
        "first_purchases": lambda: loyalty.first_purchases(purchases, menu),
        "top_product": lambda: loyalty.top_product(purchases, menu),
        "favourite_products": lambda: loyalty.favourite_products(purchases, menu),
        "first_purchase_as_member": lambda: loyalty.first_purchase_as_member(purchases, members, menu),
        "last_purchase_before_joining": lambda: loyalty.last_purchase_before_joining(purchases, members, menu),
        "spend_before_joining": lambda: loyalty.spend_before_joining(purchases, members, menu),
        "loyalty_points": lambda: loyalty.loyalty_points(purchases, menu),
        "promo_points": lambda: loyalty.promo_points(purchases, members, menu),
        "membership_ledger": lambda: loyalty.membership_ledger(purchases, members, menu),
        "ranked_membership_ledger": lambda: loyalty.ranked_membership_ledger(purchases, members, menu),
    }
    return write_reports(spark, out, reports, sort)


def run_delivery_reports(
    spark: SparkSession, source: str, table_root: str, out: str, sort: bool = False
) -> DataFrame:
    """Clean items and trips once (with the trip quarantine), then write all delivery reports."""
    raw = Tables(spark, source)
    # Items and trips are bucketed alike by order_id: every report joining
    # them then reads co-partitioned data instead of shuffling both sides.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = loading.write_items(raw.customer_orders, table_root, buckets)
    trips = loading.write_trips(raw.runner_orders, table_root, buckets=buckets)
    runners, ratings = raw.runners, raw.ratings
    names = read_catalogue(spark, source, "pizza_names")
    recipes = read_catalogue(spark, source, "pizza_recipes")
    toppings = read_catalogue(spark, source, "pizza_toppings")
    reports = {
        "item_count": lambda: volumes.item_count(items),
        "order_count": lambda: volumes.order_count(items),
        "deliveries_by_runner": lambda: volumes.deliveries_by_runner(trips),
        "delivered_by_product": lambda: volumes.delivered_by_product(items, trips, names),
        "customer_product_mix": lambda: volumes.customer_product_mix(items, names),
        "largest_delivery": lambda: volumes.largest_delivery(items, trips),
        "changes_by_customer": lambda: volumes.changes_by_customer(items, trips),
        "delivered_with_both_changes": lambda: volumes.delivered_with_both_changes(items, trips),
        "volume_by_hour": lambda: volumes.volume_by_hour(items),
        "volume_by_weekday": lambda: volumes.volume_by_weekday(items),
        "signups_by_week": lambda: delivery.signups_by_week(runners),
        "pickup_wait_by_runner": lambda: delivery.pickup_wait_by_runner(items, trips),
        "prep_time_by_order_size": lambda: delivery.prep_time_by_order_size(items, trips),
        "distance_by_customer": lambda: delivery.distance_by_customer(items, trips),
        "delivery_time_range": lambda: delivery.delivery_time_range(trips),
        "delivery_speeds": lambda: delivery.delivery_speeds(trips),
        "delivery_success_rate": lambda: delivery.delivery_success_rate(trips),
        "recipe_ingredients": lambda: ingredients.recipe_ingredients(recipes, names, toppings),
        "recipe_summaries": lambda: ingredients.recipe_summaries(recipes, names, toppings),
        "top_extra": lambda: ingredients.top_extra(items, toppings),
        "top_exclusion": lambda: ingredients.top_exclusion(items, toppings),
        "item_labels": lambda: ingredients.item_labels(items, names, toppings),
        "item_ingredient_lists": lambda: ingredients.item_ingredient_lists(items, recipes, names, toppings),
        "ingredient_usage": lambda: ingredients.ingredient_usage(items, trips, recipes, toppings),
        "revenue": lambda: pricing.revenue(items, trips, names),
        "revenue_with_extras": lambda: pricing.revenue_with_extras(items, trips, names),
        "delivery_report": lambda: delivery.delivery_report(items, trips, ratings),
        "net_revenue": lambda: pricing.net_revenue(items, trips, names),
    }
    return write_reports(spark, out, reports, sort)


_CONTENTS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()), T.StructField("rows", T.LongType()),
])


def refresh_all_reports(
    spark: SparkSession,
    source: str,
    table_root: str,
    out: str,
    ratings: DataFrame,
    new_names: Sequence[tuple[int, str]] = (),
    new_recipes: Sequence[tuple[int, str]] = (),
    new_toppings: Sequence[tuple[int, str]] = (),
    sort: bool = False,
) -> DataFrame:
    """Load all tables with the new ratings and catalogue rows, then write every report.

    The reports are computed from the stored tables and so contain the new
    rows. A rerun leaves the same tables and reports. Each table and report is
    written once: if a step fails, those before it are new, the others old, and
    none is mixed. Returns the rows of each stored table and report.
    """
    added = loading.catalogue_rows(spark, new_names, new_recipes, new_toppings)
    changed = {name: read_table(spark, source, name).union(rows) for name, rows in added.items()}
    changed["runner_ratings"] = loading.typed_ratings(ratings)
    loading.load_tables(spark, source, table_root, list(schemas.ALL_TABLES), changed)
    written = write_loyalty_reports(spark, table_root, out, sort).union(
        run_delivery_reports(spark, table_root, table_root, out, sort)
    )
    tables = [("table", name, read_table(spark, table_root, name).count()) for name in schemas.ALL_TABLES]
    return spark.createDataFrame(tables, _CONTENTS).union(written.select(F.lit("report"), "report", "rows"))


def _runs_root(spark: SparkSession) -> str:
    return f"{store.work_root(spark)}/tavola"


def run_loyalty_reports_job(spark: SparkSession, base: str) -> DataFrame:
    root = _runs_root(spark)
    return run_loyalty_reports(spark, base, f"{root}/tables", f"{root}/reports")


def run_delivery_reports_job(spark: SparkSession, base: str) -> DataFrame:
    root = _runs_root(spark)
    return run_delivery_reports(spark, base, f"{root}/tables", f"{root}/reports")


def _count_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, COUNT(*) AS rows FROM ({sql}) AS t" for name, sql in parts.items()
    )


RUN_LOYALTY_REPORTS_SQL = _count_sql({
    "customer_spend": loyalty.CUSTOMER_SPEND_SQL,
    "customer_visit_days": loyalty.CUSTOMER_VISIT_DAYS_SQL,
    "first_purchases": loyalty.FIRST_PURCHASES_SQL,
    "top_product": loyalty.TOP_PRODUCT_SQL,
    "favourite_products": loyalty.FAVOURITE_PRODUCTS_SQL,
    "first_purchase_as_member": loyalty.FIRST_PURCHASE_AS_MEMBER_SQL,
    "last_purchase_before_joining": loyalty.LAST_PURCHASE_BEFORE_JOINING_SQL,
    "spend_before_joining": loyalty.SPEND_BEFORE_JOINING_SQL,
    "loyalty_points": loyalty.LOYALTY_POINTS_SQL,
    "promo_points": loyalty.PROMO_POINTS_SQL,
    "membership_ledger": loyalty.MEMBERSHIP_LEDGER_SQL,
    "ranked_membership_ledger": loyalty.RANKED_MEMBERSHIP_LEDGER_SQL,
})

RUN_DELIVERY_REPORTS_SQL = _count_sql({
    "item_count": volumes.ITEM_COUNT_SQL,
    "order_count": volumes.ORDER_COUNT_SQL,
    "deliveries_by_runner": volumes.DELIVERIES_BY_RUNNER_SQL,
    "delivered_by_product": volumes.DELIVERED_BY_PRODUCT_SQL,
    "customer_product_mix": volumes.CUSTOMER_PRODUCT_MIX_SQL,
    "largest_delivery": volumes.LARGEST_DELIVERY_SQL,
    "changes_by_customer": volumes.CHANGES_BY_CUSTOMER_SQL,
    "delivered_with_both_changes": volumes.DELIVERED_WITH_BOTH_CHANGES_SQL,
    "volume_by_hour": volumes.VOLUME_BY_HOUR_SQL,
    "volume_by_weekday": volumes.VOLUME_BY_WEEKDAY_SQL,
    "signups_by_week": delivery.SIGNUPS_BY_WEEK_SQL,
    "pickup_wait_by_runner": delivery.PICKUP_WAIT_BY_RUNNER_SQL,
    "prep_time_by_order_size": delivery.PREP_TIME_BY_ORDER_SIZE_SQL,
    "distance_by_customer": delivery.DISTANCE_BY_CUSTOMER_SQL,
    "delivery_time_range": delivery.DELIVERY_TIME_RANGE_SQL,
    "delivery_speeds": delivery.DELIVERY_SPEEDS_SQL,
    "delivery_success_rate": delivery.DELIVERY_SUCCESS_RATE_SQL,
    "recipe_ingredients": ingredients.RECIPE_INGREDIENTS_SQL,
    "recipe_summaries": ingredients.RECIPE_SUMMARIES_SQL,
    "top_extra": ingredients.TOP_EXTRA_SQL,
    "top_exclusion": ingredients.TOP_EXCLUSION_SQL,
    "item_labels": ingredients.ITEM_LABELS_SQL,
    "item_ingredient_lists": ingredients.ITEM_INGREDIENT_LISTS_SQL,
    "ingredient_usage": ingredients.INGREDIENT_USAGE_SQL,
    "revenue": pricing.REVENUE_SQL,
    "revenue_with_extras": pricing.REVENUE_WITH_EXTRAS_SQL,
    "delivery_report": delivery.DELIVERY_REPORT_SQL,
    "net_revenue": pricing.NET_REVENUE_SQL,
})
