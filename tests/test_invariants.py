"""Laws that tie reports together, checked on the small test tables."""

from __future__ import annotations

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from tavola.operators.cleaning import clean_order_items, clean_trips
from tavola.plans import delivery, ingredients, loyalty, volumes
from tavola.sources.tables import Tables
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_hour_and_weekday_volumes_sum_to_pizza_count(t):
    total = volumes.item_count(t.items).first()[0]
    assert volumes.volume_by_hour(t.items).agg(F.sum("pizzas_ordered")).first()[0] == total
    assert volumes.volume_by_weekday(t.items).agg(F.sum("pizzas_ordered")).first()[0] == total
    assert volumes.weekday_hour_volume(t.items).agg(F.sum("pizzas_ordered")).first()[0] == total


def test_ledger_has_one_row_per_purchase(t):
    assert loyalty.membership_ledger(t.purchases, t.members, t.menu).count() == t.purchases.count()


def test_daily_demand_sums_to_usage(t):
    daily = ingredients.ingredient_demand_by_day(t.items, t.trips, t.recipes, t.toppings)
    summed = daily.groupBy("ingredient_name").agg(F.sum("usage").alias("n"))
    usage = ingredients.ingredient_usage(t.items, t.trips, t.recipes, t.toppings)
    assert as_bag(summed.collect()) == as_bag(usage.collect())


def test_ingredient_lists_agree_with_usage_for_named_pizzas(t):
    named = t.items.join(t.names.select("pizza_id"), "pizza_id", "left_semi")
    delivered = named.join(t.trips.where(F.col("pickup_time").isNotNull()).select("order_id"), "order_id", "left_semi")
    usage = dict(ingredients.ingredient_usage(delivered, t.trips, t.recipes, t.toppings).collect())
    counted = collections.Counter()
    for row in ingredients.item_ingredient_lists(delivered, t.recipes, t.names, t.toppings).collect():
        labels = row.ingredient_list.split(" - ", 1)[1]
        for label in labels.split(","):
            match = re.fullmatch(r"(\d+)x(.+)", label)
            counted[match.group(2) if match else label] += int(match.group(1)) if match else 1
    assert dict(counted) == usage


def test_results_do_not_depend_on_partitioning(spark, t):
    shuffled_orders = t.customer_orders.repartition(7, F.rand(3))
    shuffled_trips = t.runner_orders.repartition(5, F.rand(5))
    items, trips = clean_order_items(shuffled_orders), clean_trips(shuffled_trips)
    for build in (
        lambda i, r: delivery.delivery_report(i, r, t.ratings),
        lambda i, r: ingredients.item_labels(i, t.names, t.toppings),
        lambda i, r: delivery.pickup_wait_by_runner(i, r),
        lambda i, r: volumes.changes_by_customer(i, r),
    ):
        assert as_bag(build(items, trips).collect()) == as_bag(build(t.items, t.trips).collect())
    shuffled_sales = t.purchases.repartition(6, F.rand(7))
    assert as_bag(loyalty.first_purchases(shuffled_sales, t.menu).collect()) == as_bag(
        loyalty.first_purchases(t.purchases, t.menu).collect()
    )
