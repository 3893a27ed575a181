"""Every report on the seed rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tavola.operators.cleaning import clean_order_items, clean_trips
from tavola.plans import delivery, ingredients, loyalty, pricing, volumes
from tests.conftest import assert_same_rows

D = dt.date


@pytest.fixture(scope="module")
def t(seed):
    return {
        **seed,
        "items": clean_order_items(seed["customer_orders"]),
        "trips": clean_trips(seed["runner_orders"]),
    }


def test_cleaning(t):
    items = t["items"].collect()
    assert len(items) == 14
    assert sum(r.exclusions is not None for r in items) == 5
    assert sum(r.extras is not None for r in items) == 4
    trips = {r.order_id: r for r in t["trips"].collect()}
    assert len(trips) == 10
    assert [o for o, r in trips.items() if r.pickup_time is None] == [6, 9]
    assert (trips[3].distance, trips[4].distance, trips[8].distance) == (13.0, 23.0, 23.0)
    assert trips[3].duration == 20 and trips[10].duration == 10
    assert trips[6].cancellation == "Restaurant Cancellation" and trips[1].cancellation is None


def test_keep_fraction(t):
    trips = {r.order_id: r.distance for r in clean_trips(t["runner_orders"], keep_fraction=True).collect()}
    assert (trips[3], trips[4], trips[8], trips[1]) == (13.4, 23.4, 23.4, 20.0)


def test_loyalty(t):
    s, mb, m = t["diner_purchases"], t["members"], t["menu"]
    assert_same_rows(loyalty.customer_spend(s, m), [("A", 76), ("B", 74), ("C", 36)])
    assert_same_rows(loyalty.customer_visit_days(s), [("A", 4), ("B", 6), ("C", 2)])
    assert_same_rows(
        loyalty.first_purchases(s, m), [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")]
    )
    assert_same_rows(
        loyalty.first_purchases(s, m, distinct=True), [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]
    )
    assert_same_rows(loyalty.top_product(s, m), [("ramen", 8)])
    assert_same_rows(
        loyalty.favourite_products(s, m),
        [("A", "ramen"), ("B", "curry"), ("B", "ramen"), ("B", "sushi"), ("C", "ramen")],
    )
    assert_same_rows(loyalty.first_purchase_as_member(s, mb, m), [("A", "curry"), ("B", "sushi")])
    assert_same_rows(
        loyalty.last_purchase_before_joining(s, mb, m), [("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    )
    assert_same_rows(loyalty.spend_before_joining(s, mb, m), [("A", 2, 25), ("B", 3, 40)])
    assert_same_rows(loyalty.loyalty_points(s, m), [("A", 860), ("B", 940), ("C", 360)])
    assert_same_rows(loyalty.promo_points(s, mb, m), [("A", 1370), ("B", 940)])
    assert_same_rows(loyalty.promo_points(s, mb, m, promo_days=7), [("A", 1370), ("B", 820)])


def test_membership_ledgers(t):
    s, mb, m = t["diner_purchases"], t["members"], t["menu"]
    ledger = loyalty.ranked_membership_ledger(s, mb, m).collect()
    assert len(ledger) == 15
    flags = {}
    for r in sorted(ledger, key=lambda r: (r.customer_id, r.order_date, -r.price)):
        flags[r.customer_id] = flags.get(r.customer_id, "") + r.member
    assert flags == {"A": "NNYYYY", "B": "NNNYYY", "C": "NNN"}
    ranks = sorted((r.customer_id, r.ranking) for r in ledger if r.member == "Y")
    assert ranks == [("A", 1), ("A", 2), ("A", 3), ("A", 3), ("B", 1), ("B", 2), ("B", 3)]
    assert all(r.ranking is None for r in ledger if r.member == "N")


def test_volumes(t):
    items, trips, names = t["items"], t["trips"], t["pizza_names"]
    assert_same_rows(volumes.item_count(items), [(14,)])
    assert_same_rows(volumes.order_count(items), [(10,)])
    assert_same_rows(volumes.deliveries_by_runner(trips), [(1, 4), (2, 3), (3, 1)])
    assert_same_rows(volumes.delivered_by_product(items, trips, names), [("Meatlovers", 9), ("Vegetarian", 3)])
    assert_same_rows(
        volumes.customer_product_mix(items, names),
        [(101, "Meatlovers", 2), (102, "Meatlovers", 2), (103, "Meatlovers", 3), (104, "Meatlovers", 3),
         (101, "Vegetarian", 1), (102, "Vegetarian", 1), (103, "Vegetarian", 1), (105, "Vegetarian", 1)],
    )
    assert_same_rows(volumes.largest_delivery(items, trips), [(3,)])
    assert_same_rows(
        volumes.changes_by_customer(items, trips),
        [(101, 0, 3), (102, 0, 3), (103, 4, 0), (104, 2, 1), (105, 1, 0)],
    )
    assert_same_rows(
        volumes.changes_by_customer(items, trips, delivered_only=True),
        [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)],
    )
    assert_same_rows(volumes.delivered_with_both_changes(items, trips), [(1,)])
    assert_same_rows(volumes.volume_by_hour(items), [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)])
    assert_same_rows(volumes.volume_by_weekday(items), [(3, 5), (4, 3), (5, 1), (6, 5)])
    assert_same_rows(volumes.order_volume_by_weekday(items), [(3, 5), (4, 2), (5, 1), (6, 2)])


def test_couriers(t):
    items, trips = t["items"], t["trips"]
    assert_same_rows(delivery.signups_by_week(t["runners"]), [("1", 2), ("2", 1), ("3", 1)])
    assert_same_rows(delivery.signups_by_anchored_week(t["runners"]), [(1, 2), (2, 1), (3, 1)])
    assert_same_rows(delivery.pickup_wait_by_runner(items, trips), [(1, 16.0), (2, 24.0), (3, 10.0)])
    assert_same_rows(delivery.pickup_wait_by_runner_per_order(items, trips), [(1, 14.0), (2, 20.0), (3, 10.0)])
    assert_same_rows(delivery.prep_time_by_order_size(items, trips), [(1, 12.0), (2, 18.0), (3, 29.0)])
    assert_same_rows(
        delivery.distance_by_customer(items, trips),
        [(101, 20.0), (102, 16.0), (103, 23.0), (104, 10.0), (105, 25.0)],
    )
    assert_same_rows(
        delivery.distance_by_customer_per_order(items, trips),
        [(101, 20.0), (102, 18.0), (103, 23.0), (104, 10.0), (105, 25.0)],
    )
    assert_same_rows(delivery.delivery_time_range(trips), [(30,)])
    speeds = {r.order_id: r.speed_km_h for r in delivery.delivery_speeds(trips).collect()}
    assert speeds[1] == pytest.approx(37.5) and speeds[8] == pytest.approx(92.0) and len(speeds) == 8
    assert_same_rows(delivery.delivery_success_rate(trips), [(1, 100), (2, 75), (3, 50)])


def test_delivery_report(t):
    rows = {r.order_id: r for r in delivery.delivery_report(t["items"], t["trips"], t["runner_ratings"]).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7, 8, 10]
    expected = {1: (11, 37.5, 1), 2: (10, 44.44, 1), 3: (21, 39.0, 2), 4: (29, 34.5, 3),
                5: (10, 40.0, 1), 7: (10, 60.0, 1), 8: (20, 92.0, 1), 10: (16, 60.0, 2)}
    for order, (wait, speed, pizzas) in expected.items():
        r = rows[order]
        assert (r.time_between_order_and_pickup, r.avg_speed_kmph, r.total_number_of_pizza) == (wait, speed, pizzas)


def test_ingredients(t):
    items, trips = t["items"], t["trips"]
    rec, names, top = t["pizza_recipes"], t["pizza_names"], t["pizza_toppings"]
    assert ingredients.recipe_ingredients(rec, names, top).count() == 14
    assert_same_rows(
        ingredients.recipe_summaries(rec, names, top),
        [("Meatlovers", "Bacon,BBQ Sauce,Beef,Cheese,Chicken,Mushrooms,Pepperoni,Salami"),
         ("Vegetarian", "Cheese,Mushrooms,Onions,Peppers,Tomatoes,Tomato Sauce")],
    )
    assert_same_rows(ingredients.top_extra(items, top), [("Bacon", 4)])
    assert_same_rows(ingredients.top_exclusion(items, top), [("Cheese", 4)])
    labels = sorted((r.order_id, r.order_string) for r in ingredients.item_labels(items, names, top).collect())
    assert (4, "Meatlovers - Exclude Cheese") in labels and (5, "Meatlovers - Extra Bacon") in labels
    assert (9, "Meatlovers - Exclude Cheese - Extra Bacon,Chicken") in labels
    assert (10, "Meatlovers - Exclude BBQ Sauce,Mushrooms - Extra Bacon,Cheese") in labels
    assert len(labels) == 14
    lists = sorted(
        (r.order_id, r.ingredient_list) for r in ingredients.item_ingredient_lists(items, rec, names, top).collect()
    )
    assert (1, "Meatlovers - BBQ Sauce,Bacon,Beef,Cheese,Chicken,Mushrooms,Pepperoni,Salami") in lists
    assert (5, "Meatlovers - 2xBacon,BBQ Sauce,Beef,Cheese,Chicken,Mushrooms,Pepperoni,Salami") in lists
    assert (9, "Meatlovers - 2xBacon,2xChicken,BBQ Sauce,Beef,Mushrooms,Pepperoni,Salami") in lists
    assert (10, "Meatlovers - 2xBacon,2xCheese,Beef,Chicken,Pepperoni,Salami") in lists
    assert (7, "Vegetarian - Bacon,Cheese,Mushrooms,Onions,Peppers,Tomato Sauce,Tomatoes") in lists
    assert len(lists) == 14
    assert_same_rows(
        ingredients.ingredient_usage(items, trips, rec, top),
        [("Bacon", 12), ("Mushrooms", 11), ("Cheese", 10), ("Beef", 9), ("Chicken", 9), ("Pepperoni", 9),
         ("Salami", 9), ("BBQ Sauce", 8), ("Onions", 3), ("Peppers", 3), ("Tomatoes", 3), ("Tomato Sauce", 3)],
    )


def test_pricing(t):
    items, trips, names = t["items"], t["trips"], t["pizza_names"]
    assert_same_rows(pricing.revenue(items, trips, names), [(138,)])
    assert_same_rows(pricing.revenue_with_extras(items, trips, names), [(142,)])
    assert pricing.net_revenue(items, trips, names).first()[0] == Decimal("74.10")
    trips_frac = clean_trips(t["runner_orders"], keep_fraction=True)
    assert pricing.net_revenue(items, trips_frac, names).first()[0] == Decimal("73.38")
    assert pricing.net_revenue(items, trips, names, per_order=True).first()[0] == Decimal("94.80")
    assert pricing.net_revenue(items, trips_frac, names, per_order=True).first()[0] == Decimal("94.44")
