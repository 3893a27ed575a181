"""Reports on the seed rows, against results worked out by hand from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from tavola.operators.cleaning import clean_trips
from tavola.plans import delivery, ingredients, loyalty, mining, quality
from tests.conftest import assert_same_rows

D = dt.date
T = dt.datetime
JAN = D(2021, 1, 1)
MEAT = "Meatlovers: BBQ Sauce, Bacon, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"
VEGETARIAN = "Vegetarian: Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
WITHOUT_CHEESE = "Meatlovers: BBQ Sauce, Bacon, Beef, Chicken, Mushrooms, Pepperoni, Salami"

EXPECTED = [
    (loyalty.customer_profile_job, [
        ("A", 4, 6, 76, 860, D(2021, 1, 7), JAN, D(2021, 1, 11)),
        ("B", 6, 6, 74, 940, D(2021, 1, 9), JAN, D(2021, 2, 1)),
        ("C", 2, 3, 36, 360, None, JAN, D(2021, 1, 7)),
    ]),
    # Before joining, A spent 25 and B 40; afterwards 51 and 34.
    (loyalty.membership_cohort_spend_job, [(JAN, 2, 2, 65, 85)]),
    (loyalty.visit_intervals_job, [
        ("A", D(2021, 1, 7), 6), ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 1),
        ("B", D(2021, 1, 2), 1), ("B", D(2021, 1, 4), 2), ("B", D(2021, 1, 11), 7), ("B", D(2021, 1, 16), 5),
        ("B", D(2021, 2, 1), 16), ("C", D(2021, 1, 7), 6),
    ]),
    (loyalty.member_conversion_job, [(JAN, 3, 0, 2, 200 / 3)]),
    (loyalty.visit_retention_job, [(JAN, 0, 3), (JAN, 1, 1)]),
    (delivery.runner_scorecard_job, [
        (1, JAN, 4, 4, 100, (37.5 + 400 / 9 + 39 + 60) / 4, 4, 4.75),
        (2, D(2021, 1, 3), 4, 3, 75, (34.5 + 60 + 92) / 3, 3, 10 / 3),
        (3, D(2021, 1, 8), 2, 1, 50, 40.0, 1, 1.0),
        (4, D(2021, 1, 15), 0, 0, None, None, 0, None),
    ]),
    (delivery.rating_distribution_job, [(1, "4", 1), (1, "5", 3), (2, "3", 2), (2, "4", 1), (3, "1", 1)]),
    (delivery.cancellation_reasons_job, [("Restaurant Cancellation", 1, 1, 0), ("Customer Cancellation", 1, 1, 0)]),
    (delivery.delivery_customer_summary_job, [
        (101, 3, 3, 2, 1, 20.0), (102, 2, 3, 2, 0, 18.0), (103, 2, 4, 1, 1, 23.0), (104, 2, 3, 2, 0, 10.0),
        (105, 1, 1, 1, 0, 25.0),
    ]),
    (delivery.order_fulfilment_status_job, [
        (1, 101, 1, 1, "delivered"), (2, 101, 1, 1, "delivered"), (3, 102, 1, 2, "delivered"), (4, 103, 2, 3, "delivered"),
        (5, 104, 3, 1, "delivered"), (6, 101, 3, 1, "cancelled"), (7, 105, 2, 1, "delivered"), (8, 102, 2, 1, "delivered"),
        (9, 103, 2, 1, "cancelled"), (10, 104, 1, 2, "delivered"),
    ]),
    # Distances have mean 18 and squares of 260 around it, durations 23 and 696; their products add up to 268.
    (delivery.duration_fit_job, [(8, 23 - 18 * 268 / 260, 268 / 260, 268**2 / (260 * 696))]),
    (delivery.open_orders_by_hour_job, [
        (T(2020, 1, 1, 18), 1, T(2020, 1, 1, 18, 5, 2), 632 / 3600),
        (T(2020, 1, 1, 19), 1, T(2020, 1, 1, 19, 0, 52), 602 / 3600),
        (T(2020, 1, 2, 23), 1, T(2020, 1, 2, 23, 51, 23), 517 / 3600),
        (T(2020, 1, 3, 0), 1, T(2020, 1, 3, 0, 0, 0), 757 / 3600),
        (T(2020, 1, 4, 13), 1, T(2020, 1, 4, 13, 23, 46), 1757 / 3600),
        (T(2020, 1, 8, 21), 1, T(2020, 1, 8, 21, 0, 29), (628 + 616) / 3600),
        (T(2020, 1, 9, 23), 1, T(2020, 1, 9, 23, 54, 33), 327 / 3600),
        (T(2020, 1, 10, 0), 1, T(2020, 1, 10, 0, 0, 0), 902 / 3600),
        (T(2020, 1, 11, 18), 1, T(2020, 1, 11, 18, 34, 49), 931 / 3600),
    ]),
    (ingredients.top_n_toppings_job, [
        ("extra", 1, "Bacon", 4), ("extra", 2, "Cheese", 1), ("extra", 3, "Chicken", 1),
        ("exclusion", 1, "Cheese", 4), ("exclusion", 2, "BBQ Sauce", 1), ("exclusion", 3, "Mushrooms", 1),
    ]),
    (ingredients.extra_pairs_job, [(1, 4, 1), (1, 5, 1)]),
    (ingredients.kitchen_tickets_job, [
        (1, 1, 0, MEAT), (2, 1, 0, MEAT), (3, 2, 0, f"{MEAT}\n{VEGETARIAN}"),
        (4, 3, 0, f"{WITHOUT_CHEESE}\n{WITHOUT_CHEESE}\nVegetarian: Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"),
        (5, 1, 0, MEAT.replace("Bacon", "2xBacon")), (6, 1, 0, VEGETARIAN),
        (7, 1, 0, VEGETARIAN.replace("Cheese", "Bacon, Cheese")), (8, 1, 0, MEAT),
        (9, 1, 0, "Meatlovers: BBQ Sauce, 2xBacon, Beef, 2xChicken, Mushrooms, Pepperoni, Salami"),
        (10, 2, 0, f"Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami\n{MEAT}"),
    ]),
    (quality.raw_quality_report_job, [
        ("customer_orders", "exclusions", 14, 0, 4, 5, 0), ("customer_orders", "extras", 14, 1, 6, 3, 0),
        ("runner_orders", "pickup_time", 10, 0, 0, 2, 0), ("runner_orders", "distance", 10, 0, 0, 2, 0),
        ("runner_orders", "duration", 10, 0, 0, 2, 0), ("runner_orders", "cancellation", 10, 3, 2, 3, 0),
    ]),
    # Two customers bought sushi and ramen, of two and three buyers; the same holds for curry.
    (mining.product_recommendations_job, [("C", 1, "curry", 0.816497), ("C", 2, "sushi", 0.816497)]),
]


@pytest.mark.parametrize("job,rows", [pytest.param(job, rows, id=job.__name__) for job, rows in EXPECTED])
def test_report(spark, seed_dir, job, rows):
    assert_same_rows(job(spark, seed_dir), rows)


def test_shifts_with_an_hour_between_pickups(seed):
    """Courier 1 has two pickups 55 minutes apart, on the first day."""
    trips = clean_trips(seed["runner_orders"])
    first, second = T(2020, 1, 1, 18, 15, 34), T(2020, 1, 1, 19, 10, 54)
    shifts = delivery.runner_shift_report(trips, gap_minutes=60).where("deliveries > 1")
    assert_same_rows(shifts, [(1, first, second, 2, 40.0, (37.5 + 400 / 9) / 2)])
    assert_same_rows(delivery.runner_daily_load(trips, gap_minutes=60), [
        (1, D(2020, 1, 1), 2, 59, 40.0, 1), (1, D(2020, 1, 3), 1, 20, 13.0, 1), (1, D(2020, 1, 11), 1, 10, 10.0, 1),
        (2, D(2020, 1, 4), 1, 40, 23.0, 1), (2, D(2020, 1, 8), 1, 25, 25.0, 1), (2, D(2020, 1, 10), 1, 15, 23.0, 1),
        (3, D(2020, 1, 8), 1, 15, 10.0, 1),
    ])
    assert delivery.runner_shift_report(trips, gap_minutes=55).where("deliveries > 1").count() == 0


def test_references_that_lead_nowhere(seed):
    """Ramen, courier 3 and cheese are missing from the tables that list them."""
    tables = {
        **seed, "menu": seed["menu"].where("product_id != 3"), "runners": seed["runners"].where("runner_id != 3"),
        "pizza_toppings": seed["pizza_toppings"].where("topping_id != 4"),
    }
    assert_same_rows(quality.broken_references(tables, quality.broken_values(tables)), [
        ("diner_purchases.product_id", "menu", 15, 8, 1),
        ("customer_orders.pizza_id", "pizza_names", 14, 0, 0),
        ("customer_orders.pizza_id", "pizza_recipes", 14, 0, 0),
        ("customer_orders.order_id", "runner_orders", 14, 0, 0),
        ("runner_orders.order_id", "customer_orders", 10, 0, 0),
        ("runner_orders.runner_id", "runners", 10, 2, 1),
        ("runner_ratings.order_id+runner_id", "runner_orders", 8, 0, 0),
        ("pizza_recipes.pizza_id", "pizza_names", 2, 0, 0),
        ("pizza_recipes.toppings", "pizza_toppings", 14, 2, 1),
        ("customer_orders.exclusions", "pizza_toppings", 6, 4, 1),
        ("customer_orders.extras", "pizza_toppings", 6, 1, 1),
    ])
