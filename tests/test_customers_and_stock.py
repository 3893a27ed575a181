"""Reports on returning, duplicate and paid people and on toppings, against rows worked out by hand.

All tables below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from tavola.operators.cleaning import clean_order_items, clean_trips
from tavola.plans import identities, ingredients, loyalty, mining, pricing
from tests.conftest import assert_same_rows, frame

JAN, FEB = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


def test_customers_seen_once_count_until_the_last_day(spark):
    rows = [("A", "2021-01-01", 1), ("A", "2021-01-03", 1), ("A", "2021-01-03", 2), ("B", "2021-01-01", 1),
            ("B", "2021-01-04", 1), ("C", "2021-01-02", 1), ("D", None, 1)]
    found = loyalty.return_time_curve(frame(spark, "diner_purchases", rows))
    assert_same_rows(found, [(2, 3, 1, 1 / 3), (3, 1, 1, 1.0)])
    assert loyalty.return_time_curve(frame(spark, "diner_purchases", [])).collect() == []


def test_statements_carry_balances_through_quiet_months(seed):
    found = loyalty.member_statements(seed["diner_purchases"], seed["members"], seed["menu"])
    assert_same_rows(found, [
        ("A", JAN, 0, 1370, 1370, 76), ("A", FEB, 1370, 0, 1370, 0), ("B", JAN, 0, 940, 940, 62), ("B", FEB, 940, 120, 1060, 12),
    ])


def test_statements_open_with_points_from_before_joining(spark, seed):
    members = frame(spark, "members", [("A", "2021-02-03"), ("C", "2021-03-01")])
    purchases = seed["diner_purchases"]
    assert_same_rows(loyalty.member_statements(purchases, members, seed["menu"]), [("A", FEB, 860, 0, 860, 0)])
    assert loyalty.member_statements(purchases.limit(0), members, seed["menu"]).collect() == []


def test_payslips_set_trips_without_distance_aside(spark, tmp_path):
    rows = [(1, 1, "2020-01-31 23:59:59", "5km", "9", ""), (2, 1, "2020-02-01 00:00:00", "null", "9", ""),
            (3, 1, "2020-01-02 10:00:00", "3", "9", ""), (3, 1, "2020-01-02 10:00:00", "3", "9", ""),
            (4, 2, "null", "null", "null", "Customer Cancellation")]
    trips = clean_trips(frame(spark, "runner_orders", rows))
    expected = [(1, dt.date(2020, 1, 1), 2, 0, 8.0, Decimal("2.40")), (1, dt.date(2020, 2, 1), 1, 1, 0.0, Decimal("0.00"))]
    for _ in range(2):
        assert_same_rows(pricing.courier_payroll(trips, str(tmp_path)), expected)
        assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/unpaid_deliveries").collect()] == [2]


def test_subtotals_of_revenue(seed):
    items, trips = clean_order_items(seed["customer_orders"]), clean_trips(seed["runner_orders"])
    rows = pricing.revenue_cube(items, trips, seed["pizza_names"]).collect()
    totals = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(totals) == len(rows)
    assert totals[None, None, None] == (12, 8, 138)
    assert totals[None, "Meatlovers", None] == (9, 7, 108) and totals[None, "Vegetarian", None] == (3, 3, 30)
    assert totals[None, None, 1] == (6, 4, 70) and totals[dt.date(2020, 1, 4), None, 2] == (3, 1, 34)
    for keep in itertools.product([False, True], repeat=3):
        level = [v for k, v in totals.items() if tuple(x is not None for x in k) == keep]
        assert (sum(v[0] for v in level), sum(v[2] for v in level)) == (12, 138)
    assert pricing.revenue_cube(items.limit(0), trips, seed["pizza_names"]).collect() == []


@pytest.mark.parametrize("used,expected", [
    ([5, 0, 4], [(0, 5, 0, 0), (3, 0, 0, 3), (2, 4, 0, 1)]),
    ([9, 0, 0], [(0, 9, 4, 0), (3, 0, 0, 3), (2, 0, 0, 5)]),
])
def test_stock_is_capped_and_never_negative(spark, used, expected):
    days = [f"2020-01-0{day} 12:00:00" for day, n in enumerate(used, 1) for _ in range(n)]
    # A second topping stretches the calendar to the third day.
    orders = [(n, 1, 1, "", "", day) for n, day in enumerate(days)] + [(99, 1, 2, "", "", "2020-01-03 12:00:00")]
    items = clean_order_items(frame(spark, "customer_orders", orders))
    trips = clean_trips(frame(spark, "runner_orders", [(o[0], 1, "2020-01-05 12:00:00", "1", "1", "") for o in orders]))
    found = ingredients.topping_stock_levels(
        items, trips, frame(spark, "pizza_recipes", [(1, "1"), (2, "2")]), frame(spark, "pizza_toppings", [(1, "Egg"), (2, "Ham")])
    ).where("ingredient_name = 'Egg'").orderBy("order_date").collect()
    assert [(r.refilled, r.used, r.missing, r.stock) for r in found] == expected


def test_ideas_are_combinations_that_no_recipe_offers(spark):
    rows = [(1, "2", None, (7, 7, 8)), (2, None, "1, 1", (7, 8, 9)), (1, "2", "2", (7, 7, 7, 7)), (2, "3", None, (7,)),
            (5, None, "1", (7,)), (2, None, "2, 77", (7,))]
    items = clean_order_items(frame(spark, "customer_orders", [
        (1, customer, pizza, out, extra, "2020-01-01 12:00:00") for pizza, out, extra, customers in rows for customer in customers
    ]))
    recipes = frame(spark, "pizza_recipes", [(1, "1, 2"), (2, "3"), (2, "3, 88")])
    toppings = frame(spark, "pizza_toppings", [(1, "Egg"), (2, "Ham"), (3, "Corn")])
    best = [(1, [1], ["Egg"], 3, 2), (2, [1, 3], ["Egg", "Corn"], 3, 3), (3, [2, 3], ["Ham", "Corn"], 1, 1)]
    assert [tuple(r) for r in ingredients.new_pizza_ideas(items, recipes, toppings).collect()] == best
    assert [tuple(r) for r in ingredients.new_pizza_ideas(items, recipes, toppings, 1).collect()] == best[:1]


def one_error(a: str, b: str) -> bool:
    """Every text that one typing error makes of ``a``, compared with ``b``."""
    letters = set(b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in made


def test_duplicate_ids_agree_with_a_comparison_of_all(spark):
    draw = random.Random(4)
    ids = {"".join(draw.choices("abAé ́", [5, 5, 1, 1, 1, 1], k=draw.randint(1, 7))) for _ in range(250)} | {" ", " a b a b"}
    members = frame(spark, "members", [(i, "2021-01-01") for i in sorted(ids)[::2]])
    purchases = frame(spark, "diner_purchases", [(i, None, 1) for i in sorted(ids)[::3] for _ in range(2)])
    known = sorted(set(sorted(ids)[::2]) | set(sorted(ids)[::3]))
    expected = []
    for a, b in itertools.combinations(known, 2):
        x, y = identities.plain_form(a), identities.plain_form(b)
        if (x == y != "") or (x != y and min(len(x), len(y)) >= 4 and one_error(x, y)):
            n = [2 * (i in sorted(ids)[::3]) for i in (a, b)]
            expected.append((a, b, int(x != y), *n, *(i in sorted(ids)[::2] for i in (a, b))))
    assert len(expected) > 100
    assert_same_rows(identities.duplicate_customers(purchases, members), expected)


def test_plain_forms():
    assert identities.plain_form(" José K. ") == identities.plain_form("JOSÉK.") == "josek."


def test_sequences_agree_with_all_that_customers_follow(spark):
    draw = random.Random(6)
    visits = {c: [{draw.randint(1, 3) for _ in range(2)} for _ in range(draw.randint(1, 4))] for c in "ABCDEFGH"}
    rows = [
        (c, f"2021-01-0{day}", product) for c, sets in visits.items() for day, products in enumerate(sets, 1)
        for product in [*products, min(products)]
    ]
    followed = Counter()
    for sets in visits.values():
        parts = [[p for n in (1, 2) for p in itertools.combinations(sorted(s), n)] for s in sets]
        followed.update({s for n in range(1, len(sets) + 1) for days in itertools.combinations(parts, n) for s in itertools.product(*days)})
    found = mining.purchase_sequences(frame(spark, "diner_purchases", [*rows, ("Z", None, 1)]), 0.25)
    assert_same_rows(found, [(s, n) for s, n in followed.items() if n >= 2])
