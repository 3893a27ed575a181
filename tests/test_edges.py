"""Edge cases on small hand-built tables (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tavola.operators.cleaning import clean_order_items, clean_trips, trip_quarantine
from tavola.plans import delivery, ingredients, loading, loyalty, pricing, reports, volumes
from tavola.sources import schemas, store
from tavola.sources.tables import SchemaMismatchError
from tests.conftest import assert_same_rows, frame

MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12), (4, "Sushi", 9), (5, "sushi ", None)]
TOPPINGS = [(1, "Bacon"), (2, "Cheese"), (3, "Basil")]
NAMES = [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Bianca")]


def items_of(spark, rows):
    return clean_order_items(frame(spark, "customer_orders", rows))


def trips_of(spark, rows):
    return clean_trips(frame(spark, "runner_orders", rows))


def test_empty_tables(spark):
    items = items_of(spark, [])
    trips = trips_of(spark, [])
    names = frame(spark, "pizza_names", NAMES)
    toppings = frame(spark, "pizza_toppings", TOPPINGS)
    assert_same_rows(volumes.item_count(items), [(0,)])
    assert_same_rows(volumes.order_count(items), [(0,)])
    assert volumes.largest_delivery(items, trips).count() == 0
    assert_same_rows(delivery.delivery_time_range(trips), [(None,)])
    assert_same_rows(pricing.revenue(items, trips, names), [(None,)])
    assert ingredients.top_extra(items, toppings).count() == 0
    empty_sales = frame(spark, "diner_purchases", [])
    assert loyalty.top_product(empty_sales, frame(spark, "menu", MENU)).count() == 0


def test_off_menu_and_null_dates(spark):
    sales = frame(spark, "diner_purchases", [
        ("X", "2021-01-01", 99), ("X", "2021-01-02", 1),
        ("Y", None, 1), ("Y", "2021-01-05", 2),
        ("Z", None, 3),
    ])
    menu = frame(spark, "menu", MENU)
    assert_same_rows(loyalty.customer_spend(sales, menu), [("X", 10), ("Y", 25), ("Z", 12)])
    # X's first day holds only the off-menu product, so X vanishes; NULL dates rank last.
    assert_same_rows(loyalty.first_purchases(sales, menu), [("Y", "curry"), ("Z", "ramen")])
    ledger = loyalty.membership_ledger(sales, frame(spark, "members", []), menu).collect()
    assert len(ledger) == 5 and sum(r.product_name is None for r in ledger) == 1
    assert_same_rows(loyalty.customer_visit_days(sales), [("X", 2), ("Y", 1), ("Z", 0)])


def test_ties_go_to_smallest_name(spark):
    sales = frame(spark, "diner_purchases", [("A", "2021-01-01", 2), ("A", "2021-01-01", 3)])
    assert_same_rows(loyalty.top_product(sales, frame(spark, "menu", MENU)), [("curry", 1)])
    items = items_of(spark, [(1, 1, 1, "3", "2", "2020-01-01 10:00:00"), (2, 1, 1, "2", "3", "2020-01-01 10:00:00")])
    toppings = frame(spark, "pizza_toppings", TOPPINGS)
    assert_same_rows(ingredients.top_extra(items, toppings), [("Basil", 1)])
    assert_same_rows(ingredients.top_exclusion(items, toppings), [("Basil", 1)])


def test_bonus_product_exact_name(spark):
    sales = frame(spark, "diner_purchases", [("A", "2021-01-01", 1), ("A", "2021-01-01", 4), ("A", "2021-01-02", 5)])
    assert_same_rows(loyalty.loyalty_points(sales, frame(spark, "menu", MENU)), [("A", 290)])


def test_cancelled_runner_and_truncated_rate(spark):
    items = items_of(spark, [(o, 1, 1, None, None, "2020-01-01 10:00:00") for o in (1, 2, 3, 4)])
    trips = trips_of(spark, [
        (1, 7, "2020-01-01 10:02:30", "2km", "10", None),
        (2, 7, "2020-01-01 10:30:00", "3", "20", None),
        (3, 7, "null", "null", "null", "Customer Cancellation"),
        (4, 8, "null", "null", "null", "Restaurant Cancellation"),
    ])
    assert_same_rows(volumes.deliveries_by_runner(trips), [(7, 2)])
    assert_same_rows(delivery.delivery_success_rate(trips), [(7, 66), (8, 0)])
    waits = {r.runner_id: r.avg_pickup_time for r in delivery.pickup_wait_by_runner(items, trips).collect()}
    assert waits == {7: 16.0, 8: None}
    assert_same_rows(delivery.distance_by_customer(items, trips), [(1, 2.0)])


def test_unreadable_measures_are_quarantined(spark):
    raw = frame(spark, "runner_orders", [
        (1, 1, "2020-01-01 10:00:00", "about 5", "0", None),
        (2, 1, "2020-02-30 10:00:00", "7km ", "n/a", ""),
        (2, 1, "2020-02-30 10:00:00", "7km ", "n/a", ""),
        (3, 1, "null", None, "null", "null"),
    ])
    trips = {r.order_id: r for r in clean_trips(raw).collect()}
    assert len(trips) == 3
    assert trips[1].distance is None and trips[1].duration == 0
    assert trips[2].pickup_time is None and trips[2].distance == 7.0 and trips[2].duration is None
    quarantined = {r.order_id: r.unreadable for r in trip_quarantine(raw).collect()}
    assert quarantined == {1: "distance", 2: "pickup_time,duration"}
    speeds = delivery.delivery_speeds(clean_trips(raw)).collect()
    assert [(r.order_id, r.speed_km_h) for r in speeds] == [(2, None)]


def test_modifier_edge_cases(spark):
    toppings = frame(spark, "pizza_toppings", TOPPINGS)
    names = frame(spark, "pizza_names", NAMES)
    recipes = frame(spark, "pizza_recipes", [(1, "1, 2"), (2, "2"), (2, "2, 3"), (3, "3")])
    items = items_of(spark, [
        (1, 1, 1, None, "1, 1", "2020-01-01 10:00:00"),   # repeated extra on a recipe topping
        (2, 1, 1, "2", "2", "2020-01-01 10:00:00"),       # excluded and added again
        (3, 1, 1, None, "9", "2020-01-01 10:00:00"),      # unknown topping id
        (4, 1, 3, "3", None, "2020-01-01 10:00:00"),      # whole recipe excluded
        (5, 1, 2, None, None, "2020-01-01 10:00:00"),     # two overlapping recipe rows
    ])
    labels = dict((r.order_id, r.order_string) for r in ingredients.item_labels(items, names, toppings).collect())
    assert labels == {1: "Meatlovers - Extra Bacon", 2: "Meatlovers - Exclude Cheese - Extra Cheese",
                      3: "Meatlovers", 4: "Bianca - Exclude Basil", 5: "Vegetarian"}
    lists = dict(
        (r.order_id, r.ingredient_list)
        for r in ingredients.item_ingredient_lists(items, recipes, names, toppings).collect()
    )
    assert lists == {1: "Meatlovers - 3xBacon,Cheese", 2: "Meatlovers - Bacon,Cheese",
                     3: "Meatlovers - Bacon,Cheese", 5: "Vegetarian - Basil,Cheese"}
    assert_same_rows(ingredients.top_extra(items, toppings), [("Bacon", 2)])
    assert_same_rows(
        ingredients.recipe_ingredients(recipes, names, toppings),
        [("Meatlovers", "Bacon"), ("Meatlovers", "Cheese"), ("Vegetarian", "Cheese"), ("Vegetarian", "Cheese"),
         ("Vegetarian", "Basil"), ("Bianca", "Basil")],
    )
    assert_same_rows(
        ingredients.recipe_summaries(recipes, names, toppings),
        [("Meatlovers", "Bacon,Cheese"), ("Vegetarian", "Cheese,Cheese,Basil"), ("Bianca", "Basil")],
    )
    trips = trips_of(spark, [(o, 1, "2020-01-01 10:30:00", "5", "10", None) for o in (1, 2, 3, 4, 5)])
    assert_same_rows(
        ingredients.ingredient_usage(items, trips, recipes, toppings),
        [("Bacon", 5), ("Cheese", 4), ("Basil", 1)],
    )
    prices = {"Meatlovers": 12}
    assert_same_rows(pricing.revenue_with_extras(items, trips, names, prices), [(12 * 3 + 2 + 1 + 1,)])


def test_repeated_rating_doubles_pizzas(spark):
    items = items_of(spark, [(1, 5, 1, None, None, "2020-01-01 10:00:00")])
    trips = trips_of(spark, [(1, 3, "2020-01-01 10:02:30", "2", "3", None),
                             (2, 3, "2020-01-01 11:00:00", "2", "3", None)])
    ratings = frame(spark, "runner_ratings", [(1, 3, 4), (1, 3, 4)])
    rows = delivery.delivery_report(items, trips, ratings).collect()
    assert [(r.order_id, r.total_number_of_pizza, r.time_between_order_and_pickup, r.avg_speed_kmph)
            for r in rows] == [(1, 2, 3.0, 40.0)]


def test_non_integer_topping_entry_fails(spark):
    items = items_of(spark, [(1, 1, 1, None, "1, x", "2020-01-01 10:00:00")])
    with pytest.raises(Exception):
        ingredients.top_extra(items, frame(spark, "pizza_toppings", TOPPINGS)).collect()


def test_net_revenue_pays_unpriced_pizzas(spark):
    items = items_of(spark, [(1, 1, 1, None, None, "2020-01-01 10:00:00"),
                             (1, 1, 3, None, None, "2020-01-01 10:00:00")])
    trips = trips_of(spark, [(1, 1, "2020-01-01 10:20:00", "10km", "20", None)])
    names = frame(spark, "pizza_names", NAMES)
    assert pricing.net_revenue(items, trips, names).first()[0] == Decimal("6.00")
    assert pricing.net_revenue(items, trips, names, per_order=True).first()[0] == Decimal("9.00")


def test_load_rejects_schema_mismatch_before_writing(spark):
    source = tempfile.mkdtemp(prefix="tavola-bad-")
    spark.createDataFrame([(1, "x")], "runner_id string, registration_date string").write.parquet(
        f"{source}/runners.parquet"
    )
    target = tempfile.mkdtemp(prefix="tavola-target-")
    with pytest.raises(SchemaMismatchError):
        loading.load_tables(spark, source, target, ["runners"])
    assert os.listdir(target) == []


def test_load_twice_replaces(spark, seed_dir):
    target = tempfile.mkdtemp(prefix="tavola-load-")
    first = dict(loading.load_loyalty_tables(spark, seed_dir, target).collect())
    second = dict(loading.load_loyalty_tables(spark, seed_dir, target).collect())
    assert first == second == {"diner_purchases": 15, "menu": 3, "members": 2}
    stored = spark.read.parquet(f"{target}/diner_purchases.parquet")
    assert stored.count() == 15 and stored.columns == ["customer_id", "order_date", "product_id"]


def test_ingredient_reports_see_an_extended_catalogue(spark, seed_dir):
    target = tempfile.mkdtemp(prefix="tavola-extend-")
    loading.load_delivery_tables(spark, seed_dir, target)
    loading.extend_catalogue(spark, target, [(3, "Supreme")], [(3, "1, 2")])
    listed = {r.pizza_name for r in ingredients.recipe_ingredients_job(spark, target).collect()}
    assert "Supreme" in listed


def test_failed_write_leaves_the_old_table(spark):
    path = tempfile.mkdtemp(prefix="tavola-fail-") + "/t.parquet"
    store.replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken row"):
        store.replace_table(spark.range(9).selectExpr("if(id > 5, raise_error('broken row'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3


def test_bucketed_table_has_one_file_per_bucket(spark):
    path = tempfile.mkdtemp(prefix="tavola-buckets-") + "/t.parquet"
    rows = spark.range(0, 1000, 1, 16)
    for _ in range(2):
        table = store.replace_bucketed_table(rows, path, "bucket_test", "id", 5)
        assert table.count() == 1000 == spark.read.parquet(path).count()
        assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 5


def test_extras_count_alike_with_and_without_ansi_mode(spark, seed):
    items, trips = clean_order_items(seed["customer_orders"]), clean_trips(seed["runner_orders"])
    found = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            found.append(pricing.revenue_with_extras(items, trips, seed["pizza_names"]).collect())
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert found[0] == found[1]


def test_replace_ratings_is_idempotent(spark, seed):
    target = tempfile.mkdtemp(prefix="tavola-ratings-")
    once = loading.replace_ratings(seed["runner_ratings"], target).collect()
    twice = loading.replace_ratings(seed["runner_ratings"], target).collect()
    assert sorted(once) == sorted(twice) and len(once) == 8


def test_extend_catalogue_appends(spark, seed_dir):
    root = tempfile.mkdtemp(prefix="tavola-catalogue-")
    loading.load_tables(spark, seed_dir, root, ["pizza_names", "pizza_recipes", "pizza_toppings"])
    new = dict(new_names=[(3, "Supreme")], new_recipes=[(3, "1, 2, 13")], new_toppings=[(13, "Olives")])
    assert dict(loading.extend_catalogue(spark, root, **new).collect()) == {
        "pizza_names": 3, "pizza_recipes": 3, "pizza_toppings": 13}
    assert dict(loading.extend_catalogue(spark, root, **new).collect()) == {
        "pizza_names": 4, "pizza_recipes": 4, "pizza_toppings": 14}


def test_views_for_sql_users(spark, seed_dir):
    from tavola.sources.tables import register_views

    assert "trips" in register_views(spark, seed_dir)
    rows = spark.sql(
        "SELECT runner_id, count(*) AS n FROM trips WHERE pickup_time IS NOT NULL GROUP BY runner_id"
    ).collect()
    assert sorted((r.runner_id, r.n) for r in rows) == [(1, 4), (2, 3), (3, 1)]
    assert spark.sql("SELECT count(*) FROM items WHERE extras IS NOT NULL").first()[0] == 4


def test_strict_cleaning_fails_on_unreadable_text(spark):
    raw = frame(spark, "runner_orders", [(1, 1, "2020-01-01 10:00:00", "n/a", "10", None)])
    assert clean_trips(raw).first().distance is None
    with pytest.raises(Exception):
        clean_trips(raw, strict=True).collect()
    ok = frame(spark, "runner_orders", [(1, 1, "2020-01-01 10:00:00", "5km", "10", None)])
    assert clean_trips(ok, strict=True).first().distance == 5.0


def test_ingredient_labels_sorted_by_name(spark, seed):
    items = clean_order_items(seed["customer_orders"])
    rows = ingredients.item_ingredient_lists(
        items, seed["pizza_recipes"], seed["pizza_names"], seed["pizza_toppings"], sort_by="name"
    ).collect()
    lists = {(r.order_id, r.ingredient_list) for r in rows}
    # Code-point order puts 'BBQ Sauce' before 'Bacon'.
    assert (5, "Meatlovers - BBQ Sauce,2xBacon,Beef,Cheese,Chicken,Mushrooms,Pepperoni,Salami") in lists
    assert (10, "Meatlovers - 2xBacon,Beef,2xCheese,Chicken,Pepperoni,Salami") in lists


def test_hours_do_not_depend_on_session_time_zone(spark):
    import datetime as dt

    from tavola.plans import models

    items = frame(spark, "customer_orders", [(1, 1, 1, None, None, "2020-03-08 02:30:00"),
                                             (2, 1, 1, None, None, "2020-03-08 01:50:00")])
    trips = frame(spark, "runner_orders", [(2, 1, "2020-03-08 03:10:00", "5", "10", None)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = {r.hour for r in models.hourly_pizzas(items).collect()}
        assert hours == {dt.datetime(2020, 3, 8, 2, 0), dt.datetime(2020, 3, 8, 1, 0)}
        waits = delivery.pickup_wait_by_runner(clean_order_items(items), clean_trips(trips)).collect()
        assert [(r.runner_id, r.avg_pickup_time) for r in waits] == [(1, 80.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_report_runner_writes_the_same_rows_as_the_functions(spark, seed, seed_dir):
    from tavola.plans import reports

    root = tempfile.mkdtemp(prefix="tavola-reports-")
    summary = dict(reports.run_delivery_reports(spark, seed_dir, f"{root}/tables", f"{root}/out").collect())
    assert len(summary) == 28 and summary["item_labels"] == 14
    items, trips = clean_order_items(seed["customer_orders"]), clean_trips(seed["runner_orders"])
    expected = {
        "item_labels": ingredients.item_labels(items, seed["pizza_names"], seed["pizza_toppings"]),
        "delivery_report": delivery.delivery_report(items, trips, seed["runner_ratings"]),
        "net_revenue": pricing.net_revenue(items, trips, seed["pizza_names"]),
    }
    for name, df in expected.items():
        assert_same_rows(spark.read.parquet(f"{root}/out/{name}"), df.collect())
    again = dict(reports.run_delivery_reports(spark, seed_dir, f"{root}/tables", f"{root}/out").collect())
    assert again == summary
    assert spark.read.parquet(f"{root}/out/item_labels").count() == 14


def test_display_order(spark, seed):
    from tavola.plans import reports

    s, mb, m = seed["diner_purchases"], seed["members"], seed["menu"]
    ledger = reports.in_display_order("membership_ledger", loyalty.membership_ledger(s, mb, m)).collect()
    assert [(r.customer_id, str(r.order_date), r.price) for r in ledger[:3]] == [
        ("A", "2021-01-01", 15), ("A", "2021-01-01", 10), ("A", "2021-01-07", 15)]
    items = clean_order_items(seed["customer_orders"])
    labels = reports.in_display_order(
        "item_labels", ingredients.item_labels(items, seed["pizza_names"], seed["pizza_toppings"])
    ).collect()
    assert [r.order_id for r in labels] == sorted(r.order_id for r in labels)
    assert [r.order_string for r in labels if r.order_id == 3] == ["Meatlovers", "Vegetarian"]


def test_courier_utilisation_over_midnight_and_without_durations(spark):
    trips = trips_of(spark, [
        (1, 1, "2021-01-01 23:50:00", "5km", "20 minutes", None),
        (2, 1, "2021-01-02 00:20:00", "5km", "30", None),
        (3, 1, "2021-01-02 10:00:00", "5km", None, None),
        (4, 2, "2021-01-01 12:00:00", "5km", "40", None),
        (5, 2, "2021-01-01 12:10:00", "5km", "10", None),
        (6, 2, None, None, None, "Customer Cancellation"),
    ])
    day = lambda n: dt.date(2021, 1, n)
    assert_same_rows(delivery.runner_utilisation(trips), [
        (1, day(1), 50, 60.0, 100 * 50 / 60.0), (1, day(2), 0, 0.0, None), (2, day(1), 50, 40.0, 125.0),
    ])


def test_a_table_that_cannot_be_moved_leaves_the_old_one(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    store.replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="nowhere"):
        store._put_in_place(spark, f"{tmp_path}/nowhere", path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("step", range(10))
def test_a_failed_refresh_leaves_each_table_old_or_new(spark, seed_dir, refreshed, monkeypatch, step):
    """The first refresh adds one made-up pizza and rating, the failing one another."""
    write, calls = store.replace_table, []

    def failing(df, path):
        calls.append(path)
        if len(calls) > step:
            raise OSError("disk full")
        write(df, path)

    monkeypatch.setattr(store, "replace_table", failing)
    with pytest.raises(OSError, match="disk full"):
        refresh(spark, seed_dir, refreshed, 2)
    names = {r.pizza_name for r in spark.read.parquet(f"{refreshed}/tables/pizza_names.parquet").collect()}
    ratings = [r.rating for r in spark.read.parquet(f"{refreshed}/tables/runner_ratings.parquet").collect()]
    assert names in ({"Meatlovers", "Vegetarian", "New 1"}, {"Meatlovers", "Vegetarian", "New 2"})
    assert ratings in ([1], [2])


def refresh(spark, source, root, number):
    ratings = spark.createDataFrame([(1, 1, number)], schemas.RUNNER_RATINGS)
    reports.refresh_all_reports(spark, source, f"{root}/tables", f"{root}/reports", ratings, [(9, f"New {number}")])


@pytest.fixture(scope="module")
def refreshed(spark, seed_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("refreshed")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reports, "write_loyalty_reports", lambda *_: spark.createDataFrame([], "report string, rows long"))
        patch.setattr(reports, "run_delivery_reports", lambda *_: spark.createDataFrame([], "report string, rows long"))
        refresh(spark, seed_dir, root, 1)
    return root
