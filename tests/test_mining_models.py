"""Itemsets against a brute-force count, approximate reports against their error bounds,
and the models, forecast and segments against held-out data."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from tavola.plans import delivery, mining, models
from tavola.sources import schemas
from tavola.sources.tables import Tables
from tests.conftest import duck_over, frame


def brute_force_itemsets(baskets: list[set], min_count: int) -> dict:
    """Every subset of every basket, counted, kept when frequent (small inputs only)."""
    counts = collections.Counter()
    for basket in baskets:
        items = sorted(basket)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {s: c for s, c in counts.items() if c >= min_count}


def test_basket_itemsets_match_brute_force(spark):
    # Made-up purchases: baskets are (customer, day); one basket is empty (NULL product).
    rows = [
        ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-01", 2), ("A", "2021-01-02", 1),
        ("B", "2021-01-01", 1), ("B", "2021-01-01", 2), ("B", "2021-01-01", 3), ("B", "2021-01-03", None),
        ("C", "2021-01-01", 2), ("C", "2021-01-01", 3), ("C", None, 1), ("c", "2021-01-01", 1),
    ]
    purchases = frame(spark, "diner_purchases", rows)
    baskets = collections.defaultdict(set)
    for c, d, p in rows:
        if d is not None:
            baskets[(c, d)]
            if p is not None:
                baskets[(c, d)].add(p)
    support = 0.4
    expected = brute_force_itemsets(list(baskets.values()), math.ceil(support * len(baskets)))
    got = {tuple(r.itemset): r.baskets for r in mining.basket_itemsets(purchases, support).collect()}
    assert got == expected


def test_topping_itemsets_match_brute_force(spark):
    toppings = frame(spark, "pizza_toppings", [(1, "Bacon"), (2, "Cheese"), (3, "Basil")])
    rows = [(i, 1, 1, None, e, "2020-01-01 10:00:00")
            for i, e in enumerate(["1, 2", "2,1", "1, 2, 3", "3", "9", None, "2, 2", "1,9"])]
    items = frame(spark, "customer_orders", rows)
    baskets = [{1, 2}, {1, 2}, {1, 2, 3}, {3}, {2}, {1}]
    expected = brute_force_itemsets(baskets, math.ceil(0.3 * len(baskets)))
    got = {tuple(r.itemset): r.pizzas for r in mining.topping_itemsets(items, toppings, 0.3).collect()}
    assert got == expected


def test_approx_daily_customers_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.order_date: r.customers for r in mining.approx_daily_customers_job(spark, base).collect()}
    exact = dict(duck_over(base).execute(mining.APPROX_DAILY_CUSTOMERS_SQL).fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def test_approx_top_products_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    con = duck_over(base)
    n = con.execute("SELECT COUNT(*) FROM diner_purchases WHERE product_id IS NOT NULL").fetchone()[0]
    true = dict(con.execute(
        "SELECT product_id, COUNT(*) FROM diner_purchases WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.est_count for r in mining.approx_top_products_job(spark, base).collect()}
    assert all(p in got for p, c in true.items() if c >= 0.01 * n)
    assert all(true[p] >= 0.009 * n and abs(c - true[p]) <= 0.001 * n for p, c in got.items())


def test_approx_wait_quantiles_ranks(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    rolled = delivery.order_rollup(t.items).join(t.trips.where(F.col("pickup_time").isNotNull()), "order_id")
    waits = collections.defaultdict(list)
    for r in rolled.select(
        "runner_id",
        (F.timestamp_diff("MICROSECOND", "first_order_time", "pickup_time") / 1e6 / 60.0).alias("w"),
    ).collect():
        waits[r.runner_id].append(r.w)
    for r in delivery.approx_wait_quantiles(t.items, t.trips).collect():
        values = sorted(waits[r.runner_id])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-9)]
            slack = max(1, math.ceil(0.01 * len(values)))
            assert any(abs(k - target) <= slack for k in ranks)


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def log_loss(rows, chance=None):
    return -sum(math.log(p if r.cancelled else 1 - p) for r in rows for p in (chance or r.p_cancelled,)) / len(rows)


def test_cancellation_model_is_no_worse_than_a_constant_on_the_latest_days(spark, mid):
    scored = models.cancellation_model_job(spark, mid)
    assert scored.dtypes == [
        ("order_id", "bigint"), ("cancelled", "boolean"), ("held_out", "boolean"), ("p_cancelled", "double")
    ]
    rows = scored.collect()
    held_out, learned = ([r for r in rows if r.held_out == side] for side in (True, False))
    assert len(held_out) > 100 and len({r.order_id for r in rows}) == len(rows)
    assert all(0 < r.p_cancelled < 1 for r in rows)
    assert log_loss(held_out) <= 1.05 * log_loss(held_out, sum(r.cancelled for r in learned) / len(learned))
    dates = {r.order_id: r.day for r in Tables(spark, mid).items.groupBy("order_id").agg(F.to_date(F.min("order_time")).alias("day")).collect()}
    days = sorted({dates[r.order_id] for r in rows})
    assert {dates[r.order_id] for r in held_out} == set(days[len(days) - len(days) // 5 :])


def test_rating_model_beats_constant_on_held_out(spark, mid):
    scored = models.rating_model_job(spark, mid)
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    test = scored.where(F.col("split") == "test").agg(
        F.avg((F.col("predicted_rating") - F.col("rating")) ** 2).alias("mse"),
        F.avg((F.lit(train_mean) - F.col("rating")) ** 2).alias("baseline"),
    ).first()
    assert test.mse <= test.baseline * 1.02
    assert scored.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0


def test_demand_forecast_beats_flat_mean_on_held_out_week(spark, mid):
    items = Tables(spark, mid).items
    last = items.agg(F.max("order_time")).first()[0]
    as_of = (last - dt.timedelta(days=7)).replace(minute=0, second=0, microsecond=0)
    forecast = {r.forecast_hour: r.forecast_pizzas for r in models.demand_forecast(items, as_of=as_of).collect()}
    assert len(forecast) == 168
    actual = {r.hour: r.pizzas for r in models.hourly_pizzas(items).collect()}
    hours = sorted(forecast)
    truth = [actual.get(h, 0) for h in hours]
    flat = sum(truth) / len(truth)
    mae = sum(abs(forecast[h] - y) for h, y in zip(hours, truth)) / len(hours)
    flat_mae = sum(abs(flat - y) for y in truth) / len(truth)
    assert mae < flat_mae


def made_up_orders(spark, cancelled, n=600):
    """Hourly orders of 40 customers with 1 to 8 pizzas each, and their trips."""
    start = dt.datetime(2020, 1, 6, 12)
    sizes = {order: 1 + order * 7 % 8 for order in range(n)}
    items = spark.createDataFrame(
        [(o, o % 40, 1, None, None, start + dt.timedelta(hours=o)) for o, n in sizes.items() for _ in range(n)],
        schemas.ITEMS,
    )
    gone = {o: cancelled(o, n) for o, n in sizes.items()}
    trips = spark.createDataFrame(
        [(o, 1, None if gone[o] else start + dt.timedelta(hours=o), None if gone[o] else 5.0 + o % 3, None, None) for o in sizes],
        schemas.TRIPS,
    )
    return items, trips


@pytest.mark.parametrize("cancelled", [lambda o, n: n >= 5, lambda o, n: o % 40 < 12], ids=["large orders", "some customers"])
def test_cancellation_model_learns_a_known_relation(spark, cancelled):
    held_out = [r for r in models.cancellation_model(*made_up_orders(spark, cancelled)).collect() if r.held_out]
    share = sum(r.cancelled for r in held_out) / len(held_out)
    assert len(held_out) > 100 and log_loss(held_out) < 0.5 * log_loss(held_out, share)


def test_an_order_is_not_judged_by_its_own_trip(spark):
    items, trips = made_up_orders(spark, lambda o, n: n >= 5)
    changed = trips.withColumns({
        c: F.when(F.col("order_id") != 590, F.col(c)) for c in ("pickup_time", "distance")
    })
    before, after = ({r.order_id: r for r in models.cancellation_model(items, t).collect()} for t in (trips, changed))
    assert before[590].held_out and (before[590].cancelled, after[590].cancelled) == (False, True)
    assert after[590].p_cancelled == pytest.approx(before[590].p_cancelled, abs=1e-9)


def test_a_customers_record_has_only_orders_of_an_earlier_time(spark):
    """Made-up orders of one customer, two of them at the same time."""
    day = dt.datetime(2020, 1, 6)
    times = {1: day, 2: day.replace(hour=9), 3: day.replace(hour=9), 4: day.replace(hour=10), 5: day + dt.timedelta(days=2)}
    items = spark.createDataFrame([(o, 7, 1, None, None, t) for o, t in times.items()], schemas.ITEMS)
    trips = spark.createDataFrame(
        [(1, 1, None, None, None, None), (2, 1, day, 4.0, None, None), (3, 1, day, 8.0, None, None),
         (4, 1, None, None, None, None), (5, 1, day, 9.0, None, None)], schemas.TRIPS,
    )
    rows = {r.order_id: (r.cancelled_share, r.mean_distance) for r in models.cancellation_features(items, trips).collect()}
    assert rows == {1: (None, None), 2: (1.0, None), 3: (1.0, None), 4: (pytest.approx(1 / 3), 6.0), 5: (0.5, 6.0)}


def test_cancellation_model_of_few_or_equal_orders(spark):
    items, trips = made_up_orders(spark, lambda o, n: False, n=30)
    assert all(r.p_cancelled < 0.01 for r in models.cancellation_model(items, trips).collect())
    assert models.cancellation_model(items.limit(0), trips).collect() == []


def test_demand_forecast_of_one_week_is_that_week(spark):
    start = dt.datetime(2020, 1, 6)
    orders = [start + dt.timedelta(hours=h) for h in range(168) for _ in range(1 + h % 3)]
    items = spark.createDataFrame([(t,) for t in orders], "order_time timestamp_ntz")
    forecast = sorted(models.demand_forecast(items).collect())
    assert [round(r.forecast_pizzas, 9) for r in forecast] == [1 + h % 3 for h in range(168)]


def test_demand_forecast_counts_old_weeks(spark):
    start = dt.datetime(2020, 1, 6)
    items = spark.createDataFrame([(start + dt.timedelta(weeks=w),) for w in (0, 20)], "order_time timestamp_ntz")
    old = spark.createDataFrame([(start,), (start,), (start + dt.timedelta(weeks=20),)], "order_time timestamp_ntz")
    total = [sum(r.forecast_pizzas for r in models.demand_forecast(x).collect()) for x in (items, old)]
    assert total[1] > total[0]


def test_customer_segments_cover_every_customer_once(spark, mid):
    segments = models.customer_segments_job(spark, mid)
    n = Tables(spark, mid).purchases.select("customer_id").distinct().count()
    assert segments.count() == n == segments.select("customer_id").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}
