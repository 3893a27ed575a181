"""Streaming jobs: stop/restart with the same checkpoint gives exactly the batch result.

Input tables are cut into several files; the first run sees only some of
them (as if the job had been stopped), later runs see the rest, including
files whose rows are older than rows already processed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tavola.operators.cleaning import clean_order_items
from tavola.plans import loyalty, pricing
from tavola.sources import schemas, store
from tavola.sources.tables import Tables, read_catalogue
from tavola.streaming import jobs, runtime
from tests.conftest import as_bag, duck_over


def _split(src: str, name: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files, newest rows first so later files carry older rows."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix=f"tavola-{name}-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        start = table.num_rows - (i + 1) * step
        chunk = table.slice(max(start, 0), step + min(start, 0))
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _staged(paths: list[str], upto: int) -> str:
    """A source folder holding links to the first ``upto`` files (made up staging for the test)."""
    folder = os.path.dirname(paths[0]) + "-live"
    os.makedirs(folder, exist_ok=True)
    for path in paths[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.symlink(path, target)
    return folder


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_orders_restarts_without_loss_or_duplicates(spark, small):
    parts = _split(small, "customer_orders", 4)
    run = tempfile.mkdtemp(prefix="tavola-ingest-")
    for upto in (1, 3, 4, 4):
        out = jobs.ingest_orders(spark, _staged(parts, upto), f"{run}/items", f"{run}/ck", max_files=1)
    expected = clean_order_items(Tables(spark, small).customer_orders)
    assert as_bag(out.collect()) == as_bag(expected.collect())


def test_dedupe_trips_emits_each_order_once(spark, small):
    parts = _split(small, "runner_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-dedupe-")
    for upto in (1, 2, 3, 3):
        out = jobs.dedupe_trips(spark, _staged(parts, upto), f"{run}/trips", f"{run}/ck")
    rows = out.collect()
    assert len(rows) == len({r.order_id for r in rows})
    expected = duck_over(small).execute("SELECT DISTINCT * FROM runner_orders").fetchall()
    assert as_bag(rows) == as_bag(expected)


def test_hourly_volume_counts_late_rows(spark, small):
    parts = _split(small, "customer_orders", 4)
    run = tempfile.mkdtemp(prefix="tavola-hourly-")
    for upto in (2, 4):
        out = jobs.hourly_volume(spark, _staged(parts, upto), f"{run}/updates", f"{run}/ck", max_files=1)
    expected = duck_over(small).execute(jobs.STREAM_HOURLY_VOLUME_SQL).fetchall()
    assert as_bag(out.collect()) == as_bag(expected)


def test_loyalty_points_running_totals(spark, small):
    parts = _split(small, "diner_purchases", 3)
    run = tempfile.mkdtemp(prefix="tavola-points-")
    menu = read_catalogue(spark, small, "menu")
    for upto in (1, 3):
        out = jobs.loyalty_points(spark, _staged(parts, upto), menu, f"{run}/updates", f"{run}/ck", max_files=1)
    t = Tables(spark, small)
    assert as_bag(out.collect()) == as_bag(loyalty.loyalty_points(t.purchases, t.menu).collect())


def test_daily_revenue_items_and_trips_in_any_order(spark, small):
    orders = _split(small, "customer_orders", 3)
    trips = _split(small, "runner_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-daily-")
    names = read_catalogue(spark, small, "pizza_names")
    # Trips run ahead of orders in the first round, behind in the second.
    for o, t in ((1, 2), (2, 2), (3, 3)):
        out = jobs.daily_revenue(
            spark, _staged(orders, o), _staged(trips, t), names, f"{run}/deltas", f"{run}/ck", max_files=1
        )
    tb = Tables(spark, small)
    expected = pricing.daily_delivery_revenue(tb.items, tb.trips, tb.names).select(
        "order_date", "pizzas_delivered", "revenue"
    )
    assert as_bag(out.collect()) == as_bag(expected.collect())


def test_runner_shifts_match_sql(spark, small):
    parts = _split(small, "runner_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-shifts-")
    for upto in (1, 3):
        out = jobs.runner_shifts(spark, _staged(parts, upto), f"{run}/pickups", f"{run}/ck", max_files=1)
    expected = duck_over(small).execute(jobs.STREAM_RUNNER_SHIFTS_SQL).fetchall()
    assert as_bag(out.collect()) == as_bag(expected)


def test_cancellation_rate_with_trips_ahead_and_behind(spark, small):
    orders = _split(small, "customer_orders", 3)
    trips = _split(small, "runner_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-cancel-")
    for o, t in ((2, 1), (2, 3), (3, 3)):
        out = jobs.cancellation_rate(
            spark, _staged(orders, o), _staged(trips, t), f"{run}/orders", f"{run}/ck", max_files=1
        )
    expected = duck_over(small).execute(jobs.STREAM_CANCELLATION_RATE_SQL).fetchall()
    assert as_bag(out.collect()) == as_bag(expected)


def test_a_table_kept_over_many_batches_and_restarts(spark, small):
    parts = _split(small, "customer_orders", 12)
    run = tempfile.mkdtemp(prefix="tavola-hourly-batches-")
    for upto in (5, 9, 12, 12):
        out = jobs.hourly_volume(spark, _staged(parts, upto), f"{run}/table", f"{run}/ck", max_files=1)
    expected = duck_over(small).execute(jobs.STREAM_HOURLY_VOLUME_SQL).fetchall()
    assert as_bag(out.collect()) == as_bag(expected)


def test_a_batch_that_failed_counts_once(spark, small, monkeypatch):
    parts = _split(small, "customer_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-hourly-failure-")
    write, calls = store.replace_table, []

    def failing(df, path):
        write(df, path)
        calls.append(path)
        if len(calls) == 2:
            raise OSError("lost after the write")

    monkeypatch.setattr(store, "replace_table", failing)
    with pytest.raises(Exception, match="lost after the write"):
        jobs.hourly_volume(spark, _staged(parts, 3), f"{run}/table", f"{run}/ck", max_files=1)
    out = jobs.hourly_volume(spark, _staged(parts, 3), f"{run}/table", f"{run}/ck", max_files=1)
    assert as_bag(out.collect()) == as_bag(duck_over(small).execute(jobs.STREAM_HOURLY_VOLUME_SQL).fetchall())


def test_alerts_are_raised_and_withdrawn_while_rows_arrive(spark):
    """Made-up orders and trips; every step adds files to the feeds and starts the job again."""
    run = tempfile.mkdtemp(prefix="tavola-alerts-")

    def arrive(name, schema, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")

    def order(order_id, time):
        return order_id, 100 + order_id, 1, None, None, dt.datetime.fromisoformat(f"2021-01-01 {time}")

    def trip(order_id, pickup):
        return order_id, 7, pickup and f"2021-01-01 {pickup}", None, None, None

    def alerts():
        table = jobs.undelivered_orders(spark, f"{run}/orders", f"{run}/trips", f"{run}/table", f"{run}/ck", max_files=1)
        return {r.order_id: (r.reason, r.raised) for r in table.collect()}

    arrive("orders", schemas.CUSTOMER_ORDERS, order(1, "10:00:00"), order(1, "10:05:00"), order(2, "11:00:00"))
    arrive("trips", schemas.RUNNER_ORDERS, trip(3, "12:00:00"))
    assert alerts() == {1: ("unassigned", False), 2: ("unassigned", False)}

    arrive("orders", schemas.CUSTOMER_ORDERS, order(3, "11:00:00"), order(4, "11:00:01"), order(5, "09:00:00"))
    assert alerts() == {
        1: ("unassigned", True), 2: ("unassigned", False), 4: ("unassigned", False), 5: ("unassigned", True)
    }

    arrive("trips", schemas.RUNNER_ORDERS, trip(1, "11:00:00"), trip(2, "null"), trip(5, "10:00:01"), trip(5, "10:00:01"))
    expected = {2: ("cancelled", False), 4: ("unassigned", False), 5: ("late", True)}
    assert alerts() == expected
    assert alerts() == expected


def test_alerts_with_feeds_ahead_and_behind(spark, small):
    orders = _split(small, "customer_orders", 3)
    trips = _split(small, "runner_orders", 3)
    run = tempfile.mkdtemp(prefix="tavola-alerts-")
    for o, t in ((2, 1), (2, 3), (3, 3)):
        out = jobs.undelivered_orders(spark, _staged(orders, o), _staged(trips, t), f"{run}/table", f"{run}/ck", max_files=1)
    expected = duck_over(small).execute(jobs.UNDELIVERED_ORDER_ALERTS_SQL).fetchall()
    assert as_bag(out.drop("raised").collect()) == as_bag(expected)


def test_streams_without_rows_have_no_totals(spark, seed_dir):
    """The source folders hold one file each, without a row."""
    run = tempfile.mkdtemp(prefix="tavola-no-rows-")
    for name in ("customer_orders", "runner_orders"):
        spark.read.parquet(f"{seed_dir}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{run}/{name}")
    out = jobs.cancellation_rate(spark, f"{run}/customer_orders", f"{run}/runner_orders", f"{run}/tables", f"{run}/ck")
    assert out.collect() == []
    out = jobs.undelivered_orders(spark, f"{run}/customer_orders", f"{run}/runner_orders", f"{run}/alerts", f"{run}/alerts-ck")
    assert out.collect() == []


def _state_folders(checkpoint: str) -> list[str]:
    return [at for at, folders, _ in os.walk(checkpoint) if "state" in folders]


def test_daily_revenue_holds_no_rows_in_memory(spark, small):
    run = tempfile.mkdtemp(prefix="tavola-daily-")
    orders, trips = (runtime.source_path(spark, small, name) for name in ("customer_orders", "runner_orders"))
    jobs.daily_revenue(spark, orders, trips, read_catalogue(spark, small, "pizza_names"), f"{run}/tables", f"{run}/ck")
    assert os.path.isdir(f"{run}/ck") and not _state_folders(f"{run}/ck")


def test_cancellation_rate_holds_no_rows_in_memory(spark, small):
    run = tempfile.mkdtemp(prefix="tavola-cancel-")
    orders, trips = (runtime.source_path(spark, small, name) for name in ("customer_orders", "runner_orders"))
    jobs.cancellation_rate(spark, orders, trips, f"{run}/tables", f"{run}/ck")
    assert os.path.isdir(f"{run}/ck") and not _state_folders(f"{run}/ck")
