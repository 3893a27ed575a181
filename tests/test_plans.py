"""Physical-plan checks: reports stay JVM-side and never fall back to all-pairs joins."""

from __future__ import annotations

import os
import re

import pytest

from tavola.plans import delivery, ingredients, loyalty, mining, pricing, quality, volumes
from tavola.sources import schemas
from tavola.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
MODULES = [loyalty, volumes, delivery, ingredients, pricing, quality]


def _jobs():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_job"):
                yield pytest.param(getattr(module, attr), id=attr[: -len("_job")])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_python_or_all_pairs_operators(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan"


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(loyalty.customer_visit_days_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan


def test_catalogue_join_is_broadcast(spark, data_root):
    plan = _plan(loyalty.customer_spend_job(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filter_reaches_the_scan(spark, data_root):
    plan = _plan(delivery.cancellation_reasons_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(cancellation)" in plan or "IsNotNull(cancellation)" in plan


def test_catalogue_broadcast_depends_on_checked_size(spark, data_root, monkeypatch):
    from tavola.sources import tables

    base = os.path.join(data_root, "sf0.001")
    hinted = tables.read_catalogue(spark, base, "menu")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", 0)
    plain = tables.read_catalogue(spark, base, "menu")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plain.lower()


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [ingredients.ingredient_usage_job, ingredients.ingredient_demand_by_day_job])
def test_ingredient_usage_reads_the_orders_once(spark, data_root, without_broadcast, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("customer_orders.parquet") == plan.count("runner_orders.parquet") == 1


def test_ingredient_lists_read_the_orders_twice(spark, data_root):
    plan = _plan(ingredients.item_ingredient_lists_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("customer_orders.parquet") == 2


@pytest.mark.parametrize(
    "job", [delivery.delivery_report_job, delivery.distance_by_customer_job, delivery.distance_by_customer_per_order_job]
)
def test_pizzas_are_shuffled_once_to_meet_their_trips(spark, data_root, without_broadcast, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(order_id" in line or "hashpartitioning(rated" in line]
    by_order_alone = [line for line in shuffles if line.split("hashpartitioning(")[1].count("#") == 1]
    assert plan.count("customer_orders.parquet") == 1
    assert len([line for line in shuffles if line not in by_order_alone]) <= 1  # copies of trips are removed by all columns
    assert len(by_order_alone) == plan.count("SortMergeJoin") + 1


def test_recommendations_are_scored_where_customers_lie(spark, data_root):
    plan = _plan(mining.product_recommendations_job(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"hashpartitioning\(customer_id#\d+, other#", plan), "a row for each customer and product moves"


def test_references_meet_their_targets_without_joins(spark, data_root):
    tables = {name: read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in schemas.ALL_TABLES}
    assert "Join" not in _plan(quality.broken_values(tables))


def test_cube_levels_hold_no_order_ids(spark, data_root):
    plan = _plan(pricing.revenue_cube_job(spark, os.path.join(data_root, "sf0.001")))
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("order_id" in line for line in expanded)


def test_customers_are_told_apart_only_for_the_best_ideas(spark, data_root):
    plan = _plan(ingredients.new_pizza_ideas_job(spark, os.path.join(data_root, "sf0.001")))
    apart = re.findall(r"keys=\[(.*?customer_id#\d+.*?)\]", plan)
    assert apart and all("rank#" in keys for keys in apart)
