"""Reusable operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tavola.operators.extremes import rows_at_extreme
from tavola.operators.sessions import sessions
from tavola.sources import store
from tests.conftest import assert_same_rows

T = dt.datetime


def test_sessions_gap_boundary_and_midnight(spark):
    events = spark.createDataFrame(
        [
            (1, T(2020, 1, 1, 10, 0)), (1, T(2020, 1, 1, 10, 44, 59)),   # under the gap: same session
            (1, T(2020, 1, 1, 11, 29, 59)),                              # exactly 45 minutes: new session
            (1, T(2020, 1, 1, 23, 50)), (1, T(2020, 1, 2, 0, 20)),       # across midnight: one session
            (1, T(2020, 1, 2, 0, 20)),                                   # repeated time stays in it
            (2, T(2020, 1, 1, 23, 50)),
        ],
        "k bigint, ts timestamp_ntz",
    )
    assert_same_rows(
        sessions(events, "k", "ts", 45),
        [
            (1, T(2020, 1, 1, 10, 0), T(2020, 1, 1, 10, 44, 59), 2),
            (1, T(2020, 1, 1, 11, 29, 59), T(2020, 1, 1, 11, 29, 59), 1),
            (1, T(2020, 1, 1, 23, 50), T(2020, 1, 2, 0, 20), 3),
            (2, T(2020, 1, 1, 23, 50), T(2020, 1, 1, 23, 50), 1),
        ],
    )


def test_sessions_chain_over_several_days(spark):
    # Pickups every 30 minutes for two days form one session.
    start = T(2020, 3, 1, 0, 0)
    rows = [(7, start + dt.timedelta(minutes=30 * i)) for i in range(96)]
    events = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    assert_same_rows(sessions(events, "k", "ts", 45), [(7, rows[0][1], rows[-1][1], 96)])


def test_rows_at_extreme_keeps_ties_and_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", None, "n"), ("c", None, "m"), ("c", 5, "p")],
        "k string, v int, tag string",
    )
    assert_same_rows(rows_at_extreme(df, ["k"], "v", "min"), [("a", 1, "x"), ("a", 1, "y"), ("b", None, "n"),
                                                               ("c", 5, "p")])
    assert_same_rows(rows_at_extreme(df, ["k"], "v", "max", nulls_last=False), [("a", 2, "z"), ("c", 5, "p")])


def test_tables_are_replaced_without_deleting(spark):
    table = tempfile.mkdtemp(prefix="tavola-snap-") + "/t"
    store.replace_table(spark.createDataFrame([(1,)], "x int"), table)
    store.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == [2, 3]
    earlier = f"{os.path.dirname(table)}/_replaced/{os.path.basename(table)}/*"
    assert [r.x for r in spark.read.parquet(earlier).collect()] == [1]


def test_left_join_spreading_nulls_matches_plain_left_join(spark):
    from tavola.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame(
        [(i, None if i % 3 else f"t{i % 2}") for i in range(30)] + [(99, "#5")], "id bigint, text string"
    )
    right = spark.createDataFrame([("t0", "zero"), ("t1", "one"), ("#5", "hash")], "text string, label string")
    spread = left_join_spreading_nulls(left, right, "text", ["id"])
    plain = left.join(right, "text", "left").select("id", "text", "label")
    assert_same_rows(spread.select("id", "text", "label"), plain.collect())


def test_recommended_settings_scale_with_cores():
    from tavola.session import recommended_conf

    conf = recommended_conf(4000)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 16000
    assert int(recommended_conf(8)["spark.sql.shuffle.partitions"]) == 200
