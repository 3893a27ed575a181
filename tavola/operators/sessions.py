"""Gap-based sessions (runs of events with gaps under a limit) per key.

A plain ``lag`` over ``partition by key order by ts`` puts every event of a
key in one task.  Here sessions are first cut inside each (key, day) - a
bounded amount of work per task - and the resulting day-islands, at most a
few dozen per key and day, are then merged across midnight with a second,
much smaller window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap_seconds(later: F.Column, earlier: F.Column) -> F.Column:
    return F.timestamp_diff("SECOND", earlier, later)


def _new_run(ts: F.Column, previous: F.Column, gap: int) -> F.Column:
    return F.when(previous.isNull() | (_gap_seconds(ts, previous) >= gap), 1).otherwise(0)


def session_events(events: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """``events`` with ``session_start``: the first ``ts`` of the session each row belongs to.

    Two consecutive events of a key belong to one session when they are less
    than ``gap_minutes`` apart; a gap of exactly ``gap_minutes`` or more starts
    a new session.
    """
    gap = gap_minutes * 60
    local = Window.partitionBy(key, "__day").orderBy(ts)
    flagged = (
        events.withColumn("__day", F.to_date(F.col(ts)))
        .withColumn("__new", _new_run(F.col(ts), F.lag(ts).over(local), gap))
        .withColumn("__island", F.sum("__new").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    )
    islands = flagged.groupBy(key, "__day", "__island").agg(
        F.min(ts).alias("__first"), F.max(ts).alias("__last")
    )
    across = Window.partitionBy(key).orderBy("__first")
    merged = (
        islands.withColumn("__new", _new_run(F.col("__first"), F.lag("__last").over(across), gap))
        .withColumn("__session", F.sum("__new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "session_start",
            F.min("__first").over(Window.partitionBy(key, "__session")),
        )
        .select(key, "__day", "__island", "session_start")
    )
    return flagged.join(merged, [key, "__day", "__island"], "inner").drop("__day", "__island", "__new")


def sessions(events: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """One row per session: key, start (first ts), end (last ts), events."""
    tagged = session_events(events.select(key, ts), key, ts, gap_minutes)
    return tagged.groupBy(key, "session_start").agg(
        F.max(ts).alias("end"), F.count(F.lit(1)).alias("events")
    ).withColumnRenamed("session_start", "start")
