"""Rows that sit at the minimum or maximum of their group, ties kept.

Only rank 1 is asked for, so Spark keeps each task's own best rows per key and
shuffles no others (``WindowGroupLimit`` in the plan). The table is read once,
and a key with a third of the rows sends only its ties for first place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    how: str = "min",
    nulls_last: bool = True,
) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the min (``how='min'``) or max of its group.

    NULL values rank after every real value when ``nulls_last``: they are
    returned only for groups that have no real value.  Without it, NULL rows
    are never returned.
    """
    order = F.col(value).asc_nulls_last() if how == "min" else F.col(value).desc_nulls_last()
    ranked = df if nulls_last else df.where(F.col(value).isNotNull())
    place = "_place_" + "_" * max(map(len, df.columns))
    ranked = ranked.withColumn(place, F.rank().over(Window.partitionBy(*keys).orderBy(order)))
    return ranked.where(F.col(place) == 1).select(*df.columns)
