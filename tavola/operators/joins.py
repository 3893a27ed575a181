"""Helpers for joins and groups: small tasks for many keys, and keys with a heavy NULL share.

In a shuffle join every row with a NULL key hashes to the same partition,
and in a left join those rows are kept, so a column that is NULL for most
rows (a pizza without modifiers) makes one task carry them all.  Here the
NULL rows get a spread-out salt in place of the key, together with a flag
the other side never has, so they still match nothing but land in many
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """``left`` left-joined to ``right`` on string column ``key``, NULL keys spread out.

    The hash of the left columns ``spread_by`` is the salt of NULL-key rows, so
    they fill as many partitions as the join has.  ``right`` must hold no NULL keys.
    """
    salt = F.concat(F.lit("#"), F.xxhash64(*[F.col(c) for c in spread_by]).cast("string"))
    l = left.withColumn("__key", F.coalesce(F.col(key), salt)).withColumn("__null", F.col(key).isNull())
    r = right.withColumnRenamed(key, "__key").withColumn("__null", F.lit(False))
    return l.join(r, ["__key", "__null"], "left").drop("__key", "__null")


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to all of the session's shuffle partitions.

    Adaptive execution merges the partitions of other shuffles until a task
    reads tens of megabytes, and groups and joins over many small rows make
    gigabytes of that. It leaves these partitions as they are. No key may hold
    a large share of the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
