"""Objects that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_kept: dict[str, tuple[str, Any]] = {}


def once(kind: str, key: str, make: Callable[[], Any]) -> Any:
    """The object that ``make`` returned for ``key``; only the latest of a kind is kept."""
    if kind not in _kept or _kept[kind][0] != key:
        _kept.pop(kind, None)
        _kept[kind] = (key, make())
    return _kept[kind][1]


def forget() -> None:
    """Frees the memory of kept objects, for operators that need it themselves."""
    _kept.clear()


ROWS_A_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hands Python workers at most ``rows`` rows at a time, for tables of whole texts.

    Applies to the session from then on; a smaller setting stays as it is.
    """
    if int(spark.conf.get(ROWS_A_BATCH)) > rows:
        spark.conf.set(ROWS_A_BATCH, rows)
