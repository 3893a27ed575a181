"""Running stream queries and keeping their results in ordinary tables.

Spark's checkpoint holds the progress and the state of every query; a table
holds what readers see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tavola.sources import store


def source_path(spark: SparkSession, base: str, name: str) -> str:
    """Path a file stream can read for table ``name`` under ``base``.

    A table stored as a folder of files is read as that folder; a table
    stored as a single file is read through a glob that matches just it.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    return path if store.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"


def run_until_caught_up(writer: DataStreamWriter, output: str | None = None) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has drained its input."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(output) if output is not None else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the stream ``rows`` to the table at ``path`` exactly once; return the table."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    run_until_caught_up(writer, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep_current(
    totals: DataFrame, path: str, checkpoint: str, shown: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Keep the aggregate ``totals`` of a stream in the table at ``path``; return the table.

    Each batch replaces the table by all totals from Spark's state store, so a
    batch that runs again after a failure leaves the same rows. The table holds
    what ``shown`` makes of the totals, if it is given; it may read them several
    times.
    """

    def replace(batch: DataFrame, _: int) -> None:
        if shown is None:
            store.replace_table(batch, path)
            return
        batch.persist()
        try:
            store.replace_table(shown(batch), path)
        finally:
            batch.unpersist()

    run_until_caught_up(
        totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    )
    spark = totals.sparkSession
    if store.is_folder(spark, path):
        return spark.read.parquet(path) if shown else spark.read.schema(totals.schema).parquet(path)
    nothing = spark.createDataFrame([], totals.schema)
    return shown(nothing) if shown else nothing
