"""Spark settings this library is designed around, for building a session.

* Adaptive execution re-plans joins at run time: it broadcasts a side only
  when its measured size is below the threshold, splits skewed shuffle
  partitions (a customer or courier holding a large share of rows), and
  coalesces small partitions, so the shuffle partition count can start high.
* Scan splits and shuffle partitions aim at a few hundred MB per task, which
  keeps sorts and aggregations in memory with room to spill.
* Streaming state (order de-duplication, per-order revenue state) lives in
  RocksDB so it can outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str, total_cores: int, master: str | None = None) -> SparkSession:
    """A session with :func:`recommended_conf`; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(total_cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
