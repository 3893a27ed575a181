"""Writes that replace a table, and the shared folder for outputs.

A replaced table is a folder of Parquet files with the present rows and nothing
else, so any tool can read it. Nothing here deletes files.
"""

from __future__ import annotations

import tempfile
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath, jvm


def _new_stamp() -> str:
    # Zero-padded nanoseconds sort in time order; the suffix keeps two
    # writers that start in the same nanosecond apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _beside(path: str, folder: str) -> str:
    """A new path for the table at ``path`` in a folder next to it."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{folder}/{name}/{_new_stamp()}"


def _put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Move a finished table to ``path``; what was there moves to ``_replaced`` beside it.

    If the new table can't be moved, the old one comes back.
    """
    fs, target, jvm = _fs(spark, path)

    def move(start: str, end: str) -> None:
        goal = jvm.org.apache.hadoop.fs.Path(end)
        fs.mkdirs(goal.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(start), goal):
            raise OSError(f"cannot move {start} to {end}")

    if not fs.exists(target):
        move(staged, path)
        return
    old = _beside(path, "_replaced")
    move(path, old)
    try:
        move(staged, path)
    except Exception:
        move(old, path)
        raise


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the only contents of the table at ``path``.

    The rows are written beside the table and moved into place once complete,
    so a failed write leaves the old table as it was, and any Parquet reader
    sees the new rows alone. Earlier contents are kept in the folder
    ``_replaced`` beside the table until someone removes them.
    """
    staged = _beside(path, "_staged")
    df.write.parquet(staged)
    _put_in_place(df.sparkSession, staged, path)


def replace_bucketed_table(df: DataFrame, path: str, name: str, key: str, buckets: int) -> DataFrame:
    """As :func:`replace_table`, in ``buckets`` files by ``key``; returns the bucketed table.

    Joins on ``key`` between tables with the same number of buckets read
    co-partitioned data and need no shuffle. The session catalog holds one
    entry for each path, renewed by every write.
    """
    spark = df.sparkSession
    staged = _beside(path, "_staged")
    table = f"{name}_{zlib.crc32(path.encode()):08x}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        .option("path", staged).format("parquet").saveAsTable(table)
    )
    _put_in_place(spark, staged, path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and streaming progress.

    Taken from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only a local-mode session without either gets a fresh
    private temporary folder; a cluster session without one is an error,
    because executors need a folder they all see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="tavola-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under :func:`work_root` for one run of one job."""
    root = work_root(spark)
    return f"{root}/{purpose}/run-{_new_stamp()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Iterative consumers (model fitting) then read the stored rows instead of
    re-running the joins behind them, and a lost executor recomputes from
    the checkpoint files rather than from the full lineage.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)
