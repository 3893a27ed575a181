"""Near-duplicate vectors by exact cosine comparison of tiles in principal order.

Vectors are turned into the basis of the corpus's principal components and
sorted along the first into tiles. Two tiles are compared over the leading
components first. What the remaining ones can still add to a product is at
most the product of the two remainders' lengths, so most pairs are given up
early; only pairs that may reach the threshold go on, and their cosine is
taken from the original components in double precision.

Neighbouring tiles form blocks. A task gets the tiles of two blocks once and
compares each of the one with each of the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.storage import durable

TILE_ROWS = 4096
#: Vectors that a task holds while others pass by.
BLOCK_BYTES = 1 << 24
#: Rows of one tile compared with the other at once.
STRIP_ROWS = 512
#: Leading components of each round, as shares of all.
ROUNDS = (0.25, 0.5)
#: Allowance for rounding in the bounds, which only give up pairs.
MARGIN = 1e-5


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest member of each of ``size`` points' component under links ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


class Tile:
    """Vectors of a tile: as given, scaled to length 1 and turned, and what each has left after a round."""

    def __init__(self, data: bytes, dims: int, basis: np.ndarray) -> None:
        self.given = np.frombuffer(data, dtype=np.float64).reshape(-1, dims)
        self.lengths = np.linalg.norm(self.given, axis=1)
        self.turned = (self.given / self.lengths[:, None] @ basis).astype(np.float32)
        self.stops = [max(1, int(dims * share)) for share in ROUNDS]
        self.left = [np.linalg.norm(self.turned[:, stop:], axis=1) for stop in self.stops]


def close_pairs(a: Tile, b: Tile, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a[rows]`` and ``b`` whose cosine reaches the threshold."""
    stop = a.stops[0]
    product = a.turned[rows, :stop] @ b.turned[:, :stop].T
    i, j = np.nonzero(product + a.left[0][rows, None] * b.left[0] >= threshold - MARGIN)
    reached = product[i, j]
    i = i + rows.start
    for done, stop, left_a, left_b in zip(a.stops, a.stops[1:], a.left[1:], b.left[1:], strict=False):
        reached = reached + np.einsum("ij,ij->i", a.turned[i, done:stop], b.turned[j, done:stop])
        may = reached + left_a[i] * left_b[j] >= threshold - MARGIN
        i, j, reached = i[may], j[may], reached[may]
    linked = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 1 << 16):
        x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        linked[at : at + (1 << 16)] = np.einsum("ij,ij->i", a.given[x], b.given[y]) / (a.lengths[x] * b.lengths[y]) >= threshold
    return i[linked], j[linked]


def _compare(first: dict, second: dict, dims: int, basis: np.ndarray, threshold: float) -> Iterator[pd.DataFrame]:
    """For each linked vector of two tiles its number of links and one link to its component's first."""
    same = first["tile"] == second["tile"]
    a, b = Tile(first["data"], dims, basis), Tile(second["data"], dims, basis)
    ids = [np.frombuffer(t["ids"], dtype=np.int64) for t in (first, second)]
    copies = [np.frombuffer(t["copies"], dtype=np.int64) for t in (first, second)]
    size = len(ids[0])
    names = np.concatenate(ids)
    for at in range(0, size, STRIP_ROWS):
        i, j = close_pairs(a, b, slice(at, min(size, at + STRIP_ROWS)), threshold)
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            ends = np.concatenate([i, j + size])
            n = np.bincount(ends, np.concatenate([copies[1][j], copies[0][i]]), len(names)).astype(np.int64)
            root = roots(i, j + size, len(names))
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"rep": names[seen], "n": n[seen], "near": names[root[seen]]})


def _tiles(vectors: DataFrame, count: int) -> DataFrame:
    """One row per tile with its ids, copies and vectors packed, in order of ``lead``."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "tile": [key[0]],
            "ids": [rows["rep"].to_numpy(np.int64).tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "data": [np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()],
            "low": [rows["lead"].min()], "high": [rows["lead"].max()],
        })

    # Also by id, as very many vectors may have an equal ``lead``.
    ordered = vectors.repartitionByRange(count, "lead", "rep").withColumn("tile", F.spark_partition_id())
    return durable(
        durable(ordered).groupBy("tile")
        .applyInPandas(pack, "tile int, ids binary, copies binary, data binary, low double, high double")
    )


def tiles_in_block(count: int, dims: int, cores: int) -> int:
    """As many tiles as a task can hold, but few enough to leave each core some pairs of blocks."""
    blocks = math.ceil(math.sqrt(8 * cores))
    return max(1, min(BLOCK_BYTES // (TILE_ROWS * dims * 8), math.ceil(count / blocks)))


def _linked(rows: DataFrame, dims: int, threshold: float) -> DataFrame:
    """``n_links`` and ``component`` of each different vector among ``rows``, all of length ``dims``."""
    distinct = rows.groupBy("vector").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies")
    )
    scale = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    distinct = durable(distinct.withColumn("unit", F.transform("vector", lambda x: x / scale)))
    size = distinct.count()
    count = max(1, -(-size // TILE_ROWS))
    basis = np.eye(dims)
    if size > 1:
        pca = PCA(k=dims, inputCol="features", outputCol="turned").fit(distinct.select(array_to_vector("unit").alias("features")))
        basis = pca.pc.toArray()
    lead = F.aggregate(
        F.zip_with("unit", F.array(*map(F.lit, basis[:, 0].tolist())), lambda x, y: x * y),
        F.lit(0.0), lambda total, x: total + x,
    )
    tiles = _tiles(distinct.select("rep", "copies", "vector", lead.alias("lead")), count)
    # Unit vectors with this cosine are at most so far apart, along any axis.
    reach = float(np.sqrt(2 - 2 * threshold)) + MARGIN
    in_block = tiles_in_block(count, dims, distinct.sparkSession.sparkContext.defaultParallelism)
    tiles = tiles.withColumn("block", F.floor(F.col("tile") / in_block).cast("int"))
    blocks = tiles.groupBy("block").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    last = (count - 1) // in_block
    partners = blocks.withColumn("other", F.explode(F.sequence("block", F.lit(last)))).join(
        blocks.select(F.col("block").alias("other"), F.col("low").alias("other_low")), "other"
    ).where(F.col("other_low") - F.col("high") <= reach).select(F.col("block").alias("one"), "other")
    sent = [
        partners.join(tiles, F.col(side) == F.col("block")).select("one", "other", F.lit(passing).alias("passing"), *tiles.columns)
        for side, passing in (("one", False), ("other", True))
    ]
    n_pairs = (last + 1) * (last + 2) // 2
    pairs = sent[0].union(sent[1]).repartition(n_pairs, "one", "other").sortWithinPartitions("one", "other", "passing", "tile")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for batch in batches:
            for row in batch.to_dict("records"):
                if key != (row["one"], row["other"]):
                    key, held = (row["one"], row["other"]), []
                if not row["passing"]:
                    held.append(row)
                    continue
                for first in held:
                    if first["tile"] <= row["tile"] and row["low"] - first["high"] <= reach:
                        yield from _compare(first, row, dims, basis, threshold)

    found = durable(pairs.mapInPandas(compare, "rep long, n long, near long"))
    links = found.groupBy(F.col("rep").alias("linked")).agg(F.sum("n").alias("n"))
    joined = connected_components(found, "rep", "near")
    return (
        distinct.select(F.col("vector").alias("of_vector"), "rep", "copies")
        .join(links, F.col("rep") == F.col("linked"), "left").join(joined, F.col("rep") == F.col("node"), "left")
        .select(
            "of_vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every row of ``vectors``.

    Rows link when their cosine is ``threshold`` or more; ``n_links`` counts the
    linked rows, equal vectors included, and ``component`` is the smallest id
    reachable over links. Vectors that are NULL, zero, hold NULL or non-finite
    components or a NULL id link with nothing, and others only with vectors of
    their own length. Equal vectors are compared once, so a much-copied vector
    costs no more than another.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.expr(
        "id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    )
    # NULL in place of a vector that cannot link.
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    lengths = rows.where("vector is not null").select(F.size("vector").alias("dims")).distinct().orderBy("dims").collect()
    if not lengths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    known = reduce(DataFrame.union, [
        _linked(rows.where(F.size("vector") == dims), dims, threshold) for (dims,) in lengths
    ])
    return rows.join(known, F.col("vector") == F.col("of_vector"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
