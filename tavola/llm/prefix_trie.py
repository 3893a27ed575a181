"""A prefix trie over conversations, built by halving depths.

Follows the van Emde Boas layout: all sequences are cut at half depth, equal
upper halves get one name, and the upper trie and the forests below the cut are
built in the same way, all of one size in one job. So a trie of depth n takes
log n steps however long its branches are. Totals then go upward in the same
steps: each tree below a cut is added to the nodes above it.

A node is named by the smallest conversation that goes through it, and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.storage import durable

WORD = r"[^\x20\x09-\x0D]+"
#: Ids that are joined into one text before they are hashed in order.
IDS_A_ROW = 4096


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` (from 1) within a group in the given order, NULLs first.

    Sorts by ranges of all these columns, so that a group may be larger than
    any task.
    """
    placed = durable(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("at", F.monotonically_increasing_id())
    )
    part = F.shiftright("at", 33)
    runs = placed.groupBy(F.col(group).alias("of_group"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("of_group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("of_group", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (
        placed.join(starts, (F.col(group) == F.col("of_group")) & (part == F.col("part")))
        .withColumn("at", F.col("at") + F.col("shift")).select(*placed.columns)
    )


def _names(steps: DataFrame, root: int, size: int) -> DataFrame:
    """``conv``, ``depth`` and ``node`` (the smallest conversation with an equal beginning) of all beginnings.

    ``steps`` has ``conv``, ``depth`` and a hash in two parts, ``x`` and ``y``,
    of every turn; no depth reaches ``size``, a power of two.
    """
    named = None
    half = size // 2
    while half:
        # Runs of ``half`` turns down to each cut that lies halfway between two earlier ones.
        cut = ((F.col("depth") - 1).cast("long") / half).cast("long") + 1
        runs = (
            steps.withColumn("cut", cut * half).where(cut % 2 == 1).groupBy("conv", "cut")
            .agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("n")).where(F.col("n") == half)
        )
        if named is None:
            runs = runs.withColumn("above", F.lit(root))
        else:
            above = named.select(F.col("conv").alias("of"), (F.col("depth") + half).alias("below"), F.col("node").alias("above"))
            runs = runs.join(above, (F.col("conv") == F.col("of")) & (F.col("cut") == F.col("below")), "left")
            runs = runs.withColumn("above", F.coalesce("above", F.lit(root)))
        runs = durable(runs.select("conv", "cut", "above", "x", "y"))
        # Kept apart from the join, which can then be split where very many conversations begin alike.
        first = durable(runs.groupBy("cut", "above", "x", "y").agg(F.min("conv").alias("node")))
        found = runs.join(first, ["cut", "above", "x", "y"]).select("conv", F.col("cut").alias("depth"), "node")
        named = durable(found if named is None else named.union(found))
        half //= 2
    return named


def _totals(nodes: DataFrame, names: DataFrame, size: int) -> DataFrame:
    """``nodes`` with ``leaves`` and ``saved`` summed over each node's subtree."""
    half = 1
    while half < size:
        block = (F.col("depth") / half).cast("long")
        # Roots of the trees below a cut; those with nothing to add are left out.
        cut = nodes.where((block % 2 == 1) & (F.col("depth") % half == 0)).select(
            F.col("node").alias("conv"), (block - 1).alias("block"), "leaves", "saved"
        )
        added = (
            names.withColumn("block", block).where("block % 2 = 0").join(cut, ["conv", "block"])
            .select("node", "depth", "leaves", "saved")
        )
        nodes = durable(
            nodes.union(added).groupBy("node", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        )
        half *= 2
    return nodes


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv`` of each ``node`` and ``depth``.

    Long lists are put in order and joined in many tasks; the last one only
    reads the joined texts one after the other.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (node, depth, int(part.iloc[0]), ",".join(map(str, part)))
                for (node, depth), convs in batch.groupby(["node", "depth"], sort=False)["conv"]
                for part in (convs.iloc[at : at + IDS_A_ROW] for at in range(0, len(convs), IDS_A_ROW))
            ]
            yield pd.DataFrame(rows, columns=["node", "depth", "first", "convs"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for node, depth, convs in zip(batch["node"], batch["depth"], batch["convs"], strict=True):
                if key == (node, depth):
                    state.update(b"," + convs.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (node, depth), hashlib.sha256(convs.encode())
            yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["node", "depth", "ends_sha256"])

    order = ["node", "depth", "conv"]
    joined = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        join, "node long, depth long, first long, convs string"
    )
    return joined.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInPandas(
        digest, "node long, depth long, ends_sha256 string"
    )


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations as a node, and what sharing it saves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    in order of ``turn``, NULL first, then of role and text; a NULL role or text
    is empty; equal rows are separate turns; rows with a NULL ``conv_id`` are
    left out. ``conversations`` may name more conversations by ``conv_id``,
    which have no turns.

    Returns ``conv_id`` (smallest member) and ``depth`` of each node,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (words that need not be
    read again, both over the whole subtree) and ``ends_sha256``, the digest of
    the comma-joined ids of members that end here. No conversation, no node.
    """
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    steps = durable(
        numbered(
            texts.withColumns({"words": F.regexp_count("text", F.lit(WORD)).cast("long"), "content": content}),
            "conv", "turn", "role", "text",
        ).select(
            "conv", F.col("at").alias("depth"), "words",
            F.xxhash64(F.lit(0), "at", "content").alias("x"), F.xxhash64(F.lit(1), "at", "content").alias("y"),
        )
    )
    lengths = steps.groupBy("conv").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"))
        lengths = lengths.union(more).groupBy("conv").agg(F.max("depth").alias("depth"))
    lengths = durable(lengths)
    root, deepest = lengths.agg(F.min("conv"), F.max("depth")).first()
    size = 1 << (deepest or 0).bit_length()
    names = lengths.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("node"))
    if size > 1:
        names = names.union(_names(steps, root, size))
    names = durable(names)

    worded = names.join(steps.select("conv", "depth", "words"), ["conv", "depth"], "left")
    nodes = durable(
        worded.groupBy("node", "depth")
        .agg(F.count("*").alias("n_convs"), F.coalesce(F.max("words"), F.lit(0)).alias("words"))
        .join(
            names.select(F.col("conv").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent")),
            ["node", "depth"], "left",
        )
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = durable(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]))
    own = nodes.select(
        "node", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    ends = names.join(lengths, ["conv", "depth"])
    return (
        nodes.join(_totals(own, names, size), ["node", "depth"]).join(_digests(ends), ["node", "depth"], "left")
        .select(
            F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
