"""Mixing a corpus to target weights over a tree of domains, languages and sources.

Only DataFrame functions are used. The token budget flows from the root to the
leaves. A node that cannot use its share, because its documents may be repeated
only so often, passes the rest to its siblings, by their weights; a node's
budget never exceeds what its leaves can hold, so a shortage reaches the
siblings of an ancestor only when its own siblings are full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.storage import durable

#: Exponent of the size by which nodes without a target weight are weighed.
TEMPER = 0.7
#: Parts of a leaf's random order; only the part with the cut is sorted.
SLICE_BITS = 10
UNNAMED = "unknown"
#: Trees with up to this many leaves are sent to every executor; larger ones are joined.
SMALL_TREE = 10_000


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, rounded up; 0 for a NULL or empty text."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
    total: float | None, epochs: int,
) -> DataFrame:
    """``leaves`` (level columns and ``tokens``) with the tokens to take in ``budget``.

    ``weights`` gives, for a level, the relative weights of its values; values
    it does not name weigh as much as the least named one. Levels without
    weights are weighed by their size to the power of ``TEMPER``. ``total``
    defaults to the size of the corpus.
    """
    weighed = leaves
    for depth, level in enumerate(levels, 1):
        inside = Window.partitionBy(*levels[:depth])
        size = F.sum("tokens").over(inside)
        if named := weights.get(level):
            table = F.create_map(*(F.lit(x) for item in named.items() for x in (item[0], float(item[1]))))
            weight = F.coalesce(table[F.col(level)], F.lit(float(min(named.values()))))
        else:
            weight = F.pow(size, F.lit(TEMPER))
        weighed = weighed.withColumn(f"_weight{depth}", weight)
    usable = F.expr(" and ".join(f"_weight{d} > 0" for d in range(1, len(levels) + 1)))
    weighed = weighed.withColumn("_room", F.when(usable, F.col("tokens") * epochs).otherwise(0).cast("double"))
    whole = leaves.agg(F.sum("tokens").cast("double").alias("_whole"))
    room = weighed.agg(F.sum("_room").alias("_all_room"))
    # Both are single rows.
    nodes = weighed.join(F.broadcast(whole.join(room)), how="left").withColumn(
        "_budget", F.least(F.lit(total).cast("double") if total is not None else F.col("_whole"), F.col("_all_room"))
    ).drop("_whole", "_all_room")
    for depth in range(1, len(levels) + 1):
        nodes = _share_out(nodes, list(levels[: depth - 1]), list(levels[:depth]), f"_weight{depth}")
    return nodes.select(*levels, "tokens", F.col("_budget").alias("budget"))


def _share_out(nodes: DataFrame, parent: list[str], child: list[str], weight: str) -> DataFrame:
    """Replaces each leaf's ``_budget``, that of its parent node, by that of its child node.

    Children fill up in order of room per weight; what the full ones leave is
    divided by weight among the others.
    """
    children = nodes.groupBy(*child).agg(
        F.sum("_room").alias("room"), F.first(weight).alias("weight"), F.first("_budget").alias("given")
    ).withColumn("full_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0))
    order = Window.partitionBy(*parent).orderBy("full_at", child[-1])
    ahead = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = children.withColumn("level", F.when(left > 0, (F.col("given") - ahead) / left))
    open_level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(Window.partitionBy(*parent))
    shares = leveled.select(
        *(F.col(c).alias(f"_{i}") for i, c in enumerate(child)),
        F.least("room", F.coalesce(F.col("weight") * open_level, "room")).alias("_share"),
    )
    same = [F.col(c) == F.col(f"_{i}") for i, c in enumerate(child)]
    return nodes.join(shares, same).withColumn("_budget", F.col("_share")).drop("_share", *(f"_{i}" for i in range(len(child))))


def _place(levels: Mapping[str, Column]) -> dict[str, Column]:
    """The level columns under names that no document column has."""
    return {f"_at_{name}": F.coalesce(column.cast("string"), F.lit(UNNAMED)) for name, column in levels.items()}


def add_copies(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    total: float | None = None, epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
    copies_col: str = "copies", tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with the number of times each document belongs in the mixture, 0 to ``epochs``.

    ``levels`` names the tree's levels from the root down, each with the column
    expression that places a document; NULL is the value ``unknown``. A leaf is
    used up as often as its budget allows; the rest comes from the start of a
    random order seeded by ``seed`` and the number of that epoch, up to the
    document that meets the budget. Rows with equal ids share one place in that
    order, as do all with a NULL id. Documents without tokens go with their
    leaf's order. An existing column ``copies_col`` is replaced. ``tokens`` has
    each document's size, if it is known; otherwise it is estimated.
    """
    size = estimated_tokens(F.col(text_col)) if tokens is None else F.coalesce(tokens, F.lit(0))
    apart = "_" * max(map(len, docs.columns))
    places = _place(levels)
    names = list(places)
    rows = durable(docs.select(F.col(id_col).alias("id"), *(c.alias(n) for n, c in places.items()), size.alias("n_tokens")))
    leaves = durable(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")))
    budgets = durable(
        leaf_budgets(leaves, names, {f"_at_{name}": w for name, w in weights.items()}, total, epochs)
        .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
        .select(*names, "whole", "rest")
    )
    drawn = rows.join(budgets.where("rest >= 0.5"), names).withColumn("draw", _draw("id", seed, "whole"))
    drawn = drawn.withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    sliced = drawn.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("size"), F.first("rest").alias("goal"))
    before = F.sum("size").over(Window.partitionBy(*names).orderBy("slice")) - F.col("size")
    cut_slice = sliced.withColumn("before", before).where("before < goal and before + size >= goal")
    taken = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("draw")) - F.col("n_tokens")
    cuts = (
        drawn.join(cut_slice.select(*names, "slice", "before", "goal"), [*names, "slice"])
        .withColumn("taken", taken).where("taken < goal").groupBy(*names).agg(F.max("draw").alias("cut"))
    )
    rule = durable(
        budgets.join(cuts, names, "left").select(*(F.col(n).alias(n + apart) for n in [*names, "whole", "cut"]))
    )
    if rule.count() <= SMALL_TREE:
        rule = F.broadcast(rule)
    whole, cut = "whole" + apart, "cut" + apart
    rest = F.coalesce((_draw(id_col, seed, whole) <= F.col(cut)).cast("int"), F.lit(0))
    kept = [c for c in docs.columns if c != copies_col]
    return (
        docs.join(rule, [column == F.col(name + apart) for name, column in places.items()])
        .select(*kept, (F.col(whole).cast("int") + rest).alias(copies_col))
    )


def _draw(id_col: str, seed: int, epoch: str) -> Column:
    return F.xxhash64(F.col(id_col), F.lit(seed), F.col(epoch))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as :func:`add_copies` says, columns unchanged."""
    copies = "_copies" + "_" * max(map(len, docs.columns))
    counted = add_copies(docs, levels, weights, copies_col=copies, **options)
    return counted.where(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))
    ).select(*docs.columns)
