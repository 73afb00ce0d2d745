"""Mixing sources to target weights within a token budget.

The weights form a tree, for example domain, language, source. The budget runs down the
tree by weight. A branch that lacks text takes all it has; its siblings share the
shortage, and only what the whole family cannot supply goes up to the next level. Each
leaf then gives whole epochs and the first part of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countymart.session import checkpointed

# Pieces of each leaf's seeded order. Only the piece in which the budget ends is sorted.
PIECES = 4096

# Up to so many leaves, their limits go to all tasks instead of the texts being shuffled by leaf.
BROADCAST_LEAVES = 100_000


def word_count(text: Column) -> Column:
    """White-space separated words; a NULL text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")), F.lit(0)).cast("long")


def _shared(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """`children` (weight, supply, budget of the parent) with the own `share` of the budget.

    Shares follow the weights up to each supply. Ordered by supply per weight, the
    children that run short come first, so running sums tell where the rest level out.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    line = family.orderBy("__ratio", "__name").rowsBetween(Window.unboundedPreceding, -1)
    rest = family.orderBy("__ratio", "__name").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.col("__before")) / F.col("__weights")
    return (
        children.withColumn("__ratio", F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(0))
        .withColumn("__before", F.coalesce(F.sum("supply").over(line), F.lit(0)))
        .withColumn("__weights", F.sum("weight").over(rest))
        .withColumn("__level", F.when((F.col("__weights") > 0) & (level < F.col("__ratio")), F.struct("__ratio", "__name", level.alias("level"))))
        .withColumn("__level", F.min("__level").over(family)["level"])
        .withColumn("share", F.least("supply", F.coalesce(F.col("__level") * F.col("weight"), F.col("supply"))))
        .drop("__ratio", "__before", "__weights", "__level", "__name")
    )


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float, epochs: int = 1
) -> DataFrame:
    """Tokens to take from each leaf of the tree.

    `supply` has the text columns `levels`, without NULLs, and `tokens`, one row for each leaf. `weights`
    maps a path from the root, such as ("web",) or ("web", "en"), to its weight among
    its siblings; a path without an entry weighs 1. No leaf gives more than `epochs`
    times its tokens, and a leaf with a weight of 0 on its path gives none.
    """
    known = [F.struct(F.lit("\x1f".join(map(str, k))).alias("path"), F.lit(float(v)).alias("weight")) for k, v in weights.items()]
    table = F.map_from_entries(F.array(*known)) if known else None
    path = lambda depth: F.concat_ws("\x1f", *levels[:depth])
    weight = lambda depth: F.coalesce(F.element_at(table, path(depth)), F.lit(1.0)) if known else F.lit(1.0)
    # A branch can only spend what its leaves may give.
    open_path = F.least(F.lit(1.0), *[weight(depth) for depth in range(1, len(levels) + 1)]) > 0
    tree = supply.withColumn("__own", F.when(open_path, F.col("tokens") * F.lit(epochs)).otherwise(0))
    budgets = None
    for depth in range(1, len(levels) + 1):
        nodes = tree.groupBy(*levels[:depth]).agg(F.sum("__own").cast("double").alias("supply")).withColumn("__name", path(depth))
        nodes = nodes.withColumn("weight", weight(depth))
        above = levels[: depth - 1]
        nodes = nodes.join(budgets, above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        budgets = _shared(nodes, above).select(*levels[:depth], F.col("share").alias("budget"))
    return budgets


def mixed(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    share: float,
    epochs: int = 1,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents of the mixture, with `epoch` (from 1): one row for each time a document is read.

    The mixture holds `share` of all words of `documents`, or less if the leaves with a
    weight have less. A leaf's last epoch ends with the last document that fits whole.
    Documents that repeat a key stand at one place in the order and come or go together.
    A NULL in a level is a branch of its own; NULL and empty texts have no words and come
    with their place in the order. A column `epoch` of the input is replaced.
    """
    names = list(levels)
    at = lambda epoch: F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(seed), epoch)
    leaf = {f"__{n}": F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()}
    marked = [f"__{n}" for n in names]
    narrow = checkpointed(documents.select(F.col(key), *[c.alias(n) for n, c in leaf.items()], word_count(F.col(text)).alias("__tokens")))
    supply = narrow.groupBy(*marked).agg(F.sum("__tokens").alias("tokens"))
    total = narrow.agg(F.sum("__tokens")).first()[0] or 0
    plan = leaf_budgets(supply, marked, weights, total * share, epochs).join(supply, marked)
    plan = checkpointed(
        plan.withColumn("__full", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int"))
        .withColumn("__rest", F.floor(F.col("budget") - F.col("__full") * F.col("tokens") + 1e-6).cast("long"))
        .select(*marked, "__full", "__rest")
    )
    # The running sum over a leaf's seeded order: sums of pieces first, single documents only where the budget ends.
    placed = narrow.join(plan, marked).withColumn("__at", at(F.col("__full"))).withColumn("__piece", F.shiftright("__at", 52))
    line = Window.partitionBy(*marked).orderBy("__piece")
    pieces = (
        placed.groupBy(*marked, "__piece", "__rest")
        .agg(F.sum("__tokens").alias("held"))
        .withColumn("before", F.sum("held").over(line) - F.col("held"))
        .filter((F.col("before") <= F.col("__rest")) & (F.col("before") + F.col("held") > F.col("__rest")))
        .select(*marked, "__piece", "before")
    )
    inside = Window.partitionBy(*marked).orderBy("__at").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.join(pieces, [*marked, "__piece"])
        .withColumn("through", F.col("before") + F.sum("__tokens").over(inside))
        .filter(F.col("through") > F.col("__rest"))
        .groupBy(*marked)
        .agg(F.min("__at").alias("__end"))
    )
    limits = checkpointed(plan.join(ends, marked, "left"))
    if limits.count() <= BROADCAST_LEAVES:
        limits = F.broadcast(limits)
    taken = F.col("__full") + ((F.col("__rest") > 0) & (F.col("__end").isNull() | (at(F.col("__full")) < F.col("__end")))).cast("int")
    return (
        documents.drop("epoch").withColumns(leaf).join(limits, marked)
        .withColumn("epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(1), taken))))
        .drop(*marked, "__full", "__rest", "__end")
    )
