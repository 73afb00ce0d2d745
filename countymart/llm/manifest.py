"""A hash tree over a dataset's rows, and proofs that a row is part of it.

The rows of each part of the dataset (say, each language) are the leaves of a tree. Every
two neighbours are hashed into a node, up to one node for the part, and the parts' nodes
in the same way into one for the whole dataset. Nodes are stored with the siblings they
meet on the way to an ancestor some levels up. A recursive query climbs along these links
from each leaf to the root, collects the siblings and hashes the leaf with them again. If
the result is not the root, the row isn't what it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countymart.operators.ranking import ranked
from countymart.session import checkpointed

# Levels from one stored node to the next: at most 2 ** LEVELS hashes are built into a subtree at once.
LEVELS = 8


@dataclass(frozen=True)
class Manifest:
    """A built tree. `leaves` holds the rows and `nodes` the inner nodes, both with the link upwards and the siblings on the way.

    `parts` has the hash of each `part`, and `root` is that of the whole, None without rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root: str | None


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, in lower-case hexadecimal digits."""
    return F.sha2(F.encode(text, "utf-8"), 256)


def record(values: Sequence[Column]) -> Column:
    """One text for a row's values that no other row gives: each as its size in bytes, a colon and itself, NULL as a dash."""
    texts = [v.cast("string") for v in values]
    return F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def _subtree(digests: Column, height: Column) -> Column:
    """All levels of a subtree from its leaves, `height` more above them. A last node without a neighbour is hashed alone."""

    def above(level: Column) -> Column:
        firsts = F.transform(level, lambda first, at: F.when(at % 2 == 0, F.concat(first, F.coalesce(F.get(level, at + 1), F.lit("")))))
        return F.transform(F.filter(firsts, lambda pair: pair.isNotNull()), digest)

    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(digests), lambda built, _: F.concat(built, F.array(above(F.element_at(built, -1)))))


def _siblings(levels: Column, leaf: Column) -> Column:
    """The siblings that a leaf meets on its way up the subtree: on each level the hash before and after it, '' where none is."""

    def beside(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", leaf, height)
        before = F.when(at % 2 == 1, F.get(level, at - 1)).otherwise("")
        after = F.when(at % 2 == 0, F.get(level, at + 1))
        return F.struct(before.alias("before"), F.coalesce(after, F.lit("")).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _node(step: int, at: Column) -> Column:
    """The name of an inner node: its part, how many links it stands above the leaves, and its place there."""
    return F.struct("part", F.lit(step).alias("step"), at.cast("long").alias("at"))


def _built(leaves: DataFrame, top: Column) -> tuple[list[DataFrame], DataFrame]:
    """The trees over `leaves` (part, place, of, digest, row): the linked rows, leaves first, and the hash of each part.

    `of` is the number of the part's leaves. The last link of each part leads to `top`.
    """
    linked, parts, more = [], None, True
    while more:
        high = F.col("of") > 2**LEVELS
        groups = leaves.groupBy("part", "of", F.shiftright("place", LEVELS).alias("at"))
        held = groups.agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("held"))
        height = F.when(high, LEVELS).when(F.col("of") > 1, F.length(F.bin(F.col("of") - 1))).otherwise(0)
        levels = _subtree(F.col("held.digest"), height)
        grown = checkpointed(held.select("*", high.alias("high"), F.when(high, _node(len(linked) + 1, F.col("at"))).otherwise(top).alias("up"), levels.alias("levels")))
        rows = F.transform("held", lambda leaf, at: F.struct(leaf["row"].alias("row"), leaf["digest"].alias("digest"), _siblings(F.col("levels"), at).alias("path")))
        linked.append(grown.select("part", "up", F.inline(rows)))
        tops = grown.select("part", "of", "at", "high", F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        done = tops.filter("NOT high").select("part", "digest")
        parts = done if parts is None else parts.unionByName(done)
        leaves = tops.filter("high").select(
            "part", F.col("at").alias("place"), F.ceil(F.col("of") / 2**LEVELS).alias("of"), "digest", _node(len(linked), F.col("at")).alias("row")
        )
        more = not leaves.isEmpty()
    return linked, parts


def build(rows: DataFrame, part: str, order: Sequence[str], leaf: Column) -> Manifest:
    """The hash tree of `rows`, whose hashes are `leaf`. The rows of each `part` stand by `order`, the parts by name, NULL first.

    Rows that agree in `order` stand by their hash, so equal tables have equal trees. An
    empty table has no root. The columns of `rows` are stored with the leaves.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    named = rows.select(name.alias("part"), leaf.alias("digest"), F.struct(*rows.columns).alias("row"))
    placed = ranked(named, ["part"], [*(F.col(f"row.{c}").asc_nulls_first() for c in order), F.col("digest")], out="place", group_size="of")
    head = _node(-1, F.lit(0))
    (leaves, *nodes), parts = _built(placed.withColumn("place", F.col("place") - 1), head)
    parts = checkpointed(parts)
    # No part has this name: theirs are empty or begin with an equals sign.
    heads = parts.select(F.lit("all").alias("part"), F.col("part").alias("name"), "digest", head.alias("row"))
    heads = ranked(heads, ["part"], [F.col("name")], out="place", group_size="of")
    above, root = _built(heads.withColumn("place", F.col("place") - 1), F.lit(None).cast("struct<part:string,step:int,at:bigint>"))
    inner = reduce(DataFrame.unionByName, [*nodes, *above]).select(F.col("row").alias("node"), "up", "path")
    found = root.first()
    return Manifest(leaves, inner, parts, found and found["digest"])


# One step up a path of siblings: the hash at its end, and the siblings on it.
_FOLDED = "aggregate(path, {hash}, (hash, beside) -> sha2(beside.before || hash || beside.after, 256))"
_PASSED = "unhex(array_join(transform(path, beside -> beside.before || beside.after), ''))"

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT part, row, digest, up AS node, {_FOLDED.format(hash="claimed")} AS folded, {_PASSED} AS siblings
    FROM {{claims}}
    UNION ALL
    SELECT part, row, digest, up, {_FOLDED.format(hash="folded")}, siblings || {_PASSED}
    FROM climb JOIN {{nodes}} USING (node)
)
SELECT part, row, digest, folded, lower(hex(siblings)) AS siblings FROM climb WHERE node IS NULL LIMIT ALL
"""


def proved(manifest: Manifest, claimed: Column) -> DataFrame:
    """Each row of the manifest with its proof, checked against the hash `claimed` for it.

    Adds `leaf`, the hash in the tree, `subroot`, that of its part, `siblings`, the hashes
    it met on the way up, `folded_root`, what `claimed` comes to with them, and `verified`,
    whether that is the root. `claimed` may use the rows' columns; where it is NULL, the
    hash in the tree is checked.
    """
    spark = manifest.leaves.sparkSession
    linked = manifest.leaves.select(*(F.col(c).alias(f"__{c}") for c in manifest.leaves.columns), "row.*")
    claims = linked.select(*(F.col(f"__{c}").alias(c) for c in manifest.leaves.columns), F.coalesce(claimed, "__digest").alias("claimed"))
    climbed = spark.sql(CLIMB, claims=claims, nodes=manifest.nodes)
    subroots = manifest.parts.withColumnRenamed("digest", "subroot")
    checked = climbed.join(subroots, "part").withColumn("verified", F.col("folded") == F.lit(manifest.root))
    return checked.select("row.*", F.col("digest").alias("leaf"), "subroot", "siblings", F.col("folded").alias("folded_root"), "verified")
