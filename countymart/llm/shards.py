"""Sharding into contiguous parts of nearly equal size.

Texts fall into ordered atomic groups by a checksum, so equal texts share a group and
stay together. The smallest feasible shard capacity is found by binary search over the
group sizes, and the cuts follow from it. The number of groups is fixed, so what
reaches the driver does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countymart.operators.ranking import ranked

# Checksum groups; a shard of 40 holds about 1,600 of them.
GROUP_BITS = 16


def _fill(sizes: Sequence[int], capacity: float, shards: int) -> list[int] | None:
    """First group of each further shard if every shard is filled up to `capacity`; None if that takes too many."""
    cuts, held = [], 0
    for at, size in enumerate(sizes):
        if size > capacity:
            return None
        if held and held + size > capacity:
            cuts.append(at)
            held = 0
            if len(cuts) == shards:
                return None
        held += size
    return cuts


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which `shards` contiguous parts hold all groups."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), max(1, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if _fill(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """The first group of shard 1, 2, ...: no part exceeds the smallest capacity, and parts are as even as that allows.

    One group larger than an even share sets the capacity for all. So each part aims
    at an even share of what is left, and takes more only where the groups after it
    would not fit otherwise.
    """
    capacity = smallest_capacity(sizes, shards)
    sums = [0, *accumulate(sizes)]
    # latest[k]: the earliest group from which k parts within the capacity reach the end
    latest, end = [len(sizes)], len(sizes)
    for _ in range(shards):
        start = end
        while start and sums[end] - sums[start - 1] <= capacity:
            start -= 1
        latest.append(start)
        end = start
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        aim = sums[start] + (sums[-1] - sums[start]) / (left + 1)
        at = start
        while at < len(sizes) and sums[at + 1] - sums[start] <= capacity and (
            at < latest[left] or abs(sums[at + 1] - aim) <= abs(sums[at] - aim)
        ):
            at += 1
        cuts.append(at)
        start = at
    return cuts


def sharded(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Every document's `size`, `text_crc32`, `shard` (from 0) and `slot` in the shard (from 0, without gaps).

    The size is the text's UTF-8 bytes plus `overhead`; a NULL text counts as empty. A
    NULL key sorts first. Repeated rows get a slot each. An empty table gives no rows,
    and with fewer groups than shards some shards stay empty. Other columns of
    `documents` are not carried along.
    """
    sized = documents.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8")).alias("text_crc32"),
    )
    group = F.shiftright("text_crc32", 32 - GROUP_BITS)
    sizes = [0] * 2**GROUP_BITS
    for row in sized.groupBy(group.alias("at")).agg(F.sum("size").alias("size")).collect():
        sizes[row["at"]] = row["size"]
    shard = sum(((group >= cut).cast("int") for cut in cut_points(sizes, shards)), F.lit(0))
    numbered = ranked(sized.withColumn("shard", shard), ["shard"], [F.col("text_crc32"), F.col(key)], out="slot")
    return numbered.withColumn("slot", F.col("slot") - 1)
