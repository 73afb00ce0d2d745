"""Exact ranks and equal-count tiles without sorting a whole group in one task.

`Window.partitionBy(year).orderBy(x)` puts every row of a year in one task, so
its cost grows with the data. Here the rows are range-partitioned on
(group, order) into many tasks instead. Each task numbers its own rows, the
per-task counts (a table of partitions x groups, independent of row count)
give each task its offset, and offset + local number is the exact position.
Equal range keys always land in the same task, so ties are never split. The
numbered rows are checkpointed, so the counts and the rows agree on every
row's task even if a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countymart.session import checkpointed

_PART = "__range_part"
_LOCAL = "__local_rank"
_CNT = "__part_rows"
_OFF = "__part_offset"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranked(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    method: str = "row_number",
    out: str = "rank",
    group_size: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank within each `by` group, following `order`.

    method 'row_number' numbers rows consecutively (give `order` a total order
    to make it repeatable); 'rank' gives tied rows the same rank, one more than
    the number of rows strictly ahead. `group_size`, if given, names a column
    holding the row count of the group.
    """
    if method not in ("row_number", "rank"):
        raise ValueError(f"unknown rank method {method!r}")
    n = _partitions(df, partitions)
    by_cols = [F.col(c) for c in by]
    spread = df.repartitionByRange(n, *by_cols, *order).withColumn(_PART, F.spark_partition_id())
    local_fn = F.row_number() if method == "row_number" else F.rank()
    # Saved once: the per-task counts and the numbered rows must see the same
    # task of every row. Computing the range split twice could sample
    # different bounds, and a lost executor must not re-split the rows.
    local = checkpointed(spread.withColumn(_LOCAL, local_fn.over(Window.partitionBy(_PART, *by).orderBy(*order))))

    counts = local.groupBy(_PART, *by).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    if group_size:
        offsets = offsets.withColumn(group_size, F.sum(_CNT).over(Window.partitionBy(*by)))
    offsets = offsets.drop(_CNT)

    joined = local.join(offsets, [_PART, *by], "inner")
    return joined.withColumn(out, (F.col(_OFF) + F.col(_LOCAL)).cast("long")).drop(_PART, _LOCAL, _OFF)


def _div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs."""
    return ((a - a % b) / b).cast("long")


def tile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based `position` among `size` ordered rows.

    Tiles hold consecutive rows, their sizes differ by at most one and the
    larger ones come first, as `ntile` defines them.
    """
    k = F.lit(tiles).cast("long")
    p0 = (position - F.lit(1)).cast("long")
    size = size.cast("long")
    base = _div(size, k)
    rem = size % k
    big = rem * (base + 1)
    in_big = _div(p0, base + 1) + 1
    in_rest = rem + _div(p0 - big, F.greatest(base, F.lit(1).cast("long"))) + 1
    return F.when(p0 < big, in_big).otherwise(in_rest).cast("int")


def exact_ntile(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    tiles: int,
    out: str = "tile",
    partitions: int | None = None,
) -> DataFrame:
    """Cut each `by` group, ordered by `order`, into `tiles` equal-count tiles."""
    pos, size = "__tile_pos", "__tile_size"
    r = ranked(df, by, order, "row_number", pos, group_size=size, partitions=partitions)
    return r.withColumn(out, tile_of(F.col(pos), F.col(size), tiles)).drop(pos, size)
