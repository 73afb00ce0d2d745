"""Which sets of columns identify a row, and which determine another column.

A set X determines column c if rows that agree on X also agree on c. To find every minimal X,
the search keeps the smallest sets that nothing has refuted yet and looks for rows that refute
them. Two rows that agree on some columns and differ in others refute larger sets too. Refuted sets
grow by a column and are checked next, until all that are left have held on all rows.

Most sets fall on a small part of the rows already, chosen so that rows with equal values stay
together. On all rows, sets with few different values are grouped before the shuffle. The others are
checked many at a time: rows that agree on a column come to the same task, which compares them for every
set with that column. So the rows are shuffled once for a few shared columns and not once for each set.

The driver holds sets of columns only. How many there are depends on the columns, not on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.session import checkpointed

Columns = frozenset[int]

# Stands for all columns together: what determines them is a key.
WHOLE_ROW = "*"

# Sets with at most so many combinations of values are grouped before the shuffle.
FEW_GROUPS = 10_000
# Rows that one task compares, about, and rows for each column in the part searched first.
TASK_ROWS = 400_000
FIRST_ROWS = 20_000

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffled rows of each query as soon as it ends, so that those of many queries don't fill the disks."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def _places(bits: int) -> Columns:
    return frozenset(place for place in range(bits.bit_length()) if bits >> place & 1)


def _agreeing_in_groups(rows: DataFrame, sets: Iterable[Columns]) -> set[Columns]:
    """The columns constant in each group of different rows that agree on one of `sets`.

    Groups are reduced before the shuffle, so a frequent value doesn't fill one task.
    """
    names = rows.columns
    constant = F.lit(0).cast("long")
    for name in names:
        constant += F.when(F.min(name) == F.max(name), F.lit(1 << int(name[1:]))).otherwise(0)
    everything = sum(1 << int(name[1:]) for name in names)
    chosen_columns = [[F.col(f"c{place}") for place in sorted(chosen)] for chosen in sets]
    groups = rows.groupingSets(chosen_columns, *names).agg(constant.alias("constant"))
    return {_places(row[0]) for row in groups.select("constant").where(F.col("constant") < everything).distinct().collect()}


def _agreeing_neighbours(rows: DataFrame, sets: list[Columns], shared: int, tasks: int) -> set[Columns]:
    """The columns in which two different rows agree, for rows that agree on one of `sets`, all of which have column `shared`.

    Of each group, sorted in any order, only neighbours are compared: if a column varies in the group, two of them differ in it.
    """
    places = [int(name[1:]) for name in rows.columns]
    everything = sum(1 << place for place in places)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        values = {place: table[f"c{place}"].to_numpy().view(np.uint64) for place in places}
        found: set[int] = set()
        for chosen in sets:
            mixed = np.zeros(table.num_rows, np.uint64)
            for place in chosen:
                mixed = (mixed ^ values[place]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            order = np.argsort(mixed)
            mixed = mixed[order]
            equal = np.flatnonzero(mixed[1:] == mixed[:-1])
            one, other = order[equal], order[equal + 1]
            agree = np.zeros(len(equal), np.int64)
            for place, column in values.items():
                agree |= (column[one] == column[other]).astype(np.int64) << place
            found.update(np.unique(agree).tolist())
        yield pa.RecordBatch.from_pydict({"agree": pa.array(sorted(found - {everything}), pa.int64())})

    found = rows.repartition(tasks, f"c{shared}").mapInArrow(compare, "agree long").distinct().collect()
    return {_places(row["agree"]) for row in found}


def _after_refuting(minimal: list[Columns], constant: Columns, free: Columns) -> list[Columns]:
    """`minimal` without the sets inside `constant`; each of those grows by one of the `free` columns instead."""
    kept = [chosen for chosen in minimal if not chosen <= constant]
    if len(kept) == len(minimal):
        return minimal
    grown = {chosen | {place} for chosen in minimal if chosen <= constant for place in free}
    return kept + [chosen for chosen in grown if not any(other < chosen for other in grown) and not any(other <= chosen for other in kept)]


def _shared_columns(sets: set[Columns], sizes: list[int], tasks: int) -> dict[int | None, list[Columns]]:
    """`sets` by a column that all of them have and that spreads rows over the tasks; under None those to group before the shuffle."""
    spreading = [place for place, size in enumerate(sizes) if size >= 10 * tasks]
    left = {chosen for chosen in sets if math.prod(sizes[place] for place in chosen) > FEW_GROUPS and chosen & set(spreading)}
    dealt: dict[int | None, list[Columns]] = {None: list(sets - left)} if sets - left else {}
    while left:
        shared = max(spreading, key=lambda place: (sum(place in chosen for chosen in left), sizes[place]))
        dealt[shared] = [chosen for chosen in left if shared in chosen]
        left -= set(dealt[shared])
    return dealt


def minimal_determinants(table: DataFrame) -> list[tuple[list[str], str]]:
    """(columns, what they determine) for every minimal key and every minimal set that determines one more column.

    For a key, the second value is `*`. NULL equals NULL, and repeated rows count once. The empty
    set determines a constant column, and it is the key of a table with one row. An empty table has no
    result. At most 62 columns are possible. Texts are compared by 64-bit hashes; other values of up to 8 bytes
    each have a hash of their own.
    """
    names = table.columns
    if len(names) > 62:
        raise ValueError(f"{len(names)} columns; at most 62 are possible")
    hashed = table.toDF(*(f"c{place}" for place in range(len(names))))
    rows = hashed.select(*(F.xxhash64(name).alias(name) for name in hashed.columns))
    count, *sizes = rows.agg(F.count("*"), *(F.approx_count_distinct(name) for name in rows.columns)).first()
    if not count:
        return []
    everything = frozenset(range(len(names)))
    minimal = {target: [frozenset()] for target in [*everything, WHOLE_ROW]}
    least_tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(rows: DataFrame, count: int) -> None:
        """Refute and grow sets until all have held on `rows`."""
        tasks = max(least_tasks, count // TASK_ROWS)
        held: set[tuple[Columns, int | str]] = set()
        while claims := {(chosen, target) for target, sets in minimal.items() for chosen in sets} - held:
            for shared, sets in _shared_columns({chosen for chosen, _ in claims}, sizes, least_tasks).items():
                targets = {target for chosen, target in claims if chosen in sets}
                used = everything if WHOLE_ROW in targets else frozenset().union(targets, *sets)
                part = rows.select(*(f"c{place}" for place in sorted(used)))
                found = _agreeing_in_groups(part, sets) if shared is None else _agreeing_neighbours(part, sets, shared, tasks)
                for agree in sorted(found, key=len, reverse=True):
                    for target in [*(used - agree), WHOLE_ROW]:
                        minimal[target] = _after_refuting(minimal[target], agree, everything - agree - {target})
            held |= claims

    if every := count // FIRST_ROWS:
        spreading = [f"c{place}" for place, size in enumerate(sizes) if size >= max(least_tasks, every)]
        together = " OR ".join(f"pmod({name}, {every}) = 0" for name in spreading)
        if together:
            search(checkpointed(rows.where(together)), FIRST_ROWS)
    with _shuffles_removed(table.sparkSession):
        search(rows, count)
    return [
        ([names[place] for place in chosen], WHOLE_ROW if target == WHOLE_ROW else names[target])
        for target, sets in minimal.items()
        for chosen in sets
    ]
