"""As-of matching: tag each row with the latest other-side time at or before its own.

Spark has no as-of join. A range join (`right.t <= left.t`) followed by a
maximum would pair every left row with every right time of its key, so the
match is a single sorted pass instead: the left rows and the distinct right
times of each key are unioned, sorted by time (right rows first on a tie, so
an equal time matches) and the last right time seen is carried forward with
`last(..., ignorenulls)` over a running frame. The caller then attaches the
right rows with an equi-join on (key, matched time).

The window groups by key, so the left side should already be at a grain
where a key holds a bounded number of rows (for example after aggregation).
For raw rows, match their distinct (key, time) pairs and join back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_match(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    out: str,
    inner: bool = False,
) -> DataFrame:
    """Every `left` row with `out`, the greatest `right_on` <= `left_on` among right rows of the same `by`.

    `out` is NULL when the key has no right time at or before the row's time.
    With `inner`, rows whose key has no right row at all are dropped, as an
    inner join on `by` would drop them. NULL times and NULL keys never match.
    """
    keys = list(by)
    right_type = right.schema[right_on].dataType
    times = (
        right.select(*keys, F.col(right_on).cast("long").alias("_t"))
        .where(F.col("_t").isNotNull() & reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .distinct()
        .select(*keys, "_t", F.lit(0).alias("_side"), F.col("_t").alias("_v"))
    )
    rows = left.select(
        "*", F.col(left_on).cast("long").alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_v")
    )
    stacked = rows.unionByName(times, allowMissingColumns=True)
    running = Window.partitionBy(*keys).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stacked.withColumn(out, F.last("_v", ignorenulls=True).over(running).cast(right_type))
    if inner:
        matched = matched.withColumn("_any", F.min("_side").over(Window.partitionBy(*keys))).where(F.col("_any") == 0)
    return matched.where(F.col("_side") == 1).select(*left.columns, out)
