"""Comparisons of whole return lines: equal lines meet in one shuffle and aren't gathered before it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from countymart.plans.profiles import SNAPSHOT_LINE, compare_snapshots, repeated_rows

NUMBERS = ("year", "county_fips", "candidatevotes")


def steps_before_shuffle(df: DataFrame) -> str:
    """The physical plan below its only shuffle of whole rows."""
    _, below = df._jdf.queryExecution().executedPlan().toString().rsplit("REPARTITION_BY_NUM", 1)
    return below


def test_repeated_rows_are_shuffled_once(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a"), (2, "a"), (2, "a")], "n long, t string")
    found = repeated_rows(rows)
    assert {tuple(row) for row in found.collect()} == {(1, None, 2), (2, "a", 3)}
    below = steps_before_shuffle(found)
    assert "Aggregate" not in below and "Exchange" not in below


def test_snapshot_lines_are_not_gathered_before_the_shuffle(spark):
    columns = ", ".join(f"{name} {'long' if name in NUMBERS else 'string'}" for name in [*SNAPSHOT_LINE, "source_file"])
    line = {name: 2024 if name == "year" else None for name in SNAPSHOT_LINE}
    votes = [("a.csv", 5), ("a.csv", 5), ("b.csv", 5), ("b.csv", 7)]
    rows = [tuple((line | {"candidatevotes": n}).values()) + (name,) for name, n in votes]
    found = compare_snapshots(spark.createDataFrame(rows, columns))
    assert [tuple(row) for row in found.collect()] == [(2024, 2, 2, 1, 1, 10, 12, True)]
    assert "Aggregate" not in steps_before_shuffle(found)
