"""Small hand-made inputs with known answers.

Every county, name and number here is made up for the tests.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

RETURNS_DDL = (
    "year long, state_po string, county_name string, county_fips long, office string, "
    "party string, mode string, candidatevotes long"
)

# A few return lines: mixed-case labels with blanks, TOTAL beside modes, NULL
# votes, a NULL mode, an orphan county and a statewide rollup line.
GOLDEN_RETURNS = [
    (2020, "aa", " Alder ", 1001, " us president ", "democrat", "total", 40),
    (2020, "AA", "Alder", 1001, "US PRESIDENT", "REPUBLICAN", "TOTAL", 60),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "TOTAL", 50),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "ABSENTEE", 20),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "ELECTION DAY", 30),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "REPUBLICAN", "ABSENTEE", 50),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "REPUBLICAN", "ELECTION DAY", 100),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "REPUBLICAN", "PROVISIONAL", None),
    (2024, "AA", "Alder", 1001, "US PRESIDENT", "GREEN", "TOTAL", 7),
    (2024, "AA", "Alder", 1001, "US SENATE", "DEMOCRAT", "TOTAL", 999),
    (2024, "BB", "Birch", 12005, "US PRESIDENT", "DEMOCRAT", None, 80),
    (2024, "CC", "Cedar", 9001, "US PRESIDENT", "DEMOCRAT", "TOTAL", 11),
    (2024, "CC", "Cedar", 9001, "US PRESIDENT", "REPUBLICAN", "TOTAL", 12),
    (2024, "AA", "Statewide", None, "US PRESIDENT", "DEMOCRAT", "TOTAL", 5),
]

SURVEY_DDL = (
    "name string, b01003_001e long, b19013_001e long, b01002_001e double, b15003_001e long, "
    "b15003_022e long, b15003_023e long, b15003_024e long, b15003_025e long, b03002_001e long, "
    "b03002_003e long, b03002_004e long, b03002_012e long, state long, county long, vintage long"
)

# Three made-up survey rows: a sentinel income, a zero 25+ universe and a NULL
# degree count.
GOLDEN_SURVEY = [
    ("Alder County, Aa", 1000, 50000, 40.5, 800, 120, 50, 20, 10, 1000, 600, 200, 100, 1, 1, 2023),
    ("Birch County, Bb", 200, -666666666, 19.0, 0, 0, 0, 0, 0, 200, 50, 50, 100, 12, 5, 2023),
    ("Peña County, Dd", 500, 70000, 35.0, 400, 40, None, 5, 5, 500, 100, 25, 350, 35, 13, 2023),
]


def returns_rows() -> list[list]:
    return [list(r) for r in GOLDEN_RETURNS]


def survey_rows() -> list[list]:
    return [list(r) for r in GOLDEN_SURVEY]


def returns_df(spark: SparkSession, rows: list | None = None) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in (rows if rows is not None else returns_rows())], RETURNS_DDL)


def survey_df(spark: SparkSession, rows: list | None = None) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in (rows if rows is not None else survey_rows())], SURVEY_DDL)


def edit(rows: list, match, **changes) -> list:
    """Copy of `rows` with `changes` applied to rows where `match(row)` holds."""
    cols = ["year", "state_po", "county_name", "county_fips", "office", "party", "mode", "candidatevotes"]
    out = copy.deepcopy(rows)
    for r in out:
        if match(r):
            for k, v in changes.items():
                r[cols.index(k)] = v
    return out
