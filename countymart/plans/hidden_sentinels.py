"""Codes for missing survey values that aren't negative, such as 999999999.

Cleaning turns negative values into NULL. A code above 0 would pass into every average. It
gives itself away by being far larger than the column's usual values and by standing in
several counties at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.operators.ranking import ranked
from countymart.plans.inputs import survey_table
from countymart.plans.survey import ESTIMATE_COLUMNS

# A suspect exceeds the median of the column's distinct values so many times, and stands in at
# least so many counties and one in so many of those with a value.
TIMES_MEDIAN, LEAST_COUNTIES, ONE_IN = 100, 2, 1000


def hidden_sentinels(survey: DataFrame) -> DataFrame:
    """(vintage, column_name, value, counties) for every suspect value above 0; copies of a county's row count once.

    The median comes from exact ranks of the distinct values, spread over many tasks.
    """
    column = ["vintage", "column_name"]
    rows = survey.dropDuplicates(["state", "county", "vintage"]).select("vintage", *(F.col(c).cast("double").alias(c) for c in ESTIMATE_COLUMNS))
    held = rows.unpivot("vintage", ESTIMATE_COLUMNS, "column_name", "value").where("value > 0")
    counts = held.groupBy(*column, "value").agg(F.count("*").alias("counties"))
    placed = ranked(counts, column, [F.col("value")], out="place", group_size="distinct_values")
    usual = placed.groupBy(*column).agg(
        F.max(F.when(F.col("place") == F.floor((F.col("distinct_values") + 1) / 2), F.col("value"))).alias("median"),
        F.sum("counties").alias("all_counties"),
    )
    suspect = (F.col("value") > TIMES_MEDIAN * F.col("median")) & (F.col("counties") >= F.greatest(F.lit(LEAST_COUNTIES), F.col("all_counties") / ONE_IN))
    return placed.join(usual, column).where(suspect).select(*column, "value", "counties")


def hidden_sentinel_scan(spark: SparkSession, folder: str) -> DataFrame:
    return hidden_sentinels(survey_table(spark, folder))


# The same result stated as DuckDB SQL over `acs_county`, for tests.
HIDDEN_SENTINELS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM acs_county),
v AS ({' UNION ALL '.join(f"SELECT vintage, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM r WHERE {c} > 0" for c in ESTIMATE_COLUMNS)}),
c AS (SELECT vintage, column_name, value, count(*) AS counties FROM v GROUP BY ALL),
m AS (SELECT vintage, column_name, quantile_disc(value, 0.5) AS median, sum(counties) AS total FROM c GROUP BY ALL)
SELECT vintage, column_name, value, counties FROM c JOIN m USING (vintage, column_name)
WHERE value > 100 * median AND counties >= 2 AND counties * 1000 >= total
"""
