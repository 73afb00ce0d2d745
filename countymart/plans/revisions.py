"""How reported votes changed from one returns snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countymart.operators.aggregates import collapse_prefer_total
from countymart.plans.inputs import returns_table
from countymart.plans.staging import STAGED_RETURNS_KEY, STAGED_RETURNS_SQL, clean_lines, two_party_lines


def tally_versions(raw: DataFrame) -> DataFrame:
    """Every version of each two-party tally, with the snapshot release dates between which it held.

    A version is a run of successive snapshots that hold the tally with the same votes. One that
    reaches the last snapshot has no `valid_to`. A snapshot without the tally ends its run.
    """
    by_name = Window.orderBy("source_file")
    # One row for each snapshot file, so a single task can number them.
    snapshots = raw.groupBy("source_file").agg(F.max("version").alias("released")).select(
        "*", F.row_number().over(by_name).alias("place"), F.lead("released").over(by_name).alias("replaced")
    )
    tallies = collapse_prefer_total(
        two_party_lines(clean_lines(raw, "source_file")),
        [*STAGED_RETURNS_KEY, "source_file"],
        mode="vote_mode",
        value="candidate_votes",
        out="candidate_votes",
    )
    in_order = Window.partitionBy(*STAGED_RETURNS_KEY).orderBy("place")
    goes_on = (F.lag("place").over(in_order) == F.col("place") - 1) & F.col("candidate_votes").eqNullSafe(
        F.lag("candidate_votes").over(in_order)
    )
    runs = (
        tallies.join(snapshots, "source_file")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order))
    )
    return runs.groupBy(*STAGED_RETURNS_KEY, "candidate_votes", "run").agg(
        F.min("source_file").alias("first_file"),
        F.min_by("released", "place").alias("valid_from"),
        F.max_by("replaced", "place").alias("valid_to"),
    ).drop("run")


def tally_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return tally_versions(returns_table(spark, folder))


# The same result stated as DuckDB SQL over the landed tables, for tests. Runs are told by
# the difference between a snapshot's place among all and among those with the same votes.
EACH_SNAPSHOT_SQL = (
    STAGED_RETURNS_SQL.replace("WHERE source_file = (SELECT max(source_file) FROM county_returns)", "")
    .replace("SELECT CAST(year AS BIGINT)", "SELECT source_file, CAST(year AS BIGINT)")
    .replace("SELECT election_year, office,", "SELECT source_file, election_year, office,")
    .replace("GROUP BY election_year,", "GROUP BY source_file, election_year,")
)

TALLY_HISTORY_SQL = f"""
WITH f AS (
    SELECT source_file, max(version) AS released, row_number() OVER (ORDER BY source_file) AS place,
           lead(max(version)) OVER (ORDER BY source_file) AS replaced
    FROM county_returns GROUP BY source_file
), t AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY election_year, office, county_fips, state_po, party, candidate_votes ORDER BY place) AS run
    FROM ({EACH_SNAPSHOT_SQL}) JOIN f USING (source_file)
)
SELECT election_year, office, county_fips, state_po, party, candidate_votes, min(source_file) AS first_file,
       arg_min(released, place) AS valid_from, arg_max_null(replaced, place) AS valid_to
FROM t GROUP BY election_year, office, county_fips, state_po, party, candidate_votes, run
"""
