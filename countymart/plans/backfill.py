"""Corrections of any election year, brought into the mart without rebuilding it.

The incremental merge starts at the newest election, so a snapshot that corrects an older one
doesn't reach the mart that way. Here the tallies of the two newest snapshots are compared, and
only counties whose votes differ are computed and replaced. All other rows keep their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.functions import surrogate_key
from countymart.operators.aggregates import collapse_prefer_total
from countymart.operators.merge import sync_schema
from countymart.plans.incremental import adopted_prior_mart
from countymart.plans.inputs import DEFAULT_VINTAGE, returns_table, survey_table
from countymart.plans.mart import MART_KEY, MART_SQL, build_mart
from countymart.plans.revisions import EACH_SNAPSHOT_SQL
from countymart.plans.staging import STAGED_RETURNS_COLUMNS, STAGED_RETURNS_KEY, clean_lines, stage_demographics, two_party_lines
from countymart.session import checkpointed
from countymart.sources.tables import ManagedTable


def newest_two_snapshots(raw: DataFrame) -> DataFrame:
    """Staged returns of the two newest snapshots, each by itself, with `is_new`. Both come from one pass over the lines."""
    files = raw.select("source_file").distinct().orderBy(F.desc("source_file")).limit(2)
    names = [row["source_file"] for row in files.collect()]
    lines = two_party_lines(clean_lines(raw.where(F.col("source_file").isin(names)), "source_file"))
    staged = collapse_prefer_total(
        lines, [*STAGED_RETURNS_KEY, "source_file"], "vote_mode", "candidate_votes", "candidate_votes", extra={"county_name": F.min("county_name")}
    )
    return staged.select(*STAGED_RETURNS_COLUMNS, (F.col("source_file") == names[0] if names else F.lit(True)).alias("is_new"))


def amended_keys(staged: DataFrame) -> DataFrame:
    """The mart keys whose tallies differ between the two snapshots, or which only one of them has."""
    tally = F.struct("state_po", "party", "candidate_votes")
    sides = [F.sort_array(F.collect_set(F.when(side, tally))).alias(name) for name, side in (("new", F.col("is_new")), ("old", ~F.col("is_new")))]
    keyed = staged.withColumn(MART_KEY, surrogate_key(["county_fips", "election_year", "office"]))
    return keyed.groupBy(MART_KEY).agg(*sides).where(~F.col("new").eqNullSafe(F.col("old"))).select(MART_KEY)


def backfill_amended(raw_returns: DataFrame, demographics: DataFrame, target: ManagedTable) -> DataFrame:
    """Replace the amended keys' rows in `target` by those of the newest snapshot; returns the table.

    A key that the mart no longer has is gone. The new version is written in full before it
    replaces the old one, so a run that fails changes nothing.
    """
    staged = checkpointed(newest_two_snapshots(raw_returns))
    amended = checkpointed(amended_keys(staged))
    current = target.read()
    key = surrogate_key(["county_fips", "election_year", "office"])
    changed = staged.where("is_new").withColumn(MART_KEY, key).join(amended, MART_KEY, "left_semi").select(*STAGED_RETURNS_COLUMNS)
    fresh = build_mart(changed, demographics)
    if current is not None:
        fresh = sync_schema(current, fresh.schema).join(amended, MART_KEY, "left_anti").select(*fresh.columns).unionByName(fresh)
    target.replace(fresh)
    return target.read()


def amended_tallies_backfill(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    target = adopted_prior_mart(spark, folder, "amended_backfill")
    return backfill_amended(returns_table(spark, folder), stage_demographics(survey_table(spark, folder), vintage), target)


# The same result stated as DuckDB SQL over the landed tables, for tests.
AMENDED_BACKFILL_SQL = f"""
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY source_file DESC) AS age FROM county_returns GROUP BY source_file),
t AS (SELECT county_fips || '-' || election_year || '-' || office AS key, age, state_po, party, candidate_votes FROM ({EACH_SNAPSHOT_SQL}) JOIN f USING (source_file) WHERE age <= 2),
d AS ((SELECT * EXCLUDE age FROM t WHERE age = 1 EXCEPT SELECT * EXCLUDE age FROM t WHERE age = 2)
      UNION ALL (SELECT * EXCLUDE age FROM t WHERE age = 2 EXCEPT SELECT * EXCLUDE age FROM t WHERE age = 1)),
n AS ({MART_SQL})
SELECT * FROM n WHERE county_year_office_key IN (SELECT key FROM d)
UNION ALL BY NAME
SELECT * EXCLUDE census_vintage FROM prior_mart WHERE county_year_office_key NOT IN (SELECT key FROM d WHERE key IS NOT NULL)
"""
