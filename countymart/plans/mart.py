"""The two-party mart: county votes side by side with survey demographics.

One row per county code, election year, office and state: Democratic and
Republican votes, their sum and the Democratic share, joined to the county's
demographics and ratios (degree holders per adult 25+, and three groups per
race-and-ethnicity universe; fractions, not percentages).

Plan: the party pivot is one aggregate on already-collapsed rows, done before
the join, so the join sees one row per county-year-office. The join is
a plain inner equi-join with no hint: Spark broadcasts the demographics only
while their size is under `spark.sql.autoBroadcastJoinThreshold` (and AQE
re-checks it at run time); a larger survey falls back to a sort-merge join.
Unmatched counties vanish here; the relationship check reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.functions import safe_divide, surrogate_key, two_party_share
from countymart.operators.aggregates import pivot_conditional
from countymart.operators.asof import asof_match
from countymart.plans.inputs import DEFAULT_VINTAGE, returns_table, survey_table
from countymart.plans.staging import (
    STAGED_DEMOGRAPHIC_VINTAGES_SQL,
    STAGED_DEMOGRAPHICS_SQL,
    STAGED_RETURNS_SQL,
    stage_demographic_vintages,
    stage_demographics,
    stage_returns,
)

MART_KEY = "county_year_office_key"
MART_GRAIN = ["county_fips", "election_year", "office", "state_po"]
MART_COLUMNS = [
    "county_year_office_key",
    "county_fips",
    "election_year",
    "office",
    "state_po",
    "county_name",
    "dem_votes",
    "rep_votes",
    "two_party_votes",
    "dem_two_party_share",
    "census_geo_name",
    "total_population",
    "median_household_income",
    "median_age",
    "pct_bachelors_plus",
    "pct_white_nh",
    "pct_black_nh",
    "pct_hispanic",
]


def party_votes(staged_returns: DataFrame) -> DataFrame:
    """Democratic and Republican votes side by side per county-year-office-state.

    The staged rows are clustered by county code first: that one shuffle
    serves both this pivot (its keys include the code) and a sort-merge join
    on the code, should the demographics be too large to broadcast. Staged
    rows are already collapsed (a few per county and year), so no county can
    skew it.
    """
    return pivot_conditional(
        staged_returns.repartition("county_fips"),
        MART_GRAIN,
        category="party",
        columns={"DEMOCRAT": "dem_votes", "REPUBLICAN": "rep_votes"},
        value="candidate_votes",
        extra={"county_name": F.min("county_name")},
    )


def demographic_ratios(staged_demographics: DataFrame, *extra: str) -> DataFrame:
    """The mart's survey columns: levels as staged, group counts as fractions of their universe."""
    return staged_demographics.select(
        "county_fips",
        *extra,
        F.col("geo_name").alias("census_geo_name"),
        "total_population",
        "median_household_income",
        "median_age",
        safe_divide("pop_bachelors_plus", "pop_25_plus").alias("pct_bachelors_plus"),
        safe_divide("pop_white_nh", "pop_race_universe").alias("pct_white_nh"),
        safe_divide("pop_black_nh", "pop_race_universe").alias("pct_black_nh"),
        safe_divide("pop_hispanic", "pop_race_universe").alias("pct_hispanic"),
    )


def select_mart_columns(joined: DataFrame, *extra: str) -> DataFrame:
    """Key, votes and share columns of the mart over votes joined to survey columns."""
    return joined.select(
        surrogate_key(["county_fips", "election_year", "office"]).alias(MART_KEY),
        "county_fips",
        "election_year",
        "office",
        "state_po",
        "county_name",
        "dem_votes",
        "rep_votes",
        (F.col("dem_votes") + F.col("rep_votes")).alias("two_party_votes"),
        two_party_share("dem_votes", "rep_votes").alias("dem_two_party_share"),
        "census_geo_name",
        "total_population",
        "median_household_income",
        "median_age",
        "pct_bachelors_plus",
        "pct_white_nh",
        "pct_black_nh",
        "pct_hispanic",
        *extra,
    )


def build_mart(staged_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """The 18-column mart from staged returns and staged demographics."""
    joined = party_votes(staged_returns).join(demographic_ratios(staged_demographics), "county_fips", "inner")
    return select_mart_columns(joined)


def build_vintage_matched_mart(staged_returns: DataFrame, staged_vintages: DataFrame) -> DataFrame:
    """The mart with each election year joined to the newest survey vintage at or before it.

    `staged_vintages` holds every vintage (`stage_demographic_vintages`). A
    county with no dated survey row is dropped, as in the mart; a county-year
    older than the county's first vintage is kept with NULL survey columns
    and a NULL `census_vintage`. The as-of match runs on the pivoted votes
    (a few rows per county and year, already clustered by county), so the
    raw lines are read once; an equi-join on (county, vintage) then attaches
    the survey columns.
    """
    votes = asof_match(
        party_votes(staged_returns),
        staged_vintages,
        ["county_fips"],
        "election_year",
        "census_vintage",
        "census_vintage",
        inner=True,
    )
    survey = demographic_ratios(staged_vintages, "census_vintage")
    joined = votes.join(survey, ["county_fips", "census_vintage"], "left")
    return select_mart_columns(joined, "census_vintage")


def mart_from_tables(raw_returns: DataFrame, survey: DataFrame, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    return build_mart(stage_returns(raw_returns), stage_demographics(survey, vintage))


def two_party_demographics_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart over the landed returns and the 2023 survey vintage."""
    return mart_from_tables(returns_table(spark, folder), survey_table(spark, folder))


def vintage_matched_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with every election year joined to the survey vintage in force at the time."""
    staged = stage_returns(returns_table(spark, folder))
    return build_vintage_matched_mart(staged, stage_demographic_vintages(survey_table(spark, folder)))


# The same results stated as DuckDB SQL over the landed tables, for tests ----

MART_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
c AS ({STAGED_DEMOGRAPHICS_SQL}),
v AS (
    SELECT county_fips, election_year, office, state_po, min(county_name) AS county_name,
           CAST(sum(CASE WHEN party = 'DEMOCRAT' THEN candidate_votes ELSE 0 END) AS BIGINT) AS dem_votes,
           CAST(sum(CASE WHEN party = 'REPUBLICAN' THEN candidate_votes ELSE 0 END) AS BIGINT) AS rep_votes
    FROM s
    GROUP BY county_fips, election_year, office, state_po
)
SELECT v.county_fips || '-' || CAST(v.election_year AS VARCHAR) || '-' || v.office AS county_year_office_key,
       v.county_fips, v.election_year, v.office, v.state_po, v.county_name,
       v.dem_votes, v.rep_votes,
       v.dem_votes + v.rep_votes AS two_party_votes,
       CAST(v.dem_votes AS DOUBLE) / NULLIF(v.dem_votes + v.rep_votes, 0) AS dem_two_party_share,
       c.geo_name AS census_geo_name, c.total_population, c.median_household_income, c.median_age,
       CAST(c.pop_bachelors_plus AS DOUBLE) / NULLIF(c.pop_25_plus, 0) AS pct_bachelors_plus,
       CAST(c.pop_white_nh AS DOUBLE) / NULLIF(c.pop_race_universe, 0) AS pct_white_nh,
       CAST(c.pop_black_nh AS DOUBLE) / NULLIF(c.pop_race_universe, 0) AS pct_black_nh,
       CAST(c.pop_hispanic AS DOUBLE) / NULLIF(c.pop_race_universe, 0) AS pct_hispanic
FROM v JOIN c ON v.county_fips = c.county_fips
"""

# Democratic and Republican votes per county-year-office-state over staged rows `s`.
PARTY_VOTES_SQL = """
    SELECT county_fips, election_year, office, state_po, min(county_name) AS county_name,
           CAST(sum(CASE WHEN party = 'DEMOCRAT' THEN candidate_votes ELSE 0 END) AS BIGINT) AS dem_votes,
           CAST(sum(CASE WHEN party = 'REPUBLICAN' THEN candidate_votes ELSE 0 END) AS BIGINT) AS rep_votes
    FROM s
    GROUP BY county_fips, election_year, office, state_po
"""

# Every vintage is staged; DuckDB's ASOF JOIN picks the newest at or before each year.
VINTAGE_MATCHED_MART_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
d AS ({STAGED_DEMOGRAPHIC_VINTAGES_SQL}),
v AS ({PARTY_VOTES_SQL}),
dv AS (SELECT DISTINCT county_fips, census_vintage FROM d WHERE census_vintage IS NOT NULL),
k AS (SELECT DISTINCT county_fips, election_year FROM v WHERE county_fips IN (SELECT county_fips FROM dv)),
m AS (
    SELECT k.county_fips, k.election_year, dv.census_vintage
    FROM k ASOF LEFT JOIN dv ON k.county_fips = dv.county_fips AND k.election_year >= dv.census_vintage
)
SELECT v.county_fips || '-' || CAST(v.election_year AS VARCHAR) || '-' || v.office AS county_year_office_key,
       v.county_fips, v.election_year, v.office, v.state_po, v.county_name,
       v.dem_votes, v.rep_votes,
       v.dem_votes + v.rep_votes AS two_party_votes,
       CAST(v.dem_votes AS DOUBLE) / NULLIF(v.dem_votes + v.rep_votes, 0) AS dem_two_party_share,
       d.geo_name AS census_geo_name, d.total_population, d.median_household_income, d.median_age,
       CAST(d.pop_bachelors_plus AS DOUBLE) / NULLIF(d.pop_25_plus, 0) AS pct_bachelors_plus,
       CAST(d.pop_white_nh AS DOUBLE) / NULLIF(d.pop_race_universe, 0) AS pct_white_nh,
       CAST(d.pop_black_nh AS DOUBLE) / NULLIF(d.pop_race_universe, 0) AS pct_black_nh,
       CAST(d.pop_hispanic AS DOUBLE) / NULLIF(d.pop_race_universe, 0) AS pct_hispanic,
       m.census_vintage
FROM v JOIN m ON v.county_fips = m.county_fips AND v.election_year = m.election_year
LEFT JOIN d ON d.county_fips = m.county_fips AND d.census_vintage = m.census_vintage
"""
