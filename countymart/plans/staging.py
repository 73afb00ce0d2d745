"""Staging: clean two-party presidential votes and typed, sentinel-free demographics.

`stage_returns` turns landed return lines into one row per election year,
office, county code, state and party:

* only the newest snapshot file is used (a newer extract supersedes an older),
* statewide and other rollup lines, which carry no county code, are dropped,
* office, party, mode and state labels are trimmed and upper-cased, so label
  case and stray blanks never split or lose a group,
* the county code gets its leading zeros back (`1001` -> `'01001'`),
* a reported TOTAL line replaces its per-mode lines instead of being added to
  them, which would double the votes.

`stage_demographics` types one survey vintage, builds the five-character
county code from its two-digit state and three-digit county parts, sums the
four degree levels and turns negative suppression sentinels into NULL.

Both are lazy transformations; `publish_staging_views` registers them as views
that always reflect the raw tables they were built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countymart.functions import (
    composite_code,
    normalize_label,
    null_negative,
    row_sum,
    trim_text,
    zero_pad_code,
)
from countymart.operators.aggregates import collapse_prefer_total, greatest_value_rows
from countymart.plans.inputs import DEFAULT_VINTAGE, SQL_WHITESPACE, returns_table, survey_table

STAGED_RETURNS_COLUMNS = [
    "election_year",
    "office",
    "county_fips",
    "state_po",
    "county_name",
    "party",
    "candidate_votes",
]
STAGED_RETURNS_KEY = ["election_year", "office", "county_fips", "state_po", "party"]
TWO_PARTIES = ["DEMOCRAT", "REPUBLICAN"]
PRESIDENT = "US PRESIDENT"

STAGED_SURVEY_COLUMNS = [
    "county_fips",
    "geo_name",
    "total_population",
    "median_household_income",
    "median_age",
    "pop_25_plus",
    "pop_bachelors_plus",
    "pop_race_universe",
    "pop_white_nh",
    "pop_black_nh",
    "pop_hispanic",
]


def latest_snapshot(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Lines of the snapshot file whose name sorts last.

    Tables loaded from one file have no file column and pass through.
    """
    if file_col not in raw.columns:
        return raw
    return greatest_value_rows(raw, file_col)


def _check_code_type(raw: DataFrame, col: str) -> None:
    dtype = raw.schema[col].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        raise TypeError(f"{col} must be an integer or text code, not {dtype.simpleString()}")


def clean_return_lines(raw: DataFrame) -> DataFrame:
    """Newest-snapshot lines with a county code, labels normalised, code padded.

    Columns: election_year, office, party, vote_mode, state_po, county_name,
    candidate_votes, county_fips.
    """
    return clean_lines(latest_snapshot(raw))


def clean_lines(raw: DataFrame, *extra: str) -> DataFrame:
    """`clean_return_lines` for the lines as given, whatever their snapshot, with `extra` columns kept."""
    _check_code_type(raw, "county_fips")
    return (
        raw.where(F.col("county_fips").isNotNull())
        .select(
            F.col("year").cast("long").alias("election_year"),
            normalize_label("office").alias("office"),
            normalize_label("party").alias("party"),
            normalize_label("mode").alias("vote_mode"),
            normalize_label("state_po").alias("state_po"),
            trim_text("county_name").alias("county_name"),
            F.col("candidatevotes").cast("long").alias("candidate_votes"),
            zero_pad_code("county_fips", 5).alias("county_fips"),
            *extra,
        )
    )


def two_party_lines(lines: DataFrame) -> DataFrame:
    """The cleaned lines that count for the two parties' presidential votes."""
    return lines.where((F.col("office") == F.lit(PRESIDENT)) & F.col("party").isin(TWO_PARTIES))


def stage_returns(raw: DataFrame) -> DataFrame:
    """Two-party presidential votes per year, office, county, state and party."""
    lines = two_party_lines(clean_return_lines(raw))
    collapsed = collapse_prefer_total(
        lines,
        STAGED_RETURNS_KEY,
        mode="vote_mode",
        value="candidate_votes",
        out="candidate_votes",
        extra={"county_name": F.min("county_name")},
    )
    return collapsed.select(*STAGED_RETURNS_COLUMNS)


def stage_demographics(survey: DataFrame, vintage: int | None = DEFAULT_VINTAGE) -> DataFrame:
    """Typed demographics of one vintage; nothing filtered or deduplicated.

    Population, income and age become NULL when negative; counts and
    universes are kept as they are, even when negative.
    """
    rows = survey
    if vintage is not None and "vintage" in survey.columns:
        rows = survey.where(F.col("vintage") == F.lit(vintage))
    return rows.select(*_typed_demographics())


def stage_demographic_vintages(survey: DataFrame) -> DataFrame:
    """Typed demographics of every vintage, each row tagged with its `census_vintage`."""
    return survey.select(*_typed_demographics(), F.col("vintage").cast("long").alias("census_vintage"))


def _typed_demographics() -> list:
    def long_(c: str):
        return F.col(c).cast("long")

    return [
        composite_code(("state", 2), ("county", 3)).alias("county_fips"),
        F.col("name").alias("geo_name"),
        null_negative(long_("b01003_001e")).alias("total_population"),
        null_negative(long_("b19013_001e")).alias("median_household_income"),
        null_negative(F.col("b01002_001e").cast("double")).alias("median_age"),
        long_("b15003_001e").alias("pop_25_plus"),
        row_sum([long_(f"b15003_0{i}e") for i in (22, 23, 24, 25)]).alias("pop_bachelors_plus"),
        long_("b03002_001e").alias("pop_race_universe"),
        long_("b03002_003e").alias("pop_white_nh"),
        long_("b03002_004e").alias("pop_black_nh"),
        long_("b03002_012e").alias("pop_hispanic"),
    ]


RAW_RETURNS_VIEW = "raw_county_returns"
RAW_SURVEY_VIEW = "raw_survey"
STAGED_RETURNS_VIEW = "stg_returns"
STAGED_SURVEY_VIEW = "stg_demographics"


def publish_staging_views(
    spark: SparkSession, raw_returns: DataFrame, raw_survey: DataFrame, vintage: int = DEFAULT_VINTAGE
) -> None:
    """Register the raw tables and the staging views built on them.

    Call again after every load: a view captures the files of the table it
    was made from, so re-registering is what keeps the views current.
    """
    raw_returns.createOrReplaceTempView(RAW_RETURNS_VIEW)
    raw_survey.createOrReplaceTempView(RAW_SURVEY_VIEW)
    stage_returns(spark.table(RAW_RETURNS_VIEW)).createOrReplaceTempView(STAGED_RETURNS_VIEW)
    stage_demographics(spark.table(RAW_SURVEY_VIEW), vintage).createOrReplaceTempView(STAGED_SURVEY_VIEW)


def returns_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged returns over the landed returns table, read through its view."""
    publish_staging_views(spark, returns_table(spark, folder), survey_table(spark, folder))
    return spark.table(STAGED_RETURNS_VIEW)


def demographics_staging(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    """Staged demographics of one vintage, read through its view."""
    publish_staging_views(spark, returns_table(spark, folder), survey_table(spark, folder), vintage)
    return spark.table(STAGED_SURVEY_VIEW)


# The same results stated as DuckDB SQL over the landed tables, for tests ----

STAGED_RETURNS_SQL = f"""
WITH raw AS (
    SELECT * FROM county_returns
    WHERE source_file = (SELECT max(source_file) FROM county_returns)
), src AS (
    SELECT CAST(year AS BIGINT) AS election_year,
           upper(trim(office, {SQL_WHITESPACE})) AS office,
           upper(trim(party, {SQL_WHITESPACE})) AS party,
           upper(trim(mode, {SQL_WHITESPACE})) AS vote_mode,
           upper(trim(state_po, {SQL_WHITESPACE})) AS state_po,
           trim(county_name, {SQL_WHITESPACE}) AS county_name,
           CAST(candidatevotes AS BIGINT) AS candidate_votes,
           lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips
    FROM raw
    WHERE county_fips IS NOT NULL
)
SELECT election_year, office, county_fips, state_po, min(county_name) AS county_name, party,
       CAST(CASE WHEN count(*) FILTER (WHERE vote_mode = 'TOTAL') > 0
                 THEN sum(CASE WHEN vote_mode = 'TOTAL' THEN candidate_votes ELSE 0 END)
                 ELSE sum(candidate_votes) END AS BIGINT) AS candidate_votes
FROM src
WHERE office = 'US PRESIDENT' AND party IN ('DEMOCRAT', 'REPUBLICAN')
GROUP BY election_year, office, county_fips, state_po, party
"""

_DEMOGRAPHIC_COLUMNS_SQL = """lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS county_fips,
       name AS geo_name,
       CASE WHEN b01003_001e < 0 THEN NULL ELSE CAST(b01003_001e AS BIGINT) END AS total_population,
       CASE WHEN b19013_001e < 0 THEN NULL ELSE CAST(b19013_001e AS BIGINT) END AS median_household_income,
       CASE WHEN b01002_001e < 0 THEN NULL ELSE CAST(b01002_001e AS DOUBLE) END AS median_age,
       CAST(b15003_001e AS BIGINT) AS pop_25_plus,
       CAST(b15003_022e AS BIGINT) + CAST(b15003_023e AS BIGINT)
         + CAST(b15003_024e AS BIGINT) + CAST(b15003_025e AS BIGINT) AS pop_bachelors_plus,
       CAST(b03002_001e AS BIGINT) AS pop_race_universe,
       CAST(b03002_003e AS BIGINT) AS pop_white_nh,
       CAST(b03002_004e AS BIGINT) AS pop_black_nh,
       CAST(b03002_012e AS BIGINT) AS pop_hispanic"""

STAGED_DEMOGRAPHICS_SQL = f"""
SELECT {_DEMOGRAPHIC_COLUMNS_SQL}
FROM acs_county
WHERE vintage = 2023
"""

STAGED_DEMOGRAPHIC_VINTAGES_SQL = f"""
SELECT {_DEMOGRAPHIC_COLUMNS_SQL},
       CAST(vintage AS BIGINT) AS census_vintage
FROM acs_county
"""
