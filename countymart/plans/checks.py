"""The data-quality gate around the join, and the reports built on it.

Seven checks run on the staged inputs and six on the mart. The one that
matters most is the cross-match check: staged return rows whose county code
has no survey row would silently vanish in the mart's inner join, so they are
counted, graded (warn above 0, error above 1000) and kept as an audit table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.operators.quality import (
    Severity,
    accepted_values_failures,
    frame_count,
    grade,
    known_counts,
    relationship_failures,
    row_check_counts,
    union_all,
    unique_failures,
)
from countymart.plans.incremental import INCREMENTAL_MERGE_SQL, mart_incremental_merge
from countymart.plans.inputs import DEFAULT_VINTAGE, SQL_WHITESPACE, returns_table, survey_table
from countymart.plans.mart import MART_SQL, build_mart
from countymart.functions import trim_text
from countymart.plans.staging import (
    STAGED_DEMOGRAPHIC_VINTAGES_SQL,
    STAGED_DEMOGRAPHICS_SQL,
    STAGED_RETURNS_SQL,
    TWO_PARTIES,
    clean_return_lines,
    stage_demographic_vintages,
    stage_demographics,
    stage_returns,
)
from countymart.session import checkpointed, work_root
from countymart.sources.tables import ManagedTable

ORPHAN_CHECK = "returns_fips_in_census"
STAGING_SEVERITIES = {ORPHAN_CHECK: Severity("error", warn_above=0, error_above=1000)}
STAGING_CHECKS = [
    "returns_fips_not_null",
    ORPHAN_CHECK,
    "returns_year_not_null",
    "returns_party_accepted",
    "census_fips_not_null",
    "census_fips_unique",
    "census_no_sentinels",
]
MART_CHECKS = [
    "mart_key_not_null",
    "mart_key_unique",
    "mart_fips_not_null",
    "mart_year_not_null",
    "mart_population_not_null",
    "mart_share_in_range",
]


def orphan_returns(staged_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """Staged return rows whose non-NULL county code has no survey match."""
    return relationship_failures(staged_returns, "county_fips", staged_demographics, "county_fips")


def staging_report(
    staged_returns: DataFrame, staged_demographics: DataFrame, orphans: DataFrame | None = None
) -> DataFrame:
    """(check_name, failures, status) for the seven staging checks.

    `orphans`, when given, is the stored audit table; counting it avoids
    redoing the anti join.
    """
    s, c = staged_returns, staged_demographics
    if orphans is None:
        orphans = orphan_returns(s, c)
    counts = union_all(
        [
            row_check_counts(
                s,
                {
                    "returns_fips_not_null": F.col("county_fips").isNull(),
                    "returns_year_not_null": F.col("election_year").isNull(),
                },
            ),
            frame_count(ORPHAN_CHECK, orphans),
            frame_count("returns_party_accepted", accepted_values_failures(s, "party", TWO_PARTIES)),
            row_check_counts(
                c,
                {
                    "census_fips_not_null": F.col("county_fips").isNull(),
                    "census_no_sentinels": F.expr(IMPOSSIBLE_ESTIMATE),
                },
            ),
            frame_count("census_fips_unique", unique_failures(c, "county_fips")),
        ]
    )
    return grade(counts, STAGING_SEVERITIES)


def share_out_of_range(mart: DataFrame, col: str = "dem_two_party_share") -> DataFrame:
    """Mart rows whose share is NULL, below 0 or above 1, with their vote columns."""
    share = F.col(col)
    return mart.where(share.isNull() | (share < 0) | (share > 1)).select(
        "county_year_office_key", "dem_votes", "rep_votes", "two_party_votes", col
    )


IMPOSSIBLE_ESTIMATE = "median_household_income <= 0 OR median_age <= 0 OR total_population < 0"


def sentinel_failures(staged_vintages: DataFrame) -> DataFrame:
    """Staged survey rows still holding a sentinel-like value (NULL passes)."""
    return staged_vintages.where(IMPOSSIBLE_ESTIMATE).select(
        F.col("census_vintage").alias("vintage"),
        "county_fips",
        "geo_name",
        "total_population",
        "median_household_income",
        "median_age",
    )


# Rows of the mart that fail a check, as SQL predicates.
MART_ROW_FAILURES = {
    "mart_key_not_null": "county_year_office_key IS NULL",
    "mart_fips_not_null": "county_fips IS NULL",
    "mart_year_not_null": "election_year IS NULL",
    "mart_population_not_null": "total_population IS NULL",
    "mart_share_in_range": "dem_two_party_share IS NULL OR dem_two_party_share < 0 OR dem_two_party_share > 1",
}


def mart_report(mart: DataFrame, counted: Mapping[str, int] | None = None) -> DataFrame:
    """(check_name, failures, status) for the six mart checks; any failure errors.

    `counted` gives the failures of the row checks if they are known from the write. Then
    only the key column is read, for the uniqueness check.
    """
    if counted is None:
        rows = row_check_counts(mart, {name: F.expr(failure) for name, failure in MART_ROW_FAILURES.items()})
    else:
        rows = known_counts(mart.sparkSession, {name: counted.get(name, 0) for name in MART_ROW_FAILURES})
    return grade(rows.unionByName(frame_count("mart_key_unique", unique_failures(mart, "county_year_office_key"))))


# Jobs over a folder of landed tables ------------------------------------------


def _staged(spark: SparkSession, folder: str, reused: bool = False) -> tuple[DataFrame, DataFrame]:
    """Staged returns and demographics; `reused` checkpoints them first.

    Several checks read the staged rows, each pruning different columns, so
    Spark cannot share one scan between them. Checkpointing the small staged
    tables once means the raw lines are read and aggregated a single time,
    and the lineage is cut there.
    """
    s, c = stage_returns(returns_table(spark, folder)), stage_demographics(survey_table(spark, folder))
    if reused:
        return checkpointed(s), checkpointed(c)
    return s, c


def _orphan_audit(spark: SparkSession) -> ManagedTable:
    """The audit table at its fixed place in the shared work folder; each run replaces its rows."""
    return ManagedTable(spark, f"{work_root(spark)}/countymart/audits/orphan_returns_audit")


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the staging checks and store the orphan rows as an audit table."""
    s, c = _staged(spark, folder, reused=True)
    audit = _orphan_audit(spark)
    audit.replace(orphan_returns(s, c))
    return staging_report(s, c, audit.read())


def orphan_returns_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The stored audit table of staged rows that fail the cross-match check."""
    s, c = _staged(spark, folder)
    audit = _orphan_audit(spark)
    audit.replace(orphan_returns(s, c))
    return audit.read()


def summarize_orphans(orphans: DataFrame) -> DataFrame:
    """Audit rows rolled up by unmatched code: rows, distinct years, first and last year."""
    return orphans.groupBy("county_fips").agg(
        F.min("state_po").alias("state_po"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct("election_year").alias("years"),
        F.min("election_year").alias("first_year"),
        F.max("election_year").alias("last_year"),
    )


def orphan_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_orphans(orphan_returns_audit(spark, folder))


def share_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the merged mart that fail the share check, kept older years included."""
    return share_out_of_range(mart_incremental_merge(spark, folder))


def sentinel_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned survey rows of every vintage that would fail the sentinel check."""
    return sentinel_failures(stage_demographic_vintages(survey_table(spark, folder)))


def diagnose_orphans(orphans: DataFrame, raw_returns: DataFrame, staged_vintages: DataFrame, vintage: int) -> DataFrame:
    """Why each orphan code has no row in the survey of `vintage`.

    'retired' if an earlier vintage has the code (`last_vintage`), 'recoded' if a county of the
    same state goes by one of the code's names now (`same_name_codes`), else 'never_in_survey'.
    """
    codes = orphans.select("county_fips").distinct()
    earlier = staged_vintages.where(F.col("census_vintage") < vintage).groupBy("county_fips").agg(
        F.max("census_vintage").alias("last_vintage")
    )
    state = F.substring("county_fips", 1, 2)
    names = (
        clean_return_lines(raw_returns).where("county_name <> ''").join(codes, "county_fips", "left_semi")
        .select("county_fips", state.alias("state"), F.upper("county_name").alias("name")).distinct()
    )
    places = staged_vintages.where(F.col("census_vintage") == vintage).select(
        F.col("county_fips").alias("now"), state.alias("state"), F.upper(trim_text("geo_name")).alias("place")
    )
    renamed = names.join(places, "state").where(F.col("place").startswith(F.col("name"))).groupBy("county_fips").agg(
        F.array_sort(F.collect_set("now")).alias("same_name_codes")
    )
    found = F.coalesce("same_name_codes", F.array().cast("array<string>"))
    return codes.join(earlier, "county_fips", "left").join(renamed, "county_fips", "left").select(
        "county_fips",
        "last_vintage",
        found.alias("same_name_codes"),
        F.when(F.col("last_vintage").isNotNull(), "retired").when(F.size(found) > 0, "recoded")
        .otherwise("never_in_survey").alias("diagnosis"),
    )


def orphan_code_diagnosis(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    vintages = stage_demographic_vintages(survey_table(spark, folder))
    return diagnose_orphans(orphan_returns_audit(spark, folder), returns_table(spark, folder), vintages, vintage)


def mart_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    s, c = _staged(spark, folder)
    return mart_report(checkpointed(build_mart(s, c)))


def _with_match_flag(staged_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """Staged rows plus `matched`: whether the code has a survey row."""
    codes = staged_demographics.select("county_fips").distinct().withColumn("matched", F.lit(True))
    return staged_returns.join(codes, "county_fips", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def join_loss(staged_returns: DataFrame, staged_demographics: DataFrame, mart: DataFrame) -> DataFrame:
    """Per election year: staged votes, rows and votes lost in the join, mart votes."""
    flagged = _with_match_flag(staged_returns, staged_demographics)
    zero = F.lit(0).cast("long")
    staged = flagged.groupBy("election_year").agg(
        F.coalesce(F.sum("candidate_votes"), zero).alias("staged_votes"),
        F.count_if(~F.col("matched")).cast("long").alias("lost_rows"),
        F.coalesce(F.sum(F.when(~F.col("matched"), F.col("candidate_votes"))), zero).alias("lost_votes"),
    )
    marted = mart.groupBy("election_year").agg(F.sum("two_party_votes").alias("mart_votes"))
    return staged.join(marted, "election_year", "left").select(
        "election_year", "staged_votes", "lost_rows", "lost_votes", F.coalesce("mart_votes", zero).alias("mart_votes")
    )


def join_loss_by_year(spark: SparkSession, folder: str) -> DataFrame:
    s, c = _staged(spark, folder, reused=True)
    return join_loss(s, c, build_mart(s, c))


def match_coverage(staged_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """Per state: distinct codes, matched codes, orphan codes and orphan rows."""
    flagged = _with_match_flag(staged_returns, staged_demographics)
    out = flagged.groupBy("state_po").agg(
        F.count_distinct("county_fips").alias("return_codes"),
        F.count_distinct(F.when(F.col("matched"), F.col("county_fips"))).alias("matched_codes"),
        F.count_if(~F.col("matched")).cast("long").alias("orphan_rows"),
    )
    return out.select(
        "state_po",
        "return_codes",
        "matched_codes",
        (F.col("return_codes") - F.col("matched_codes")).alias("orphan_codes"),
        "orphan_rows",
    )


def state_match_coverage(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    s = stage_returns(returns_table(spark, folder))
    return match_coverage(s, stage_demographics(survey_table(spark, folder), vintage))


def state_conflicts(staged_returns: DataFrame) -> DataFrame:
    """Codes staged under more than one state in a year (NULL counts as a state).

    Such a code gives the mart two rows with the same key. `states` is sorted
    by byte order with NULL last.
    """
    pairs = staged_returns.select("county_fips", "election_year", "state_po").distinct()
    g = pairs.groupBy("county_fips", "election_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("state_po")).alias("known"),
        F.max(F.col("state_po").isNull()).alias("has_null"),
    )
    states = F.when(F.col("has_null"), F.concat("known", F.array(F.lit(None).cast("string")))).otherwise(
        F.col("known")
    )
    return g.where(F.col("n") > 1).select("county_fips", "election_year", states.alias("states"))


def state_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return state_conflicts(stage_returns(returns_table(spark, folder)))


def name_mismatches(raw_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """(code, returns name, survey name) where the survey name does not start with the
    returns name, ignoring case and outer blanks: a sign the code matched the wrong place."""
    names = clean_return_lines(raw_returns).select("county_fips", "county_name").distinct()
    places = staged_demographics.select("county_fips", "geo_name").distinct()
    joined = names.join(places, "county_fips", "inner")
    agrees = F.upper(trim_text("geo_name")).startswith(F.upper(F.col("county_name")))
    return joined.where(~agrees).select("county_fips", "county_name", "geo_name")


def false_match_suspects(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    return name_mismatches(returns_table(spark, folder), stage_demographics(survey_table(spark, folder), vintage))


def padding_effect(raw_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """Orphan rows and codes of the cross-match check with and without code padding.

    Without padding, `1001` stays `'1001'` and misses the survey's `'01001'`;
    the unpadded variant shows how much of the gate's margin the repair buys.
    """
    padded = stage_returns(raw_returns)
    unpadded = stage_returns(raw_returns.withColumn("county_fips", F.col("county_fips").cast("string"))).withColumn(
        "county_fips", F.regexp_replace("county_fips", "^0+", "")
    )
    severity = STAGING_SEVERITIES[ORPHAN_CHECK]
    rows = []
    for variant, staged in (("padded", padded), ("unpadded", unpadded)):
        o = orphan_returns(staged, staged_demographics)
        rows.append(
            o.agg(
                F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("county_fips").alias("orphan_codes")
            ).select(F.lit(variant).alias("variant"), "orphan_rows", "orphan_codes")
        )
    return union_all(rows).withColumn("status", severity.status(F.col("orphan_rows")))


def padding_impact(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    return padding_effect(returns_table(spark, folder), stage_demographics(survey_table(spark, folder), vintage))


# The same results stated as DuckDB SQL over the landed tables, for tests ----

_STAGED = f"WITH s AS ({STAGED_RETURNS_SQL}), c AS ({STAGED_DEMOGRAPHICS_SQL})"

ORPHAN_RETURNS_SQL = f"""{_STAGED}
SELECT * FROM s
WHERE county_fips IS NOT NULL
  AND county_fips NOT IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL)
"""

ORPHAN_KEY_SUMMARY_SQL = f"""
WITH o AS ({ORPHAN_RETURNS_SQL})
SELECT county_fips, min(state_po) AS state_po, count(*) AS orphan_rows,
       count(DISTINCT election_year) AS years, min(election_year) AS first_year,
       max(election_year) AS last_year
FROM o GROUP BY county_fips
"""

STAGING_REPORT_SQL = f"""{_STAGED},
counts AS (
    SELECT 'returns_fips_not_null' AS check_name, count(*) FILTER (WHERE county_fips IS NULL) AS failures FROM s
    UNION ALL
    SELECT 'returns_fips_in_census', count(*) FROM s
    WHERE county_fips IS NOT NULL
      AND county_fips NOT IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL)
    UNION ALL
    SELECT 'returns_year_not_null', count(*) FILTER (WHERE election_year IS NULL) FROM s
    UNION ALL
    SELECT 'returns_party_accepted', count(DISTINCT party) FILTER (WHERE party NOT IN ('DEMOCRAT', 'REPUBLICAN')) FROM s
    UNION ALL
    SELECT 'census_fips_not_null', count(*) FILTER (WHERE county_fips IS NULL) FROM c
    UNION ALL
    SELECT 'census_fips_unique', count(*) FROM (
        SELECT county_fips FROM c WHERE county_fips IS NOT NULL GROUP BY county_fips HAVING count(*) > 1)
    UNION ALL
    SELECT 'census_no_sentinels', count(*) FROM c
    WHERE median_household_income <= 0 OR median_age <= 0 OR total_population < 0
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN check_name = 'returns_fips_in_census'
            THEN CASE WHEN failures > 1000 THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END
            ELSE CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END END AS status
FROM counts
"""

MART_REPORT_SQL = f"""
WITH m AS ({MART_SQL}),
counts AS (
    SELECT 'mart_key_not_null' AS check_name, count(*) FILTER (WHERE county_year_office_key IS NULL) AS failures FROM m
    UNION ALL
    SELECT 'mart_key_unique', count(*) FROM (
        SELECT county_year_office_key FROM m WHERE county_year_office_key IS NOT NULL
        GROUP BY county_year_office_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_fips_not_null', count(*) FILTER (WHERE county_fips IS NULL) FROM m
    UNION ALL
    SELECT 'mart_year_not_null', count(*) FILTER (WHERE election_year IS NULL) FROM m
    UNION ALL
    SELECT 'mart_population_not_null', count(*) FILTER (WHERE total_population IS NULL) FROM m
    UNION ALL
    SELECT 'mart_share_in_range', count(*) FILTER (
        WHERE dem_two_party_share IS NULL OR dem_two_party_share < 0 OR dem_two_party_share > 1) FROM m
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM counts
"""

JOIN_LOSS_SQL = f"""{_STAGED},
m AS ({MART_SQL}),
flagged AS (
    SELECT s.*, s.county_fips IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL) AS matched FROM s
),
st AS (
    SELECT election_year,
           CAST(coalesce(sum(candidate_votes), 0) AS BIGINT) AS staged_votes,
           CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS lost_rows,
           CAST(coalesce(sum(candidate_votes) FILTER (WHERE NOT matched), 0) AS BIGINT) AS lost_votes
    FROM flagged GROUP BY election_year
),
mv AS (SELECT election_year, sum(two_party_votes) AS mart_votes FROM m GROUP BY election_year)
SELECT st.election_year, st.staged_votes, st.lost_rows, st.lost_votes,
       CAST(coalesce(mv.mart_votes, 0) AS BIGINT) AS mart_votes
FROM st LEFT JOIN mv ON st.election_year = mv.election_year
"""

STATE_MATCH_COVERAGE_SQL = f"""{_STAGED},
flagged AS (
    SELECT s.*, s.county_fips IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL) AS matched FROM s
)
SELECT state_po,
       count(DISTINCT county_fips) AS return_codes,
       count(DISTINCT county_fips) FILTER (WHERE matched) AS matched_codes,
       count(DISTINCT county_fips) - count(DISTINCT county_fips) FILTER (WHERE matched) AS orphan_codes,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS orphan_rows
FROM flagged GROUP BY state_po
"""

STATE_CONFLICTS_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
p AS (SELECT DISTINCT county_fips, election_year, state_po FROM s)
SELECT county_fips, election_year, list_sort(list(state_po), 'ASC', 'NULLS LAST') AS states
FROM p GROUP BY county_fips, election_year HAVING count(*) > 1
"""

FALSE_MATCH_SQL = f"""
WITH c AS ({STAGED_DEMOGRAPHICS_SQL}),
n AS (
    SELECT DISTINCT lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips,
           trim(county_name, {SQL_WHITESPACE}) AS county_name
    FROM county_returns
    WHERE source_file = (SELECT max(source_file) FROM county_returns) AND county_fips IS NOT NULL
)
SELECT DISTINCT n.county_fips, n.county_name, c.geo_name
FROM n JOIN c ON n.county_fips = c.county_fips
WHERE NOT starts_with(upper(trim(c.geo_name, {SQL_WHITESPACE})), upper(n.county_name))
"""

PADDING_IMPACT_SQL = f"""
WITH c AS ({STAGED_DEMOGRAPHICS_SQL}),
p AS ({STAGED_RETURNS_SQL}),
u AS (SELECT * REPLACE (ltrim(county_fips, '0') AS county_fips) FROM ({STAGED_RETURNS_SQL.replace(
    "lpad(CAST(county_fips AS VARCHAR), 5, '0')", "CAST(county_fips AS VARCHAR)")})),
o AS (
    SELECT 'padded' AS variant, county_fips FROM p
    WHERE county_fips NOT IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL)
    UNION ALL
    SELECT 'unpadded', county_fips FROM u
    WHERE county_fips NOT IN (SELECT county_fips FROM c WHERE county_fips IS NOT NULL)
),
v AS (SELECT * FROM (VALUES ('padded'), ('unpadded')) t(variant)),
g AS (
    SELECT v.variant, count(o.county_fips) AS orphan_rows, count(DISTINCT o.county_fips) AS orphan_codes
    FROM v LEFT JOIN o ON v.variant = o.variant GROUP BY v.variant
)
SELECT variant, orphan_rows, orphan_codes,
       CASE WHEN orphan_rows > 1000 THEN 'error' WHEN orphan_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM g
"""

SHARE_FAILURES_SQL = f"""
SELECT county_year_office_key, dem_votes, rep_votes, two_party_votes, dem_two_party_share
FROM ({INCREMENTAL_MERGE_SQL})
WHERE dem_two_party_share IS NULL OR dem_two_party_share NOT BETWEEN 0 AND 1
"""

SENTINEL_FAILURES_SQL = f"""
SELECT census_vintage AS vintage, county_fips, geo_name, total_population, median_household_income, median_age
FROM ({STAGED_DEMOGRAPHIC_VINTAGES_SQL}) WHERE {IMPOSSIBLE_ESTIMATE}
"""

ORPHAN_DIAGNOSIS_SQL = f"""
WITH o AS (SELECT DISTINCT county_fips FROM ({ORPHAN_RETURNS_SQL})),
d AS ({STAGED_DEMOGRAPHIC_VINTAGES_SQL}),
n AS (
    SELECT DISTINCT lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips,
           upper(trim(county_name, {SQL_WHITESPACE})) AS name
    FROM county_returns
    WHERE source_file = (SELECT max(source_file) FROM county_returns) AND county_fips IS NOT NULL
), r AS (
    SELECT o.county_fips,
           (SELECT max(census_vintage) FROM d WHERE d.county_fips = o.county_fips AND census_vintage < 2023) AS last_vintage,
           coalesce((SELECT list_sort(list(DISTINCT d.county_fips)) FROM d JOIN n
                     ON left(d.county_fips, 2) = left(n.county_fips, 2)
                        AND starts_with(upper(trim(d.geo_name, {SQL_WHITESPACE})), n.name)
                     WHERE n.county_fips = o.county_fips AND n.name <> '' AND d.census_vintage = 2023), []) AS same_name_codes
    FROM o
)
SELECT *, CASE WHEN last_vintage IS NOT NULL THEN 'retired' WHEN len(same_name_codes) > 0 THEN 'recoded'
               ELSE 'never_in_survey' END AS diagnosis
FROM r
"""
