"""Analyses over the mart: education quintiles, swings, rollups, ranks and fits.

Quintiles and ranks use the range-partitioned exact ranking of
`operators.ranking`, so no year or state is ever sorted in a single task.
Correlations and regressions reduce each year to a handful of sums with a
map-side partial aggregate. Approximate variants use Spark's sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary) for cheap
monitoring at very large scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countymart.functions import normalize_label, safe_divide, zero_pad_code
from countymart.operators.aggregates import prefer_total_sum
from countymart.operators.ranking import exact_ntile, ranked
from countymart.operators.stats import correlation, least_squares
from countymart.plans.inputs import SQL_WHITESPACE, returns_table, survey_table
from countymart.plans.mart import (
    MART_SQL,
    PARTY_VOTES_SQL,
    VINTAGE_MATCHED_MART_SQL,
    build_mart,
    party_votes,
    two_party_demographics_mart,
    vintage_matched_mart,
)
from countymart.plans.staging import (
    STAGED_DEMOGRAPHICS_SQL,
    STAGED_RETURNS_SQL,
    latest_snapshot,
    stage_demographics,
    stage_returns,
)
from countymart.session import checkpointed

QUINTILE_ORDER = ["pct_bachelors_plus", "county_fips", "state_po"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def education_quintiles(mart: DataFrame) -> DataFrame:
    """Mart rows with a degree share, each tagged with its quintile within its year."""
    rows = mart.where(F.col("pct_bachelors_plus").isNotNull())
    return exact_ntile(rows, ["election_year"], [F.col(c).asc() for c in QUINTILE_ORDER], 5, out="quintile")


def quintile_means(mart: DataFrame, year: int) -> DataFrame:
    """Per quintile of one year: counties, mean degree share, mean Democratic share."""
    q = education_quintiles(mart.where(F.col("election_year") == F.lit(year)))
    return q.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("counties"),
        F.avg("pct_bachelors_plus").alias("mean_pct_bachelors"),
        F.avg("dem_two_party_share").alias("mean_dem_share"),
    )


def quintile_profile(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return quintile_means(two_party_demographics_mart(spark, folder), year)


def quintile_gap(mart: DataFrame) -> DataFrame:
    """Per year: mean share of the least and the most educated quintile, and the gap."""
    q = education_quintiles(mart)
    out = q.groupBy("election_year").agg(
        F.avg(F.when(F.col("quintile") == 1, F.col("dem_two_party_share"))).alias("bottom_share"),
        F.avg(F.when(F.col("quintile") == 5, F.col("dem_two_party_share"))).alias("top_share"),
    )
    return out.withColumn("gap", F.col("top_share") - F.col("bottom_share"))


def quintile_trend(spark: SparkSession, folder: str) -> DataFrame:
    return quintile_gap(two_party_demographics_mart(spark, folder))


def vintage_quintile_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The quintile gap per year with each year's counties ranked on the survey vintage in
    force at that election; years older than every vintage have no degree share and drop out."""
    return quintile_gap(vintage_matched_mart(spark, folder))


def approx_quintile_means(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quintiles from approximate cut points per year, then per-quintile means.

    The cut points come from one quantile sketch per year (a tiny table), so
    the rows are only tagged and aggregated: no sort at all.
    """
    rows = mart.where(F.col("pct_bachelors_plus").isNotNull())
    cuts = rows.groupBy("election_year").agg(
        F.percentile_approx("pct_bachelors_plus", [0.2, 0.4, 0.6, 0.8], accuracy).alias("cuts")
    )
    tagged = rows.join(cuts, "election_year").withColumn(
        "quintile", (F.size(F.filter("cuts", lambda c: c < F.col("pct_bachelors_plus"))) + 1).cast("int")
    )
    return tagged.groupBy("election_year", "quintile").agg(
        F.count(F.lit(1)).alias("counties"),
        F.avg("pct_bachelors_plus").alias("mean_pct_bachelors"),
        F.avg("dem_two_party_share").alias("mean_dem_share"),
    )


def approx_quintile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quintile_means(two_party_demographics_mart(spark, folder))


def swing(mart: DataFrame, gap: int = 4) -> DataFrame:
    """Change in share from the election `gap` years earlier, same county, state and office."""
    m = mart.select("county_fips", "state_po", "office", "election_year", "dem_two_party_share").distinct()
    prev = m.select(
        "county_fips",
        "state_po",
        "office",
        (F.col("election_year") + gap).alias("election_year"),
        F.col("dem_two_party_share").alias("prev_share"),
    )
    joined = m.join(prev, ["county_fips", "state_po", "office", "election_year"], "inner")
    return joined.select(
        "county_fips",
        "state_po",
        "election_year",
        "dem_two_party_share",
        "prev_share",
        (F.col("dem_two_party_share") - F.col("prev_share")).alias("swing"),
    )


def county_swing(spark: SparkSession, folder: str) -> DataFrame:
    return swing(two_party_demographics_mart(spark, folder))


def state_rollup(mart: DataFrame) -> DataFrame:
    """Per state and year: counties, votes, share and population-weighted county share."""
    both = F.col("dem_two_party_share").isNotNull() & F.col("total_population").isNotNull()
    out = mart.groupBy("state_po", "election_year").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("dem_votes").alias("dem_votes"),
        F.sum("rep_votes").alias("rep_votes"),
        F.sum(F.when(both, F.col("dem_two_party_share") * F.col("total_population"))).alias("_wsum"),
        F.sum(F.when(both, F.col("total_population"))).alias("_pop"),
    )
    return out.select(
        "state_po",
        "election_year",
        "counties",
        "dem_votes",
        "rep_votes",
        F.try_divide(F.col("dem_votes").cast("double"), (F.col("dem_votes") + F.col("rep_votes")).cast("double")).alias(
            "dem_two_party_share"
        ),
        F.try_divide(F.col("_wsum"), F.col("_pop").cast("double")).alias("weighted_share"),
    )


def state_two_party_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return state_rollup(two_party_demographics_mart(spark, folder))


def turnout_above_population(mart: DataFrame) -> DataFrame:
    """Mart rows whose two-party vote exceeds the whole population."""
    return (
        mart.where(F.col("two_party_votes") > F.col("total_population"))
        .select(
            "county_year_office_key",
            "state_po",
            "two_party_votes",
            "total_population",
            F.try_divide(F.col("two_party_votes").cast("double"), F.col("total_population").cast("double")).alias(
                "ratio"
            ),
        )
        .distinct()
    )


def turnout_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return turnout_above_population(two_party_demographics_mart(spark, folder))


def turnout_trend(staged_returns: DataFrame, staged_demographics: DataFrame) -> DataFrame:
    """Two-party votes per adult (25 and over) per county and year, and the change from the previous cycle.

    The previous cycle is the county's preceding election year in the data,
    for the same state and office. It is found with `lag` on the pivoted
    votes, which are one row per county, year, office and state and already
    clustered by county, so the window adds no shuffle and no county can
    grow a large group. The adult count comes from the one staged vintage,
    so the change in votes per adult is the change in votes over a fixed
    population.
    """
    cycle = Window.partitionBy("county_fips", "state_po", "office").orderBy("election_year")
    votes = party_votes(staged_returns).select(
        "county_fips",
        "state_po",
        "office",
        "election_year",
        (F.col("dem_votes") + F.col("rep_votes")).alias("two_party_votes"),
    )
    trend = votes.select(
        "*",
        F.lag("election_year").over(cycle).alias("prev_election_year"),
        F.lag("two_party_votes").over(cycle).alias("prev_two_party_votes"),
    )
    adults = staged_demographics.select("county_fips", F.col("pop_25_plus").alias("adult_population"))
    joined = trend.join(adults, "county_fips", "inner")
    per_adult = safe_divide("two_party_votes", "adult_population")
    prev_per_adult = safe_divide("prev_two_party_votes", "adult_population")
    return joined.select(
        "county_fips",
        "state_po",
        "office",
        "election_year",
        "two_party_votes",
        "adult_population",
        per_adult.alias("votes_per_adult"),
        "prev_election_year",
        "prev_two_party_votes",
        prev_per_adult.alias("prev_votes_per_adult"),
        (per_adult - prev_per_adult).alias("change_per_adult"),
    )


def county_turnout_trend(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage_returns(returns_table(spark, folder))
    return turnout_trend(staged, stage_demographics(survey_table(spark, folder)))


def share_ranks(mart: DataFrame) -> DataFrame:
    """Rank counties within state and year by share, ties sharing a rank."""
    m = (
        mart.where(F.col("dem_two_party_share").isNotNull())
        .select("state_po", "election_year", "county_fips", "dem_two_party_share")
        .distinct()
    )
    return ranked(
        m, ["state_po", "election_year"], [F.col("dem_two_party_share").desc()], method="rank", out="share_rank"
    )


def state_share_rank(spark: SparkSession, folder: str) -> DataFrame:
    return share_ranks(two_party_demographics_mart(spark, folder))


def education_share_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation(
        two_party_demographics_mart(spark, folder), ["election_year"], "pct_bachelors_plus", "dem_two_party_share"
    )


REGRESSORS = ["pct_bachelors_plus", "pct_white_nh", "pct_black_nh", "pct_hispanic"]
COEFFICIENTS = ["b_bachelors", "b_white", "b_black", "b_hispanic"]


def share_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, least squares of share on the four demographic ratios."""
    return least_squares(
        two_party_demographics_mart(spark, folder),
        ["election_year"],
        "dem_two_party_share",
        REGRESSORS,
        COEFFICIENTS,
        min_rows=6,
    )


def predicted_shares(mart: DataFrame, z: float = 2.0) -> DataFrame:
    """Each county's share beside the fitted value of its year's regression.

    `spread` is the year's residual standard error; `unusual` marks residuals above `z` times
    that. Years without a fit have no rows. `mart` is read twice, so pass a saved one.
    """
    fit = least_squares(mart, ["election_year"], "dem_two_party_share", REGRESSORS, COEFFICIENTS, min_rows=6)
    complete = mart.dropna(subset=["dem_two_party_share", *REGRESSORS])
    fitted = F.col("intercept")
    for name, weight in zip(REGRESSORS, COEFFICIENTS, strict=True):
        fitted = fitted + F.col(name) * F.col(weight)
    rows = complete.join(fit.where("intercept IS NOT NULL"), "election_year").select(
        "election_year", "county_fips", "state_po", "dem_two_party_share", fitted.alias("predicted_share")
    )
    residual = F.col("dem_two_party_share") - F.col("predicted_share")
    spread = rows.groupBy("election_year").agg(
        F.sqrt(F.sum(residual * residual) / (F.count("*") - len(REGRESSORS) - 1)).alias("spread")
    )
    return rows.distinct().join(spread, "election_year").withColumn("unusual", F.abs(residual) > z * F.col("spread"))


def share_vs_prediction(spark: SparkSession, folder: str, z: float = 2.0) -> DataFrame:
    return predicted_shares(checkpointed(two_party_demographics_mart(spark, folder)), z)


def shift_and_swing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mean swing of the counties by quintile of their change in degree share between two marts.

    Each mart holds one election. Counties without both measures in both are left out.
    """
    measures = ["pct_bachelors_plus", "dem_two_party_share"]
    old, new = (m.distinct().dropna(subset=measures).select("county_fips", "state_po", *measures) for m in (before, after))
    pairs = new.alias("new").join(old.alias("old"), ["county_fips", "state_po"]).select(
        F.lit(1).alias("all"),
        "county_fips",
        "state_po",
        F.expr("new.pct_bachelors_plus - old.pct_bachelors_plus").alias("education_change"),
        F.expr("new.dem_two_party_share - old.dem_two_party_share").alias("swing"),
    )
    order = [F.col(c).asc() for c in ("education_change", "county_fips", "state_po")]
    return exact_ntile(pairs, ["all"], order, 5, out="quintile").groupBy("quintile").agg(
        F.count("*").alias("counties"),
        F.avg("education_change").alias("mean_education_change"),
        F.avg("swing").alias("mean_swing"),
    )


def education_shift_swing(
    spark: SparkSession, folder: str, before: tuple[int, int] = (2020, 2020), after: tuple[int, int] = (2024, 2023)
) -> DataFrame:
    """Did counties that became more educated also move? `before` and `after` are (election, survey vintage)."""
    staged, survey = stage_returns(returns_table(spark, folder)), survey_table(spark, folder)
    return shift_and_swing(
        *[
            build_mart(staged.where(F.col("election_year") == year), stage_demographics(survey, vintage))
            for year, vintage in (before, after)
        ]
    )


def approx_distinct_codes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct county codes per year (HyperLogLog++, 1% standard error)."""
    raw = returns_table(spark, folder)
    return (
        raw.where(F.col("county_fips").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("county_fips", rsd).alias("distinct_codes"))
    )


def approx_deciles(df: DataFrame, by: str, value: str, out: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of `value` per `by` (rank error about n / accuracy)."""
    sketch = df.groupBy(by).agg(F.percentile_approx(value, DECILES, accuracy).alias("_v"))
    zipped = sketch.select(by, F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("_v").alias("v"))).alias("z"))
    return zipped.select(by, F.col("z.q").alias("q"), F.col("z.v").alias(out))


def approx_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    survey = survey_table(spark, folder)
    incomes = survey.where(F.col("b19013_001e").isNotNull() & (F.col("b19013_001e") >= 0))
    return approx_deciles(incomes, "vintage", "b19013_001e", "income")


def approx_share_deciles(spark: SparkSession, folder: str) -> DataFrame:
    m = two_party_demographics_mart(spark, folder).where(F.col("dem_two_party_share").isNotNull())
    return approx_deciles(m, "election_year", "dem_two_party_share", "share")


def race_winners(raw: DataFrame) -> DataFrame:
    """Leading candidate of every office, county and year, with runner-up and margin."""
    lines = (
        latest_snapshot(raw)
        .where(F.col("county_fips").isNotNull())
        .select(
            "year",
            zero_pad_code("county_fips", 5).alias("county_fips"),
            normalize_label("office").alias("office"),
            "candidate",
            normalize_label("mode").alias("mode"),
            "candidatevotes",
        )
    )
    race = ["year", "county_fips", "office"]
    per_candidate = (
        lines.groupBy(*race, "candidate")
        .agg(prefer_total_sum("mode", "candidatevotes").alias("votes"))
        .where(F.col("votes").isNotNull())
    )
    order = Window.partitionBy(*race).orderBy(F.col("votes").desc(), F.col("candidate").asc())
    placed = per_candidate.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2)
    out = placed.groupBy(*race).agg(
        F.max(F.when(F.col("place") == 1, F.col("candidate"))).alias("winner"),
        F.max(F.when(F.col("place") == 1, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(F.col("place") == 2, F.col("votes"))).alias("runner_up_votes"),
    )
    return out.withColumn("margin", F.col("winner_votes") - F.col("runner_up_votes"))


def county_office_winners(spark: SparkSession, folder: str) -> DataFrame:
    return race_winners(returns_table(spark, folder))


# The same results stated as DuckDB SQL over the landed tables, for tests ----

_M = f"WITH m AS ({MART_SQL})"

QUINTILE_PROFILE_SQL = f"""{_M},
q AS (
    SELECT *, ntile(5) OVER (PARTITION BY election_year ORDER BY pct_bachelors_plus, county_fips, state_po) AS quintile
    FROM m WHERE election_year = 2024 AND pct_bachelors_plus IS NOT NULL
)
SELECT CAST(quintile AS INTEGER) AS quintile, count(*) AS counties,
       avg(pct_bachelors_plus) AS mean_pct_bachelors, avg(dem_two_party_share) AS mean_dem_share
FROM q GROUP BY quintile
"""

def _quintile_trend_sql(mart_sql: str) -> str:
    return f"""WITH m AS ({mart_sql}),
q AS (
    SELECT *, ntile(5) OVER (PARTITION BY election_year ORDER BY pct_bachelors_plus, county_fips, state_po) AS quintile
    FROM m WHERE pct_bachelors_plus IS NOT NULL
), g AS (
    SELECT election_year,
           avg(dem_two_party_share) FILTER (WHERE quintile = 1) AS bottom_share,
           avg(dem_two_party_share) FILTER (WHERE quintile = 5) AS top_share
    FROM q GROUP BY election_year
)
SELECT election_year, bottom_share, top_share, top_share - bottom_share AS gap FROM g
"""


QUINTILE_TREND_SQL = _quintile_trend_sql(MART_SQL)

VINTAGE_QUINTILE_TREND_SQL = _quintile_trend_sql(VINTAGE_MATCHED_MART_SQL)

COUNTY_SWING_SQL = f"""{_M},
d AS (SELECT DISTINCT county_fips, state_po, office, election_year, dem_two_party_share FROM m)
SELECT a.county_fips, a.state_po, a.election_year, a.dem_two_party_share,
       b.dem_two_party_share AS prev_share, a.dem_two_party_share - b.dem_two_party_share AS swing
FROM d a JOIN d b ON a.county_fips = b.county_fips AND a.state_po = b.state_po
 AND a.office = b.office AND b.election_year = a.election_year - 4
"""

STATE_ROLLUP_SQL = f"""{_M},
g AS (
    SELECT state_po, election_year, count(*) AS counties,
           CAST(sum(dem_votes) AS BIGINT) AS dem_votes, CAST(sum(rep_votes) AS BIGINT) AS rep_votes,
           sum(dem_two_party_share * total_population)
             FILTER (WHERE dem_two_party_share IS NOT NULL AND total_population IS NOT NULL) AS wsum,
           sum(total_population)
             FILTER (WHERE dem_two_party_share IS NOT NULL AND total_population IS NOT NULL) AS pop
    FROM m GROUP BY state_po, election_year
)
SELECT state_po, election_year, counties, dem_votes, rep_votes,
       CAST(dem_votes AS DOUBLE) / NULLIF(dem_votes + rep_votes, 0) AS dem_two_party_share,
       wsum / NULLIF(CAST(pop AS DOUBLE), 0) AS weighted_share
FROM g
"""

TURNOUT_OUTLIERS_SQL = f"""{_M}
SELECT DISTINCT county_year_office_key, state_po, two_party_votes, total_population,
       CAST(two_party_votes AS DOUBLE) / NULLIF(total_population, 0) AS ratio
FROM m WHERE two_party_votes > total_population
"""

STATE_SHARE_RANK_SQL = f"""{_M},
d AS (SELECT DISTINCT state_po, election_year, county_fips, dem_two_party_share FROM m
      WHERE dem_two_party_share IS NOT NULL)
SELECT *, CAST(rank() OVER (PARTITION BY state_po, election_year ORDER BY dem_two_party_share DESC) AS BIGINT)
       AS share_rank
FROM d
"""

EDUCATION_CORRELATION_SQL = f"""{_M},
g AS (
    SELECT election_year,
           count(*) FILTER (WHERE pct_bachelors_plus IS NOT NULL AND dem_two_party_share IS NOT NULL) AS counties,
           corr(dem_two_party_share, pct_bachelors_plus) AS r,
           var_pop(pct_bachelors_plus) FILTER (WHERE dem_two_party_share IS NOT NULL) AS vx,
           var_pop(dem_two_party_share) FILTER (WHERE pct_bachelors_plus IS NOT NULL) AS vy
    FROM m GROUP BY election_year
)
SELECT election_year, CAST(counties AS BIGINT) AS counties,
       CASE WHEN counties >= 2 AND vx > 0 AND vy > 0 AND NOT isnan(r) THEN r END AS correlation
FROM g
"""

COUNTY_OFFICE_WINNERS_SQL = f"""
WITH l AS (
    SELECT year, lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips,
           upper(trim(office, {SQL_WHITESPACE})) AS office, candidate, upper(trim(mode, {SQL_WHITESPACE})) AS vote_mode,
           candidatevotes AS candidate_votes
    FROM county_returns
    WHERE source_file = (SELECT max(source_file) FROM county_returns) AND county_fips IS NOT NULL
), c AS (
    SELECT year, county_fips, office, candidate,
           CAST(CASE WHEN count(*) FILTER (WHERE vote_mode = 'TOTAL') > 0
                     THEN sum(CASE WHEN vote_mode = 'TOTAL' THEN candidate_votes ELSE 0 END)
                     ELSE sum(candidate_votes) END AS BIGINT) AS votes
    FROM l GROUP BY year, county_fips, office, candidate
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year, county_fips, office ORDER BY votes DESC, candidate) AS place
    FROM c WHERE votes IS NOT NULL
)
SELECT year, county_fips, office,
       max(candidate) FILTER (WHERE place = 1) AS winner,
       max(votes) FILTER (WHERE place = 1) AS winner_votes,
       max(votes) FILTER (WHERE place = 2) AS runner_up_votes,
       max(votes) FILTER (WHERE place = 1) - max(votes) FILTER (WHERE place = 2) AS margin
FROM r GROUP BY year, county_fips, office
"""

COUNTY_TURNOUT_TREND_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
c AS ({STAGED_DEMOGRAPHICS_SQL}),
v AS ({PARTY_VOTES_SQL}),
t AS (
    SELECT county_fips, state_po, office, election_year, dem_votes + rep_votes AS two_party_votes,
           lag(election_year) OVER w AS prev_election_year,
           lag(dem_votes + rep_votes) OVER w AS prev_two_party_votes
    FROM v
    WINDOW w AS (PARTITION BY county_fips, state_po, office ORDER BY election_year)
)
SELECT t.county_fips, t.state_po, t.office, t.election_year, t.two_party_votes,
       c.pop_25_plus AS adult_population,
       CAST(t.two_party_votes AS DOUBLE) / NULLIF(c.pop_25_plus, 0) AS votes_per_adult,
       t.prev_election_year, t.prev_two_party_votes,
       CAST(t.prev_two_party_votes AS DOUBLE) / NULLIF(c.pop_25_plus, 0) AS prev_votes_per_adult,
       CAST(t.two_party_votes AS DOUBLE) / NULLIF(c.pop_25_plus, 0)
         - CAST(t.prev_two_party_votes AS DOUBLE) / NULLIF(c.pop_25_plus, 0) AS change_per_adult
FROM t JOIN c ON t.county_fips = c.county_fips
"""

EDUCATION_SHIFT_SQL = f"""
WITH new AS (SELECT DISTINCT * FROM ({MART_SQL}) WHERE election_year = 2024),
old AS (SELECT DISTINCT * FROM ({MART_SQL.replace('vintage = 2023', 'vintage = 2020')}) WHERE election_year = 2020),
p AS (
    SELECT county_fips, state_po, new.pct_bachelors_plus - old.pct_bachelors_plus AS education_change,
           new.dem_two_party_share - old.dem_two_party_share AS swing
    FROM new JOIN old USING (county_fips, state_po)
), q AS (
    SELECT *, ntile(5) OVER (ORDER BY education_change, county_fips, state_po) AS quintile
    FROM p WHERE education_change IS NOT NULL AND swing IS NOT NULL
)
SELECT CAST(quintile AS INTEGER) AS quintile, count(*) AS counties, avg(education_change) AS mean_education_change,
       avg(swing) AS mean_swing
FROM q GROUP BY quintile
"""
