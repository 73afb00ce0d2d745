"""Profiles and audits of the landed return lines.

These answer the questions a loader asks before trusting a snapshot: how many
rows, distinct values and NULLs each column holds; which raw label spellings
exist; which lines were landed twice; which codes were repaired and whether
the survey knows them; how finely each county reports; which years the newer
snapshot amended; whether a county's reported total matches its candidates.

Each is one or two aggregations over the raw lines. The hot county (one code
can hold a tenth of all lines) is always reduced by a map-side partial
aggregate before the shuffle; distinct counts are planned by Spark as an
expand-then-aggregate, which spreads a hot group over its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countymart.functions import composite_code, normalize_label, safe_divide, trim_text, zero_pad_code
from countymart.operators.aggregates import (
    pivot_conditional,
    prefer_total_sum,
)
from countymart.plans.inputs import SQL_WHITESPACE, returns_table, survey_table
from countymart.plans.staging import clean_return_lines, latest_snapshot, two_party_lines
from countymart.session import new_run_dir
from countymart.sources.tables import ManagedTable

RETURNS_COLUMNS = [
    "year",
    "state",
    "state_po",
    "county_name",
    "county_fips",
    "office",
    "candidate",
    "party",
    "candidatevotes",
    "totalvotes",
    "version",
    "mode",
    "precinct",
    "source_file",
    "reported_at",
]
KNOWN_OFFICES = ["US PRESIDENT", "US SENATE", "US HOUSE", "GOVERNOR"]
KNOWN_PARTIES = ["DEMOCRAT", "REPUBLICAN", "LIBERTARIAN", "GREEN", "OTHER"]
LABEL_COLUMNS = ["office", "party", "mode", "state_po"]


def _stack(df: DataFrame, names: list[str], value_cols: list[str], label: str = "column_name") -> DataFrame:
    """Turn one wide row of `<name>__<value>` columns into one row per name."""
    n = len(names)
    parts = []
    for name in names:
        parts.append(f"'{name}'")
        parts.extend(f"`{name}__{v}`" for v in value_cols)
    return df.selectExpr(f"stack({n}, {', '.join(parts)}) as ({label}, {', '.join(value_cols)})")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: all rows, distinct non-NULL values (exact) and NULLs.

    Every value is turned into (column name, value as text) by one `stack`,
    so a single aggregation counts distinct values for all columns at once;
    the map-side partial aggregate keeps only each task's distinct values per
    column before the shuffle. The text form is exact for every type here
    (integers, text, timestamps), so distinctness is unchanged.
    """
    columns = columns or df.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    values = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("long")
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.coalesce("nulls", zero).alias("nulls"),
    )


def column_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(returns_table(spark, folder), RETURNS_COLUMNS)


def label_spellings(df: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Every distinct raw spelling of each label column, its normalised form and line count."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, raw_value)")
    counted = long.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counted.select("column_name", "raw_value", normalize_label("raw_value").alias("normalized"), "lines")


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return label_spellings(returns_table(spark, folder))


def equal_rows_together(df: DataFrame, columns: list[str], task_rows: int = 200_000) -> DataFrame:
    """`df` with rows that are equal in `columns` in one partition, and about `task_rows` rows in each partition at any size."""
    return df.repartition(1 + df.count() // task_rows, *columns)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) occurring twice or more, with copies.

    Most rows occur once, so counting them before the shuffle would only fill the memory of its tasks.
    Each row is shuffled once, and equal rows are counted where they meet.
    """
    return equal_rows_together(df, df.columns).groupBy(*df.columns).agg(F.count("*").alias("copies")).where("copies >= 2")


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(returns_table(spark, folder).select(*RETURNS_COLUMNS))


def name_variants(raw: DataFrame) -> DataFrame:
    """Codes reported under two or more trimmed name spellings (case matters)."""
    pairs = (
        latest_snapshot(raw)
        .where(F.col("county_fips").isNotNull())
        .select(zero_pad_code("county_fips", 5).alias("county_fips"), trim_text("county_name").alias("name"))
        .distinct()
    )
    return (
        pairs.groupBy("county_fips")
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def county_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return name_variants(returns_table(spark, folder))


def code_repair_audit(raw: DataFrame, survey: DataFrame) -> DataFrame:
    """Each distinct raw code, its padded form, range check, survey match and line count."""
    codes = raw.where(F.col("county_fips").isNotNull()).groupBy(F.col("county_fips").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    known = (
        survey.select(composite_code(("state", 2), ("county", 3)).alias("padded_code"))
        .distinct()
        .withColumn("in_survey", F.lit(True))
    )
    padded = codes.withColumn("padded_code", zero_pad_code("raw_code", 5))
    return padded.join(known, "padded_code", "left").select(
        F.col("raw_code").cast("long").alias("raw_code"),
        "padded_code",
        ((F.col("raw_code") >= 1) & (F.col("raw_code") <= 99999)).alias("well_formed"),
        F.coalesce("in_survey", F.lit(False)).alias("in_survey"),
        "lines",
    )


def county_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    return code_repair_audit(returns_table(spark, folder), survey_table(spark, folder))


def reporting_profile(raw: DataFrame) -> DataFrame:
    """Per county code and year: lines, distinct precincts, distinct modes, TOTAL present."""
    lines = (
        latest_snapshot(raw)
        .where(F.col("county_fips").isNotNull())
        .select(
            zero_pad_code("county_fips", 5).alias("county_fips"),
            F.col("year"),
            F.col("precinct"),
            normalize_label("mode").alias("mode"),
        )
    )
    return lines.groupBy("county_fips", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("precinct").alias("precincts"),
        F.count_distinct("mode").alias("modes"),
        F.coalesce(F.max(F.col("mode") == F.lit("TOTAL")), F.lit(False)).alias("has_total"),
    )


def precinct_reporting_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_profile(returns_table(spark, folder))


def election_day(year: Column) -> Column:
    """The first Tuesday after the first Monday of November of `year`."""
    first_monday = F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Mon")
    return F.date_add(first_monday, 1)


def late_reports(raw: DataFrame, days_late: int = 7) -> DataFrame:
    """Per year and state: lines, lines reported `days_late` or more days after election day."""
    ts_type = raw.schema["reported_at"].dataType
    late_from = F.date_add(election_day(F.col("year").cast("int")), days_late).cast(ts_type)
    lines = latest_snapshot(raw).select(
        "year", normalize_label("state_po").alias("state_po"), "reported_at", (F.col("reported_at") >= late_from).alias("late")
    )
    return lines.groupBy("year", "state_po").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("late")).cast("long").alias("late_lines"),
        F.max("reported_at").alias("last_reported_at"),
    )


def late_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    return late_reports(returns_table(spark, folder))


def mode_coverage(raw: DataFrame) -> DataFrame:
    """Groups reporting only TOTAL, only per-mode rows, or both; plain vs collapsed sums."""
    lines = clean_return_lines(raw).where(
        (F.col("office") == F.lit("US PRESIDENT")) & F.col("party").isin("DEMOCRAT", "REPUBLICAN")
    )
    is_total = F.col("vote_mode") == F.lit("TOTAL")
    groups = lines.groupBy("election_year", "office", "county_fips", "state_po", "party").agg(
        F.count_if(is_total).alias("totals"),
        F.count(F.lit(1)).alias("n"),
        F.sum("candidate_votes").alias("plain"),
        prefer_total_sum("vote_mode", "candidate_votes").alias("collapsed"),
    )
    coverage = (
        F.when(F.col("totals") == 0, F.lit("modes_only"))
        .when(F.col("totals") == F.col("n"), F.lit("total_only"))
        .otherwise(F.lit("both"))
    )
    return groups.groupBy(coverage.alias("coverage")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("plain").alias("plain_votes"),
        F.sum("collapsed").alias("collapsed_votes"),
    )


def mode_coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    return mode_coverage(returns_table(spark, folder))


def flag_invalid_lines(raw: DataFrame) -> DataFrame:
    """Lines breaking a basic rule, all columns kept, with every reason in a fixed order."""
    office = normalize_label("office")
    party = normalize_label("party")
    rules = [
        ("votes_null", F.col("candidatevotes").isNull()),
        ("votes_negative", F.col("candidatevotes") < 0),
        ("code_too_long", F.col("county_fips") > 99999),
        ("office_unknown", ~office.isin(KNOWN_OFFICES)),
        ("party_unknown", F.col("party").isNotNull() & ~party.isin(KNOWN_PARTIES)),
        ("mode_null", F.col("mode").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def returns_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Flag invalid lines and keep them in a quarantine table; returns that table."""
    flagged = flag_invalid_lines(returns_table(spark, folder).select(*RETURNS_COLUMNS))
    quarantine = ManagedTable(spark, f"{new_run_dir(spark, 'row_validation')}/returns_quarantine")
    quarantine.replace(flagged)
    return quarantine.read()


SNAPSHOT_LINE = ["year", "state_po", "county_fips", "office", "candidate", "party", "mode", "precinct", "candidatevotes"]


def compare_snapshots(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per year: lines in the oldest and newest snapshot and those unmatched (as multisets)."""
    ends = raw.agg(F.min(file_col), F.max(file_col)).first()
    old, new = (F.col(file_col).eqNullSafe(F.lit(name)) for name in ends)
    # Few lines of a snapshot are equal, so they are counted after the shuffle only. Counting before it would hold nearly all lines of a task in memory.
    lines = raw.where(old | new).select(*SNAPSHOT_LINE, file_col)
    per_line = (
        equal_rows_together(lines, SNAPSHOT_LINE)
        .groupBy(*SNAPSHOT_LINE)
        .agg(F.count_if(old).cast("long").alias("n_old"), F.count_if(new).cast("long").alias("n_new"))
    )
    zero = F.lit(0).cast("long")
    out = per_line.groupBy("year").agg(
        F.sum("n_old").alias("lines_old"),
        F.sum("n_new").alias("lines_new"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), zero)).alias("only_old"),
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), zero)).alias("only_new"),
        F.coalesce(F.sum(F.col("candidatevotes") * F.col("n_old")), zero).alias("votes_old"),
        F.coalesce(F.sum(F.col("candidatevotes") * F.col("n_new")), zero).alias("votes_new"),
    )
    return out.withColumn("amended", (F.col("only_old") > 0) | (F.col("only_new") > 0))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return compare_snapshots(returns_table(spark, folder))


def totals_consistency(raw: DataFrame) -> DataFrame:
    """Reported office totals against the sum of candidates' collapsed votes."""
    lines = (
        latest_snapshot(raw)
        .where(F.col("county_fips").isNotNull())
        .select(
            "year",
            zero_pad_code("county_fips", 5).alias("county_fips"),
            normalize_label("office").alias("office"),
            "candidate",
            "party",
            normalize_label("mode").alias("mode"),
            "candidatevotes",
            "totalvotes",
        )
    )
    per_candidate = lines.groupBy("year", "county_fips", "office", "candidate", "party").agg(
        prefer_total_sum("mode", "candidatevotes").alias("votes"),
        F.min("totalvotes").alias("tv_min"),
        F.max("totalvotes").alias("tv_max"),
    )
    out = per_candidate.groupBy("year", "county_fips", "office").agg(
        F.min("tv_min").alias("reported_min"),
        F.max("tv_max").alias("reported_max"),
        F.sum("votes").alias("counted"),
    )
    consistent = (F.col("reported_min") == F.col("reported_max")) & (F.col("reported_max") == F.col("counted"))
    return out.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def totalvotes_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return totals_consistency(returns_table(spark, folder))


def all_office_party_votes(raw: DataFrame) -> DataFrame:
    """Collapsed votes per year, office, county, state and party, for every office and party."""
    lines = clean_return_lines(raw).where(F.col("office").isNotNull() & F.col("party").isNotNull())
    out = lines.groupBy("election_year", "office", "county_fips", "state_po", "party").agg(
        F.min("county_name").alias("county_name"),
        prefer_total_sum("vote_mode", "candidate_votes").alias("candidate_votes"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return out.select(
        "election_year", "office", "county_fips", "state_po", "county_name", "party", "candidate_votes", "line_count"
    )


def county_office_party_votes(spark: SparkSession, folder: str) -> DataFrame:
    return all_office_party_votes(returns_table(spark, folder))


def total_mismatches(raw: DataFrame) -> DataFrame:
    """Tallies whose TOTAL lines and per-mode lines add up to different votes.

    Only tallies with both kinds of lines are compared. NULL votes are skipped; a sum of only NULLs is NULL.
    """
    total = F.coalesce(F.col("vote_mode") == "TOTAL", F.lit(False))
    sums = (
        clean_return_lines(raw).where(F.col("office").isNotNull() & F.col("party").isNotNull())
        .groupBy("election_year", "office", "county_fips", "state_po", "party")
        .agg(
            F.sum(F.when(total, F.col("candidate_votes"))).alias("total_votes"),
            F.sum(F.when(~total, F.col("candidate_votes"))).alias("mode_votes"),
            (F.max(total) & F.max(~total)).alias("both"),
        )
    )
    differs = ~F.col("total_votes").eqNullSafe(F.col("mode_votes"))
    return sums.where(F.col("both") & differs).drop("both").withColumn("difference", F.expr("total_votes - mode_votes"))


def mode_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return total_mismatches(returns_table(spark, folder))


def mode_split(raw: DataFrame) -> DataFrame:
    """Per year and vote mode: the two parties' presidential votes and the mode's share of the year.

    Counts per-mode lines only, also where a TOTAL line stands beside them.
    """
    votes = {
        f"{side}_votes": F.coalesce(F.sum(F.when(F.col("party") == party, F.col("candidate_votes"))), F.lit(0))
        for side, party in (("dem", "DEMOCRAT"), ("rep", "REPUBLICAN"))
    }
    modes = (
        two_party_lines(clean_return_lines(raw)).where("vote_mode <> 'TOTAL'")
        .groupBy("election_year", "vote_mode")
        .agg(F.count_distinct("county_fips").alias("counties"), *[v.alias(name) for name, v in votes.items()])
    )
    both = F.col("dem_votes") + F.col("rep_votes")
    return modes.select(
        "*",
        safe_divide("dem_votes", both).alias("dem_two_party_share"),
        safe_divide(both, F.sum(both).over(Window.partitionBy("election_year"))).alias("mode_share"),
    )


def vote_mode_party_split(spark: SparkSession, folder: str) -> DataFrame:
    return mode_split(returns_table(spark, folder))


def office_pivot(party_votes: DataFrame) -> DataFrame:
    """Democratic, Republican and other votes side by side, with the Democratic share."""
    out = pivot_conditional(
        party_votes,
        ["county_fips", "election_year", "office", "state_po"],
        category="party",
        columns={"DEMOCRAT": "dem_votes", "REPUBLICAN": "rep_votes"},
        value="candidate_votes",
        others="other_votes",
    )
    return out.withColumn(
        "dem_two_party_share",
        F.try_divide(F.col("dem_votes").cast("double"), (F.col("dem_votes") + F.col("rep_votes")).cast("double")),
    )


def office_vote_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return office_pivot(all_office_party_votes(returns_table(spark, folder)))


def minor_share(pivot: DataFrame, office: str = "US PRESIDENT") -> DataFrame:
    """Per state and year: major-party votes, other votes and the minor-party share."""
    zero = F.lit(0).cast("long")
    out = (
        pivot.where(F.col("office") == F.lit(office))
        .groupBy("state_po", "election_year")
        .agg(
            (F.coalesce(F.sum("dem_votes"), zero) + F.coalesce(F.sum("rep_votes"), zero)).alias("major_votes"),
            F.coalesce(F.sum("other_votes"), zero).alias("other_votes"),
        )
    )
    return out.withColumn(
        "minor_share",
        F.try_divide(F.col("other_votes").cast("double"), (F.col("major_votes") + F.col("other_votes")).cast("double")),
    )


def minor_party_share(spark: SparkSession, folder: str) -> DataFrame:
    return minor_share(office_pivot(all_office_party_votes(returns_table(spark, folder))))


# The same results stated as DuckDB SQL over the landed tables, for tests ----

_LATEST = "(SELECT * FROM county_returns WHERE source_file = (SELECT max(source_file) FROM county_returns))"


def _trim(c: str) -> str:
    return f"trim({c}, {SQL_WHITESPACE})"


def _norm(c: str) -> str:
    return f"upper({_trim(c)})"


COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM county_returns"
    for c in RETURNS_COLUMNS
)

LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_norm(c)} AS normalized, count(*) AS lines "
    f"FROM county_returns WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in LABEL_COLUMNS
)

DUPLICATE_LINES_SQL = f"""
SELECT {', '.join(RETURNS_COLUMNS)}, count(*) AS copies
FROM county_returns GROUP BY ALL HAVING count(*) >= 2
"""

COUNTY_NAME_VARIANTS_SQL = f"""
WITH p AS (
    SELECT DISTINCT lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips, {_trim('county_name')} AS name
    FROM {_LATEST} WHERE county_fips IS NOT NULL
)
SELECT county_fips, count(*) AS name_count, list_sort(list(name)) AS names
FROM p GROUP BY county_fips HAVING count(*) >= 2
"""

COUNTY_CODE_REPAIR_SQL = """
WITH codes AS (
    SELECT county_fips AS raw_code, count(*) AS lines FROM county_returns
    WHERE county_fips IS NOT NULL GROUP BY county_fips
), known AS (
    SELECT DISTINCT lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS code
    FROM acs_county
)
SELECT raw_code, lpad(CAST(raw_code AS VARCHAR), 5, '0') AS padded_code,
       raw_code BETWEEN 1 AND 99999 AS well_formed,
       lpad(CAST(raw_code AS VARCHAR), 5, '0') IN (SELECT code FROM known) AS in_survey,
       lines
FROM codes
"""

PRECINCT_PROFILE_SQL = f"""
SELECT lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips, year, count(*) AS lines,
       count(DISTINCT precinct) AS precincts, count(DISTINCT {_norm('mode')}) AS modes,
       coalesce(bool_or({_norm('mode')} = 'TOTAL'), false) AS has_total
FROM {_LATEST} WHERE county_fips IS NOT NULL
GROUP BY 1, 2
"""

LATE_REPORTS_SQL = f"""
WITH l AS (
    SELECT year, {_norm('state_po')} AS state_po, reported_at,
           make_date(CAST(year AS BIGINT), 11, 1)
             + CAST((8 - isodow(make_date(CAST(year AS BIGINT), 11, 1))) % 7 AS INTEGER) + 1 + 7 AS late_day
    FROM {_LATEST}
)
SELECT year, state_po, count(*) AS lines,
       CAST(count(*) FILTER (WHERE reported_at >= CAST(late_day AS TIMESTAMP)) AS BIGINT) AS late_lines,
       max(reported_at) AS last_reported_at
FROM l GROUP BY year, state_po
"""

_CLEAN_LINES = f"""
    SELECT CAST(year AS BIGINT) AS election_year, {_norm('office')} AS office, {_norm('party')} AS party,
           {_norm('mode')} AS vote_mode, {_norm('state_po')} AS state_po, {_trim('county_name')} AS county_name,
           CAST(candidatevotes AS BIGINT) AS candidate_votes,
           lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips
    FROM {_LATEST} WHERE county_fips IS NOT NULL
"""

_PREFER_TOTAL = """CAST(CASE WHEN count(*) FILTER (WHERE vote_mode = 'TOTAL') > 0
                 THEN sum(CASE WHEN vote_mode = 'TOTAL' THEN candidate_votes ELSE 0 END)
                 ELSE sum(candidate_votes) END AS BIGINT)"""

MODE_COVERAGE_SQL = f"""
WITH src AS ({_CLEAN_LINES}),
g AS (
    SELECT count(*) FILTER (WHERE vote_mode = 'TOTAL') AS totals, count(*) AS n,
           sum(candidate_votes) AS plain, {_PREFER_TOTAL} AS collapsed
    FROM src WHERE office = 'US PRESIDENT' AND party IN ('DEMOCRAT', 'REPUBLICAN')
    GROUP BY election_year, office, county_fips, state_po, party
)
SELECT CASE WHEN totals = 0 THEN 'modes_only' WHEN totals = n THEN 'total_only' ELSE 'both' END AS coverage,
       count(*) AS groups, CAST(sum(plain) AS BIGINT) AS plain_votes, CAST(sum(collapsed) AS BIGINT) AS collapsed_votes
FROM g GROUP BY 1
"""

ROW_VALIDATION_SQL = f"""
WITH f AS (
    SELECT *, list_filter([
        CASE WHEN candidatevotes IS NULL THEN 'votes_null' END,
        CASE WHEN candidatevotes < 0 THEN 'votes_negative' END,
        CASE WHEN county_fips > 99999 THEN 'code_too_long' END,
        CASE WHEN {_norm('office')} NOT IN ('US PRESIDENT', 'US SENATE', 'US HOUSE', 'GOVERNOR') THEN 'office_unknown' END,
        CASE WHEN party IS NOT NULL AND {_norm('party')} NOT IN ('DEMOCRAT', 'REPUBLICAN', 'LIBERTARIAN', 'GREEN', 'OTHER')
             THEN 'party_unknown' END,
        CASE WHEN mode IS NULL THEN 'mode_null' END], lambda x: x IS NOT NULL) AS reasons
    FROM county_returns
)
SELECT {', '.join(RETURNS_COLUMNS)}, reasons FROM f WHERE len(reasons) > 0
"""

SNAPSHOT_DIFF_SQL = f"""
WITH o AS (SELECT {', '.join(SNAPSHOT_LINE)}, 0 AS side FROM county_returns
           WHERE source_file = (SELECT min(source_file) FROM county_returns)),
n AS (SELECT {', '.join(SNAPSHOT_LINE)}, 1 AS side FROM county_returns
      WHERE source_file = (SELECT max(source_file) FROM county_returns)),
l AS (
    SELECT {', '.join(SNAPSHOT_LINE)},
           count(*) FILTER (WHERE side = 0) AS n_old, count(*) FILTER (WHERE side = 1) AS n_new
    FROM (SELECT * FROM o UNION ALL SELECT * FROM n) GROUP BY ALL
)
SELECT year, CAST(sum(n_old) AS BIGINT) AS lines_old, CAST(sum(n_new) AS BIGINT) AS lines_new,
       CAST(sum(greatest(n_old - n_new, 0)) AS BIGINT) AS only_old,
       CAST(sum(greatest(n_new - n_old, 0)) AS BIGINT) AS only_new,
       CAST(coalesce(sum(candidatevotes * n_old), 0) AS BIGINT) AS votes_old,
       CAST(coalesce(sum(candidatevotes * n_new), 0) AS BIGINT) AS votes_new,
       sum(greatest(n_old - n_new, 0)) > 0 OR sum(greatest(n_new - n_old, 0)) > 0 AS amended
FROM l GROUP BY year
"""

TOTALS_CONSISTENCY_SQL = f"""
WITH l AS (
    SELECT year, lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips, {_norm('office')} AS office,
           candidate, party, {_norm('mode')} AS vote_mode, candidatevotes AS candidate_votes, totalvotes
    FROM {_LATEST} WHERE county_fips IS NOT NULL
), c AS (
    SELECT year, county_fips, office, {_PREFER_TOTAL} AS votes, min(totalvotes) AS tv_min, max(totalvotes) AS tv_max
    FROM l GROUP BY year, county_fips, office, candidate, party
), g AS (
    SELECT year, county_fips, office, min(tv_min) AS reported_min, max(tv_max) AS reported_max,
           CAST(sum(votes) AS BIGINT) AS counted
    FROM c GROUP BY year, county_fips, office
)
SELECT *, coalesce(reported_min = reported_max AND reported_max = counted, false) AS consistent FROM g
"""

OFFICE_PARTY_VOTES_SQL = f"""
WITH src AS ({_CLEAN_LINES})
SELECT election_year, office, county_fips, state_po, min(county_name) AS county_name, party,
       {_PREFER_TOTAL} AS candidate_votes, count(*) AS line_count
FROM src WHERE office IS NOT NULL AND party IS NOT NULL
GROUP BY election_year, office, county_fips, state_po, party
"""

OFFICE_PIVOT_SQL = f"""
WITH p AS ({OFFICE_PARTY_VOTES_SQL}),
v AS (
    SELECT county_fips, election_year, office, state_po,
           CAST(sum(CASE WHEN party = 'DEMOCRAT' THEN candidate_votes ELSE 0 END) AS BIGINT) AS dem_votes,
           CAST(sum(CASE WHEN party = 'REPUBLICAN' THEN candidate_votes ELSE 0 END) AS BIGINT) AS rep_votes,
           CAST(sum(CASE WHEN party IN ('DEMOCRAT', 'REPUBLICAN') THEN 0 ELSE candidate_votes END) AS BIGINT) AS other_votes
    FROM p GROUP BY county_fips, election_year, office, state_po
)
SELECT *, CAST(dem_votes AS DOUBLE) / NULLIF(dem_votes + rep_votes, 0) AS dem_two_party_share FROM v
"""

MINOR_PARTY_SHARE_SQL = f"""
WITH v AS ({OFFICE_PIVOT_SQL}),
s AS (
    SELECT state_po, election_year,
           CAST(coalesce(sum(dem_votes), 0) + coalesce(sum(rep_votes), 0) AS BIGINT) AS major_votes,
           CAST(coalesce(sum(other_votes), 0) AS BIGINT) AS other_votes
    FROM v WHERE office = 'US PRESIDENT' GROUP BY state_po, election_year
)
SELECT *, CAST(other_votes AS DOUBLE) / NULLIF(major_votes + other_votes, 0) AS minor_share FROM s
"""

_CLEAN_LINES_SQL = f"""
SELECT year AS election_year, {_norm('office')} AS office, lpad(CAST(county_fips AS VARCHAR), 5, '0') AS county_fips,
       {_norm('state_po')} AS state_po, {_norm('party')} AS party, {_norm('mode')} AS vote_mode, candidatevotes AS votes
FROM county_returns
WHERE source_file = (SELECT max(source_file) FROM county_returns) AND county_fips IS NOT NULL
"""

TOTAL_MISMATCH_SQL = f"""
WITH g AS (
    SELECT election_year, office, county_fips, state_po, party,
           CAST(sum(votes) FILTER (WHERE vote_mode = 'TOTAL') AS BIGINT) AS total_votes,
           CAST(sum(votes) FILTER (WHERE vote_mode IS DISTINCT FROM 'TOTAL') AS BIGINT) AS mode_votes
    FROM ({_CLEAN_LINES_SQL}) WHERE office IS NOT NULL AND party IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (WHERE vote_mode = 'TOTAL') BETWEEN 1 AND count(*) - 1
)
SELECT *, total_votes - mode_votes AS difference FROM g WHERE total_votes IS DISTINCT FROM mode_votes
"""

MODE_SPLIT_SQL = f"""
WITH g AS (
    SELECT election_year, vote_mode, count(DISTINCT county_fips) AS counties,
           CAST(coalesce(sum(votes) FILTER (WHERE party = 'DEMOCRAT'), 0) AS BIGINT) AS dem_votes,
           CAST(coalesce(sum(votes) FILTER (WHERE party = 'REPUBLICAN'), 0) AS BIGINT) AS rep_votes
    FROM ({_CLEAN_LINES_SQL})
    WHERE office = 'US PRESIDENT' AND party IN ('DEMOCRAT', 'REPUBLICAN') AND vote_mode <> 'TOTAL'
    GROUP BY election_year, vote_mode
)
SELECT *, dem_votes / NULLIF(dem_votes + rep_votes, 0) AS dem_two_party_share,
       (dem_votes + rep_votes) / NULLIF(sum(dem_votes + rep_votes) OVER (PARTITION BY election_year), 0) AS mode_share
FROM g
"""
