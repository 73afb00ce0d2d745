"""Staging, the mart and the checks on hand-made rows with known answers."""

import pytest
from pyspark.sql import functions as F

from countymart.plans.checks import (
    mart_report,
    name_mismatches,
    orphan_returns,
    staging_report,
    state_conflicts,
)
from countymart.plans.mart import build_mart
from countymart.plans.staging import stage_demographics, stage_returns
from tests.fixtures import edit, returns_df, returns_rows, survey_df, survey_rows


def staged(spark, rows=None):
    return {
        (r["election_year"], r["county_fips"], r["party"]): r["candidate_votes"]
        for r in stage_returns(returns_df(spark, rows)).collect()
    }


def report(spark, rrows=None, srows=None):
    s = stage_returns(returns_df(spark, rrows))
    c = stage_demographics(survey_df(spark, srows))
    return {r["check_name"]: (r["failures"], r["status"]) for r in staging_report(s, c).collect()}


def mart_rows(spark, rrows=None, srows=None):
    m = build_mart(stage_returns(returns_df(spark, rrows)), stage_demographics(survey_df(spark, srows)))
    return {r["county_year_office_key"]: r for r in m.collect()}


def test_staged_returns(spark):
    assert staged(spark) == {
        (2020, "01001", "DEMOCRAT"): 40,
        (2020, "01001", "REPUBLICAN"): 60,
        (2024, "01001", "DEMOCRAT"): 50,
        (2024, "01001", "REPUBLICAN"): 150,
        (2024, "12005", "DEMOCRAT"): 80,
        (2024, "09001", "DEMOCRAT"): 11,
        (2024, "09001", "REPUBLICAN"): 12,
    }


def test_staged_labels_are_normalised(spark):
    rows = stage_returns(returns_df(spark)).collect()
    assert {r["office"] for r in rows} == {"US PRESIDENT"}
    assert {r["state_po"] for r in rows} == {"AA", "BB", "CC"}
    assert {r["county_name"] for r in rows} == {"Alder", "Birch", "Cedar"}


def test_staged_demographics(spark):
    rows = {r["county_fips"]: r for r in stage_demographics(survey_df(spark)).collect()}
    assert set(rows) == {"01001", "12005", "35013"}
    assert rows["12005"]["median_household_income"] is None
    assert rows["35013"]["pop_bachelors_plus"] is None
    assert rows["01001"]["pop_bachelors_plus"] == 200


def test_golden_mart(spark):
    m = mart_rows(spark)
    assert set(m) == {"01001-2020-US PRESIDENT", "01001-2024-US PRESIDENT", "12005-2024-US PRESIDENT"}
    a20, a24, b24 = m["01001-2020-US PRESIDENT"], m["01001-2024-US PRESIDENT"], m["12005-2024-US PRESIDENT"]
    assert (a20["dem_votes"], a20["rep_votes"], a20["two_party_votes"], a20["dem_two_party_share"]) == (40, 60, 100, 0.4)
    assert (a24["dem_votes"], a24["rep_votes"], a24["dem_two_party_share"]) == (50, 150, 0.25)
    assert (b24["dem_votes"], b24["rep_votes"], b24["dem_two_party_share"]) == (80, 0, 1.0)
    assert a20["pct_bachelors_plus"] == 0.25 and a20["pct_white_nh"] == 0.6 and a20["pct_hispanic"] == 0.1
    assert b24["median_household_income"] is None and b24["pct_bachelors_plus"] is None
    assert b24["pct_black_nh"] == 0.25


def test_golden_report_warns_on_two_orphans(spark):
    r = report(spark)
    assert r.pop("returns_fips_in_census") == (2, "warn")
    assert all(v == (0, "pass") for v in r.values()) and len(r) == 6


def test_two_total_rows_are_summed(spark):
    rows = returns_rows() + [[2020, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "TOTAL", 5]]
    assert staged(spark, rows)[(2020, "01001", "DEMOCRAT")] == 45


def test_null_total_is_zero_beside_modes_and_null_alone(spark):
    total, absentee = ([2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", *mode] for mode in (["TOTAL", None], ["ABSENTEE", 9]))
    unnamed = [*absentee[:6], None, 9]
    for beside in ([absentee], [unnamed], [absentee, absentee]):
        assert staged(spark, [total, *beside]) == {(2024, "01001", "DEMOCRAT"): 0}
    assert staged(spark, [total]) == staged(spark, [total, total]) == {(2024, "01001", "DEMOCRAT"): None}


def test_only_the_exact_label_is_a_total(spark):
    rows = [
        [2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "TOTAL VOTES", 9],
        [2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "ABSENTEE", 9],
    ]
    assert staged(spark, rows) == {(2024, "01001", "DEMOCRAT"): 18}


def test_integer_and_text_codes_stage_alike(spark):
    as_text = returns_df(spark).withColumn("county_fips", F.col("county_fips").cast("string"))
    padded = as_text.withColumn("county_fips", F.lpad("county_fips", 5, "0"))
    a = sorted(tuple(r) for r in stage_returns(returns_df(spark)).collect())
    assert a == sorted(tuple(r) for r in stage_returns(as_text).collect())
    assert a == sorted(tuple(r) for r in stage_returns(padded).collect())


def test_floating_point_codes_are_rejected(spark):
    df = returns_df(spark).withColumn("county_fips", F.col("county_fips").cast("double"))
    with pytest.raises(TypeError):
        stage_returns(df)


def test_zero_votes_give_null_share_and_fail_range(spark):
    rows = edit(returns_rows(), lambda r: r[2] == "Birch", candidatevotes=0)
    m = mart_rows(spark, rows)
    assert m["12005-2024-US PRESIDENT"]["dem_two_party_share"] is None
    s = stage_returns(returns_df(spark, rows))
    rep = {r["check_name"]: r for r in mart_report(build_mart(s, stage_demographics(survey_df(spark)))).collect()}
    assert rep["mart_share_in_range"]["status"] == "error"


def test_null_votes_alone_stay_null(spark):
    rows = edit(returns_rows(), lambda r: r[2] == "Birch", candidatevotes=None)
    b = mart_rows(spark, rows)["12005-2024-US PRESIDENT"]
    assert (b["dem_votes"], b["rep_votes"], b["two_party_votes"], b["dem_two_party_share"]) == (None, 0, None, None)


def test_second_state_gives_duplicate_key(spark):
    rows = edit(returns_rows(), lambda r: r[0] == 2020 and r[5] == "REPUBLICAN", state_po="ZZ")
    s = stage_returns(returns_df(spark, rows))
    m = build_mart(s, stage_demographics(survey_df(spark)))
    rep = {r["check_name"]: (r["failures"], r["status"]) for r in mart_report(m).collect()}
    assert rep["mart_key_unique"] == (1, "error")
    conflicts = state_conflicts(s).collect()
    assert [(r["county_fips"], r["election_year"], list(r["states"])) for r in conflicts] == [
        ("01001", 2020, ["AA", "ZZ"])
    ]


def test_repeated_survey_row_fails_uniqueness(spark):
    srows = survey_rows() + [survey_rows()[0], survey_rows()[0]]
    assert report(spark, srows=srows)["census_fips_unique"] == (1, "error")


def test_negative_population_is_nulled_and_fails_presence(spark):
    srows = survey_rows()
    srows[0][1] = -1
    assert report(spark, srows=srows)["census_no_sentinels"] == (0, "pass")
    s = stage_returns(returns_df(spark))
    m = build_mart(s, stage_demographics(survey_df(spark, srows)))
    rep = {r["check_name"]: (r["failures"], r["status"]) for r in mart_report(m).collect()}
    assert rep["mart_population_not_null"] == (2, "error")


def test_zero_income_is_kept_and_caught(spark):
    srows = survey_rows()
    srows[0][2] = 0
    assert report(spark, srows=srows)["census_no_sentinels"] == (1, "error")


def test_false_match_is_flagged(spark):
    rows = edit(returns_rows(), lambda r: r[2] == "Cedar", county_fips=35013)
    r = report(spark, rows)
    assert r["returns_fips_in_census"] == (0, "pass")
    suspects = name_mismatches(returns_df(spark, rows), stage_demographics(survey_df(spark))).collect()
    assert [(x["county_fips"], x["county_name"]) for x in suspects] == [("35013", "Cedar")]


def test_null_year_fails_presence(spark):
    rows = edit(returns_rows(), lambda r: r[2] == "Birch", year=None)
    assert report(spark, rows)["returns_year_not_null"] == (1, "error")


def test_removing_the_padding_raises_orphans(spark):
    raw = returns_df(spark).withColumn("county_fips", F.col("county_fips").cast("string"))
    s = stage_returns(raw).withColumn("county_fips", F.ltrim(F.regexp_replace("county_fips", "^0+", "")))
    c = stage_demographics(survey_df(spark))
    assert orphan_returns(s, c).count() == 6


@pytest.mark.parametrize("orphans,status", [(0, "pass"), (1, "warn"), (1000, "warn"), (1001, "error")])
def test_orphan_thresholds(spark, orphans, status):
    rows = [[2024, "ZZ", f"Ghost {i}", 90000 + i, "US PRESIDENT", "DEMOCRAT", "TOTAL", 1] for i in range(orphans)]
    rows += [[2024, "AA", "Alder", 1001, "US PRESIDENT", "DEMOCRAT", "TOTAL", 1]]
    assert report(spark, rows)["returns_fips_in_census"] == (orphans, status)
