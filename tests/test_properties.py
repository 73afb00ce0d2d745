"""Properties of staging and merging over generated rows, and the shape of the mart's plan."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from countymart.plans.mart import build_mart, two_party_demographics_mart
from countymart.plans.staging import stage_demographics, stage_returns
from tests.fixtures import returns_df, survey_df

# Generated return lines for made-up counties 1001 and 12005.
votes = st.one_of(st.none(), st.integers(0, 500))
line = st.tuples(
    st.sampled_from([2020, 2024]),
    st.sampled_from(["AA", " aa "]),
    st.sampled_from([1001, 12005]),
    st.sampled_from(["US PRESIDENT", "us president "]),
    st.sampled_from(["DEMOCRAT", "republican", "GREEN"]),
    st.sampled_from(["TOTAL", "ABSENTEE", "ELECTION DAY", None]),
    votes,
)


def _rows(lines):
    return [[y, s, f"County {c}", c, o, p, m, v] for y, s, c, o, p, m, v in lines]


def _staged(spark, rows):
    return sorted(tuple(r) for r in stage_returns(returns_df(spark, rows)).drop("county_name").collect())


@settings(max_examples=12, deadline=None)
@given(st.lists(line, min_size=1, max_size=12), st.lists(st.tuples(st.sampled_from(["ABSENTEE", "MAIL", None]), votes), max_size=4))
def test_modes_beside_a_reported_total_change_nothing(spark, lines, extra):
    rows = _rows(lines)
    totals = [r for r in rows if r[6] == "TOTAL" and r[7] is not None]
    if not totals:
        rows.append([2024, "AA", "County 1001", 1001, "US PRESIDENT", "DEMOCRAT", "TOTAL", 5])
        totals = [rows[-1]]
    before = _staged(spark, rows)
    t = totals[0]
    more = rows + [[t[0], t[1], t[2], t[3], t[4], t[5], mode, v] for mode, v in extra]
    assert _staged(spark, more) == before


@settings(max_examples=8, deadline=None)
@given(st.lists(line, min_size=1, max_size=10))
def test_integer_and_text_codes_give_the_same_mart(spark, lines):
    raw = returns_df(spark, _rows(lines))
    demo = stage_demographics(survey_df(spark))
    a = sorted(tuple(r) for r in build_mart(stage_returns(raw), demo).drop("county_name").collect())
    as_text = raw.withColumn("county_fips", F.lpad(F.col("county_fips").cast("string"), 5, "0"))
    b = sorted(tuple(r) for r in build_mart(stage_returns(as_text), demo).drop("county_name").collect())
    assert a == b


def test_mart_plan_has_no_python_or_cartesian_and_prunes_columns(spark, sf001):
    plan = two_party_demographics_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = [line for line in plan.splitlines() if "county_returns.parquet" in line and "ReadSchema" in line]
    assert scans and all("precinct" not in s and "candidate:" not in s and "totalvotes" not in s for s in scans)
    assert any("PushedFilters: [IsNotNull(source_file), EqualTo(source_file,ScalarSubquery" in s for s in scans)
