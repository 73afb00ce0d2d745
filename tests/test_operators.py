"""Operators checked against plain-Python versions of the same rule."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countymart.functions import composite_code, normalize_label, surrogate_key, trim_text, zero_pad_code
from countymart.operators.asof import asof_match
from countymart.operators.ranking import exact_ntile, ranked
from countymart.operators.stats import correlation, least_squares
from countymart.plans.analysis import predicted_shares


def python_ntile(values: list, tiles: int) -> list[int]:
    n = len(values)
    base, rem = divmod(n, tiles)
    out = []
    for p in range(n):
        if p < rem * (base + 1):
            out.append(p // (base + 1) + 1)
        else:
            out.append(rem + (p - rem * (base + 1)) // max(base, 1) + 1)
    return out


def test_exact_ntile_matches_sorted_python(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([0.1, 0.2, 0.3, rng.random()]), f"{i:05d}") for g in range(4) for i in range(rng.randint(0, 60))]
    rows += [(9, 0.5, "00001"), (9, 0.5, "00002")]
    df = spark.createDataFrame(rows, "g int, x double, k string")
    got = {
        (r["g"], r["k"]): r["tile"]
        for r in exact_ntile(df, ["g"], [F.col("x").asc(), F.col("k").asc()], 5, partitions=7).collect()
    }
    want = {}
    for g in {r[0] for r in rows}:
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        for r, t in zip(part, python_ntile(part, 5)):
            want[(g, r[2])] = t
    assert got == want


def test_ntile_agrees_with_spark_window(spark):
    rows = [(i % 3, float(i % 17), f"{i:04d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, x double, k string")
    from pyspark.sql import Window

    w = Window.partitionBy("g").orderBy("x", "k")
    a = {(r["g"], r["k"]): r["tile"] for r in exact_ntile(df, ["g"], [F.col("x"), F.col("k")], 5, partitions=5).collect()}
    b = {(r["g"], r["k"]): r["t"] for r in df.withColumn("t", F.ntile(5).over(w)).collect()}
    assert a == b


def test_rank_ties_share_a_rank_across_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["A", "B"]), rng.choice([0.1, 0.2, 0.2, 0.3, None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "s string, x double, i int").where(F.col("x").isNotNull())
    got = {r["i"]: r["rank"] for r in ranked(df, ["s"], [F.col("x").desc()], method="rank", partitions=6).collect()}
    for s, x, i in rows:
        if x is None:
            continue
        assert got[i] == 1 + sum(1 for s2, x2, _ in rows if s2 == s and x2 is not None and x2 > x)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), min_size=0, max_size=40))
def test_row_number_is_a_permutation(spark, pairs):
    rows = [(g, v, i) for i, (g, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g int, v int, i int")
    got = ranked(df, ["g"], [F.col("v"), F.col("i")], partitions=4).collect()
    for g in {r[0] for r in rows}:
        ranks = sorted(r["rank"] for r in got if r["g"] == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_text_and_code_expressions(spark):
    # Labels with a tab, a no-break space and an ideographic space, made up for the test.
    df = spark.createDataFrame(
        [("\t us president ", 1001, 1, 1, None), ("　Democrat ", 12005, 12, 5, "x")],
        "label string, code long, st long, co long, maybe string",
    )
    rows = df.select(
        normalize_label("label").alias("n"),
        trim_text("label").alias("t"),
        zero_pad_code("code", 5).alias("p"),
        composite_code(("st", 2), ("co", 3)).alias("c"),
        surrogate_key(["p", "maybe"]).alias("k"),
    ).collect()
    assert [(r["n"], r["t"], r["p"], r["c"], r["k"]) for r in rows] == [
        ("US PRESIDENT", "us president", "01001", "01001", None),
        ("DEMOCRAT", "Democrat", "12005", "12005", "12005-x"),
    ]


def test_least_squares_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    rows = []
    for g in range(3):
        for _ in range(40):
            x1, x2 = rng.random(), rng.random()
            rows.append((g, 0.2 + 0.5 * x1 - 0.3 * x2 + 0.01 * rng.standard_normal(), x1, x2))
    rows += [(3, 0.5, 0.1, 0.2)] * 3
    rows += [(4, 0.1 * i, 0.1 * i, 0.2 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, y double, x1 double, x2 double")
    got = {r["g"]: r for r in least_squares(df, ["g"], "y", ["x1", "x2"], ["b1", "b2"]).collect()}
    for g in range(3):
        sub = np.array([r[1:] for r in rows if r[0] == g])
        X = np.column_stack([np.ones(len(sub)), sub[:, 1], sub[:, 2]])
        coef, *_ = np.linalg.lstsq(X, sub[:, 0], rcond=None)
        resid = sub[:, 0] - X @ coef
        r2 = 1 - resid @ resid / ((sub[:, 0] - sub[:, 0].mean()) @ (sub[:, 0] - sub[:, 0].mean()))
        assert got[g]["n"] == 40
        assert got[g]["intercept"] == pytest.approx(coef[0], rel=1e-7, abs=1e-9)
        assert got[g]["b1"] == pytest.approx(coef[1], rel=1e-7, abs=1e-9)
        assert got[g]["r_squared"] == pytest.approx(r2, rel=1e-7)
    assert got[3]["n"] == 3 and got[3]["intercept"] is None
    assert got[4]["n"] == 10 and got[4]["b1"] is None


def test_least_squares_keeps_a_fit_with_one_huge_value(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    x = np.column_stack([rng.random(51), rng.random(51)])
    x[50, 0] = 1e7
    y = 0.3 + x @ [0.5, -0.2] + 0.01 * rng.standard_normal(51)
    df = spark.createDataFrame([(1, *map(float, r)) for r in np.column_stack([y, x])], "g int, y double, x1 double, x2 double")
    got = least_squares(df, ["g"], "y", ["x1", "x2"], ["b1", "b2"]).first()
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(51), x]), y, rcond=None)
    assert [got["intercept"], got["b1"], got["b2"]] == pytest.approx(coef.tolist(), rel=1e-6)


def test_correlation_nulls_degenerate_groups(spark):
    rows = [(1, float(i), 2.0 * i + 1) for i in range(5)] + [(2, 1.0, 1.0), (3, 1.0, 2.0), (3, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r["g"]: (r["counties"], r["correlation"]) for r in correlation(df, ["g"], "x", "y").collect()}
    assert got[1][0] == 5 and got[1][1] == pytest.approx(1.0)
    assert got[2] == (1, None) and got[3] == (2, None)
    pdf = pd.DataFrame(rows[:5], columns=["g", "x", "y"])
    assert got[1][1] == pytest.approx(pdf.x.corr(pdf.y))


def test_asof_match_against_brute_force(spark):
    rng = random.Random(11)
    left = [(k, rng.choice([None, *range(1998, 2026, 2)]), i) for i, k in enumerate(rng.choice("abcde") for _ in range(300))]
    left += [(None, 2020, 1000)]
    # Key "e" has no right rows; ties (equal times) must match; NULL times never match.
    right = [(k, rng.choice([None, *range(2000, 2024, 3)])) for k in rng.choices("abcd", k=40)]
    right += [("a", 2010), ("a", 2010), (None, 2000)]
    ldf = spark.createDataFrame(left, "k string, t int, id int")
    rdf = spark.createDataFrame(right, "k string, v long")

    def brute(inner: bool) -> dict:
        out = {}
        for k, t, i in left:
            times = [v for rk, v in right if rk == k and k is not None and v is not None]
            if inner and not times:
                continue
            before = [v for v in times if t is not None and v <= t]
            out[i] = max(before) if before else None
        return out

    for inner in (False, True):
        got = asof_match(ldf, rdf, ["k"], "t", "v", "v", inner=inner)
        assert got.columns == ["k", "t", "id", "v"]
        rows = got.collect()
        assert len(rows) == len({r["id"] for r in rows})
        assert {r["id"]: r["v"] for r in rows} == brute(inner)


def test_predicted_shares_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.random((40, 4))
    y = 0.2 + x @ [0.3, -0.1, 0.2, 0.05] + rng.normal(0, 0.02, 40)
    y[7] += 0.5
    names = ["pct_bachelors_plus", "pct_white_nh", "pct_black_nh", "pct_hispanic", "dem_two_party_share"]
    rows = [(2024, f"{i:05d}", "AA", *map(float, x[i]), float(y[i])) for i in range(40)]
    rows += [(2020, "00001", "AA", 0.1, 0.1, 0.1, 0.1, 0.5), (2024, "99999", "AA", None, 0.1, 0.1, 0.1, 0.5)]
    mart = spark.createDataFrame(rows, "election_year long, county_fips string, state_po string, " + ", ".join(f"{n} double" for n in names))
    got = {r["county_fips"]: r for r in predicted_shares(mart).collect()}
    design = np.column_stack([np.ones(40), x])
    fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    spread = np.sqrt(((y - fitted) ** 2).sum() / 35)
    assert len(got) == 40 and all(abs(got[f"{i:05d}"]["predicted_share"] - fitted[i]) < 1e-9 for i in range(40))
    assert abs(got["00007"]["spread"] - spread) < 1e-9
    assert {int(c) for c, r in got.items() if r["unusual"]} == set(np.flatnonzero(np.abs(y - fitted) > 2 * spread))
