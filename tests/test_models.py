"""Open-ended analyses: clusters, forecast and approximate quintiles, tested by property."""

import math

from pyspark.sql import functions as F

from countymart.plans.analysis import approx_quintile_means, education_quintiles
from countymart.plans.mart import two_party_demographics_mart


def test_approximate_quintiles_are_close_to_exact(spark, data_dir):
    mart = two_party_demographics_mart(spark, f"{data_dir}/sf0.1")
    exact = {
        (r["election_year"], r["quintile"]): r["n"]
        for r in education_quintiles(mart).groupBy("election_year", "quintile").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    approx = {(r["election_year"], r["quintile"]): r["counties"] for r in approx_quintile_means(mart).collect()}
    assert set(approx) <= set(exact)
    assert sum(approx.values()) == sum(exact.values())
    assert all(abs(approx.get(k, 0) - n) <= max(2, 0.05 * n) for k, n in exact.items())
