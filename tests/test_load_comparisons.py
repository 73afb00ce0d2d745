"""Load summaries, backfilled corrections, streamed snapshots and vintage switches on hand-made and landed rows."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from countymart.plans import load_history, uncertainty
from countymart.plans.mart import two_party_demographics_mart
from countymart.plans.staging import stage_returns
from countymart.sources.tables import ManagedTable
from countymart.streaming.replacement import follow_snapshots, staged
from tests.fixtures import edit, returns_df, returns_rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Streamed snapshots -------------------------------------------------------------


def _land(spark, folder, name, source_file, rows):
    returns_df(spark, rows).withColumn("source_file", F.lit(source_file)).coalesce(1).write.parquet(f"{folder}/county_returns-{name}.parquet")


def _follow(spark, tmp_path, landing="in"):
    state = ManagedTable(spark, f"{tmp_path}/state")
    files = spark.readStream.schema(returns_df(spark).withColumn("source_file", F.lit("")).schema).option("recursiveFileLookup", "true")
    follow_snapshots(files.option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{landing}"), state, f"{tmp_path}/checkpoint")
    return state


def test_newer_snapshots_replace_older_ones_in_any_order(spark, tmp_path):
    old, new = returns_rows(), edit(returns_rows(), lambda r: r[0] == 2024, candidatevotes=7)
    new = [r for r in new if r[2] != "Birch"]
    _land(spark, f"{tmp_path}/in", "1", "b.csv", new[:4])
    _land(spark, f"{tmp_path}/in", "2", "a.csv", old)
    assert rows_of(staged(_follow(spark, tmp_path).read())) == rows_of(stage_returns(returns_df(spark, new[:4])))
    _land(spark, f"{tmp_path}/in", "3", "b.csv", new[4:])
    _land(spark, f"{tmp_path}/in", "4", "a.csv", old)
    assert rows_of(staged(_follow(spark, tmp_path).read())) == rows_of(stage_returns(returns_df(spark, new)))
    # A file of which no line counts still replaces everything before it.
    _land(spark, f"{tmp_path}/in", "5", "c.csv", [r for r in returns_rows() if r[3] is None])
    assert staged(_follow(spark, tmp_path).read()).count() == 0


def test_a_batch_that_runs_again_is_not_added_twice(spark, tmp_path, monkeypatch):
    _land(spark, f"{tmp_path}/in", "1", "a.csv", returns_rows())
    replace = ManagedTable.replace

    def stopped(table, df, piece="all"):
        replace(table, df, piece)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(ManagedTable, "replace", stopped)
    with pytest.raises(Exception, match="stopped after"):
        _follow(spark, tmp_path)
    monkeypatch.undo()
    assert rows_of(staged(_follow(spark, tmp_path).read())) == rows_of(stage_returns(returns_df(spark)))


# Load summaries -----------------------------------------------------------------


def test_load_figures_are_close_to_exact_ones(spark, sf001):
    returns = spark.read.parquet(f"{sf001}/county_returns.parquet").toPandas()
    found = {(r.source_file, r.column_name): r for r in load_history.load_profile_history(spark, sf001).collect()}
    assert len(found) == returns.source_file.nunique() * 14
    for (name, column), row in found.items():
        own, so_far = returns[returns.source_file == name][column], returns[returns.source_file <= name][column]
        assert (row.lines, row.nulls) == (len(own), own.isna().sum())
        for values, distinct, median in ((own, row.distinct_in_file, row.median_in_file), (so_far, row.distinct_so_far, row.median_so_far)):
            assert abs(distinct - values.nunique()) <= 0.05 * values.nunique()
            if column not in ("year", "county_fips", "candidatevotes", "totalvotes", "version"):
                assert median is None
                continue
            values = np.sort(values.dropna())
            low, high = np.searchsorted(values, median, "left") + 1, np.searchsorted(values, median, "right")
            assert low <= high and low - 0.01 * len(values) <= len(values) / 2 <= high + 0.01 * len(values)


def test_loads_are_summarised_once_and_do_not_depend_on_later_ones(spark, tmp_path):
    history = ManagedTable(spark, str(tmp_path / "history"))
    lines = returns_df(spark)
    load_history.record_load(history, "b", lines)
    load_history.record_load(history, "b", lines.withColumn("year", F.raise_error(F.lit("read again")).cast("long")))
    first = rows_of(load_history.compared(history.read()))
    load_history.record_load(history, "c", lines.limit(0))
    both = rows_of(load_history.compared(history.read()))
    assert [r for r in both if r[0] == "b"] == first and {r[2] for r in both if r[0] == "c"} == {0}
    assert {r[7] for r in both if r[:2] == ("c", "candidatevotes")} == {r[7] for r in first if r[1] == "candidatevotes"}


# Hidden sentinels ---------------------------------------------------------------


# Intervals ----------------------------------------------------------------------


def test_gap_intervals_agree_with_plain_redraws(spark, data_dir):
    mart = two_party_demographics_mart(spark, f"{data_dir}/sf0.1").where("election_year IN (2000, 2024)").persist()
    found = {r.election_year: r for r in uncertainty.gap_intervals(mart, 4000).collect()}
    draw = np.random.default_rng(1)
    for year, row in found.items():
        rows = mart.where((F.col("election_year") == year) & F.col("pct_bachelors_plus").isNotNull()).toPandas()
        rows = rows.sort_values(["pct_bachelors_plus", "county_fips", "state_po"]).dem_two_party_share.to_numpy(float)
        n, gaps = len(rows), []
        for _ in range(4000):
            drawn = rows[np.sort(draw.integers(n, size=n))]
            gaps.append(np.nanmean(drawn[n - n // 5 :]) - np.nanmean(drawn[: -(-n // 5)]))
        low, high = np.percentile(gaps, [2.5, 97.5])
        assert row.counties == n and row.low <= row.gap <= row.high
        assert abs(row.low - low) < 0.1 * (high - low) and abs(row.high - high) < 0.1 * (high - low)
    few = mart.limit(3)
    assert all(r.gap is None and r.low is None and r.high is None for r in uncertainty.gap_intervals(few, 500).collect())
    assert rows_of(uncertainty.gap_intervals(mart, 1000)) == rows_of(uncertainty.gap_intervals(mart.repartition(5), 1000))


# Corrections --------------------------------------------------------------------


# Vintage switches ---------------------------------------------------------------

# Made-up survey responses of one state, with the counties of the made-up returns.
ANSWERS = [
    ["Alder County", "1000", "50000", "40.5", "800", "120", "50", "20", "10", "1000", "600", "200", "100", "01", "001"],
    ["Birch County", "200", "-666666666", "19.0", "0", "0", "0", "0", "0", "200", "50", "50", "100", "12", "005"],
]
