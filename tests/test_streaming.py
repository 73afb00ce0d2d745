"""Streaming jobs fed in several files and batches, in shuffled order, with a restart."""

import random

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from countymart.plans.mart import build_mart
from countymart.plans.staging import stage_demographics, stage_returns
from countymart.streaming.payloads import streaming_payload_validation
from countymart.streaming.replacement import streaming_snapshot_replacement
from countymart.streaming.returns import (
    daily_counts,
    latest_status,
    returns_stream,
    run_daily_counts,
    run_mart_upsert,
    run_orphan_monitor,
    streaming_daily_report_counts,
    streaming_mart_upsert,
    streaming_orphan_monitor,
    streaming_returns_tally,
    streaming_tally,
)
from tests.compare import assert_same_rows

SNAPSHOT = "countypres_2000-2024.csv"


def _pieces(spark, sf001, tmp_path, n):
    """The returns table split into `n` Parquet files named county_returns-<i>.parquet."""
    folder = tmp_path / "landing"
    folder.mkdir()
    table = pq.read_table(f"{sf001}/county_returns.parquet")
    idx = list(range(table.num_rows))
    random.Random(3).shuffle(idx)
    for i in range(n):
        pq.write_table(table.take(idx[i::n]), folder / f"county_returns-{i:03d}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def table_folders(spark, sf001, tmp_path_factory):
    """The tables as Spark writes them: each a folder of part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("county_returns", "acs_county", "acs_payloads"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        streaming_daily_report_counts,
        streaming_mart_upsert,
        streaming_orphan_monitor,
        streaming_payload_validation,
        streaming_returns_tally,
        streaming_snapshot_replacement,
    ],
)
def test_streams_read_tables_that_are_folders_of_parts(spark, sf001, table_folders, query):
    got, want = (query(spark, folder).drop("county_name").toPandas() for folder in (table_folders, sf001))
    assert len(want)
    assert_same_rows(got, want)


def test_tally_over_many_batches_equals_batch_staging(spark, sf001, tmp_path):
    folder = _pieces(spark, sf001, tmp_path, 5)
    root = str(tmp_path / "run")
    got = streaming_tally(spark, returns_stream(spark, folder, max_files_per_trigger=1), root)
    want = stage_returns(spark.read.parquet(f"{sf001}/county_returns.parquet"))
    assert_same_rows(got.drop("county_name").toPandas(), want.drop("county_name").toPandas())


def test_tally_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    table = pq.read_table(f"{sf001}/county_returns.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "county_returns-000.parquet")
    root = str(tmp_path / "run")
    streaming_tally(spark, returns_stream(spark, str(folder)), root)
    pq.write_table(table.slice(half), folder / "county_returns-001.parquet")
    got = streaming_tally(spark, returns_stream(spark, str(folder)), root)
    want = stage_returns(spark.read.parquet(f"{sf001}/county_returns.parquet"))
    assert_same_rows(got.drop("county_name").toPandas(), want.drop("county_name").toPandas())


def test_mart_upsert_and_orphan_monitor_over_batches(spark, sf001, tmp_path):
    folder = _pieces(spark, sf001, tmp_path, 4)
    demo = stage_demographics(spark.read.parquet(f"{sf001}/acs_county.parquet"))
    lines = returns_stream(spark, folder, max_files_per_trigger=1)
    got = run_mart_upsert(spark, lines, demo, str(tmp_path / "mart"))
    want = build_mart(stage_returns(spark.read.parquet(f"{sf001}/county_returns.parquet")), demo)
    assert_same_rows(got.drop("county_name").toPandas(), want.drop("county_name").toPandas())

    log = run_orphan_monitor(spark, returns_stream(spark, folder, max_files_per_trigger=1), demo, str(tmp_path / "mon"))
    assert log.count() == 4
    final = latest_status(log).first()
    staged = stage_returns(spark.read.parquet(f"{sf001}/county_returns.parquet"))
    orphans = staged.join(demo.select("county_fips"), "county_fips", "left_anti").count()
    assert (final["failures"], final["status"]) == (orphans, "warn" if 0 < orphans <= 1000 else ("pass" if orphans == 0 else "error"))


def _csv(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


CSV_HEADER = (
    "year,state,state_po,county_name,county_fips,office,candidate,party,candidatevotes,totalvotes,"
    "version,mode,precinct,reported_at"
)


def _line(year, votes):
    # A made-up return line.
    return f"{year},AAA,AA,Alder,1001,US PRESIDENT,X,DEMOCRAT,{votes},NA,20250101,TOTAL,NA,{year}-11-05 01:00:00"


def test_daily_counts_over_batches_equal_one_count(spark, sf001, tmp_path):
    folder = _pieces(spark, sf001, tmp_path, 3)
    got = run_daily_counts(spark, returns_stream(spark, folder, max_files_per_trigger=1), str(tmp_path / "run"))
    lines = spark.read.parquet(f"{sf001}/county_returns.parquet").where(F.col("source_file") == SNAPSHOT)
    assert_same_rows(got.toPandas(), daily_counts(lines).toPandas())
