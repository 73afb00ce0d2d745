"""Versioned tables, snapshot loads and incremental maintenance."""

import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F
from countymart.sources.tables import ManagedTable


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_replace_is_atomic_and_failed_write_keeps_old(spark, tmp_path):
    t = ManagedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    t.replace(spark.range(3))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        t.replace(bad)
    assert rows_of(t.read(), "id") == [(0,), (1,), (2,)]
    t.replace(spark.range(2))
    assert rows_of(t.read(), "id") == [(0,), (1,)]


def test_partition_replacement_keeps_other_partitions(spark, tmp_path):
    t = ManagedTable(spark, str(tmp_path / "p"), partition_col="y")
    t.replace(spark.createDataFrame([(1, 2020), (2, 2024)], "v long, y long"))
    t.replace_pieces(spark.createDataFrame([(3, 2024), (4, 2028)], "v long, y long"))
    assert rows_of(t.read(), "v", "y") == [(1, 2020), (3, 2024), (4, 2028)]
    assert t.read().columns == ["v", "y"]


def test_uncommitted_stage_is_invisible(spark, tmp_path):
    t = ManagedTable(spark, str(tmp_path / "s"))
    t.replace(spark.range(1))
    t.stage(spark.range(10))
    assert t.read().count() == 1


def test_adopt_reads_existing_files_untouched(spark, tmp_path):
    src = str(tmp_path / "old.parquet")
    spark.range(4).withColumn("y", F.col("id") % 2).write.parquet(src)
    before = sorted(os.listdir(src))
    t = ManagedTable(spark, str(tmp_path / "adopted"), partition_col="y")
    t.adopt(src)
    assert t.read().count() == 4
    assert not t.takes_pieces(t.read().schema)
    t.replace(spark.range(2).withColumn("y", F.lit(0).cast("long")))
    assert t.read().count() == 2 and sorted(os.listdir(src)) == before


def _write_csv(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


HEADER = "year,state,state_po,county_name,county_fips,office,candidate,party,candidatevotes,totalvotes,version,mode,precinct,reported_at"
# Made-up snapshot lines; the second keeps a quoted comma, outer blanks and an accent.
LINE_A = "2020,AAA,AA,Alder,1001,US PRESIDENT,X,DEMOCRAT,40,100,20210101,TOTAL,NA,2020-11-04 01:00:00"
LINE_B = '2024,BBB,bb," Peña, Sur ",12005,US PRESIDENT,"Y ""Z""",REPUBLICAN,NA,NA,20250101,TOTAL,P-1,2024-11-06 02:00:00'


def test_each_audit_run_replaces_the_table_of_the_last(spark, sf0001, odd_dir):
    from countymart.plans.checks import orphan_returns_audit
    from countymart.session import work_root

    table = ManagedTable(spark, f"{work_root(spark)}/countymart/audits/orphan_returns_audit")
    for folder in (odd_dir, sf0001):
        assert sorted(map(str, orphan_returns_audit(spark, folder).collect())) == sorted(map(str, table.read().collect()))


def test_a_second_writer_from_the_same_version_fails(spark, tmp_path):
    table = ManagedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(1))
    version = table.current()
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError, match="another run"):
        table.switch(version.schema, version.pieces, version.number)
    assert table.read().count() == 2


def test_names_show_every_write_and_vanish_with_the_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS named_tables")
    table = ManagedTable(spark, str(tmp_path / "t"), "y", "named_tables.t")
    shown = lambda: sorted((tuple(r) for r in spark.sql("SELECT y, v FROM named_tables.t").collect()), key=str)
    table.replace(spark.createDataFrame([(1, 2020), (2, 2024), (3, None)], "v long, y long"))
    table.replace_pieces(spark.createDataFrame([(5, 2024)], "v long, y long"))
    assert shown() == [(2020, 1), (2024, 5), (None, 3)]
    table.replace(table.read().limit(0))
    assert shown() == []
    ManagedTable(spark, str(tmp_path / "other"), "y", "named_tables.t").publish()
    assert not spark.catalog.tableExists("named_tables.t")


RETRIED_WRITE = """
import sys
from pyspark import TaskContext
from pyspark.sql import SparkSession
from countymart.operators.quality import counted_on_write

spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()

def stumble(batches):
    for batch in batches:
        yield batch
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("first attempt fails after its rows were counted")

rows, counts = counted_on_write(spark.range(0, 1000, 1, 4), {"odd": "id % 2 = 1", "none": "id < 0"})
rows.mapInArrow(stumble, "id long").write.parquet(sys.argv[1])
print("counted", counts.get)
"""


def test_counts_of_a_write_are_right_after_failed_tasks(tmp_path):
    """In a session of its own, as only some masters let tasks run again."""
    run = subprocess.run([sys.executable, "-c", RETRIED_WRITE, str(tmp_path / "out")], capture_output=True, text=True, env={**os.environ, "PYTHONPATH": os.getcwd()})
    assert "counted {'odd': 500, 'none': 0}" in run.stdout and "first attempt fails" in run.stderr
