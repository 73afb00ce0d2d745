"""Return lines as a stream: running tallies, daily counts, the gate and the mart.

Lines may arrive in any order and batching, late ones included whatever
their report time. The streaming tally keeps, per staged group, exactly the
state the TOTAL-preferring rule needs (count of TOTAL lines, the sum over
TOTAL lines, the sum over all lines, a county name) in Spark's checkpointed
state store, so a restart resumes without losing or double counting a line.
Each micro-batch emits only the groups it changed (update mode), and the
sinks upsert those into tables; the gate and the mart are recomputed only for
the keys a batch touched.

No watermark is set: a correction may arrive months after election day and
must still update its group. The state is one entry per staged group (county
x year x party), which the aggregation bounds, not the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.functions import normalize_label
from countymart.operators.quality import Severity
from countymart.plans.checks import ORPHAN_CHECK, STAGING_SEVERITIES, orphan_returns
from countymart.plans.inputs import DEFAULT_VINTAGE, NEWEST_SNAPSHOT_FILE, RETURNS, survey_table
from countymart.plans.mart import MART_GRAIN, build_mart
from countymart.plans.staging import STAGED_RETURNS_KEY, stage_demographics, stage_returns
from countymart.session import new_run_dir
from countymart.sources.tables import ManagedTable
from countymart.streaming.sinks import append_epoch, upsert

BatchHook = Callable[[DataFrame, int], None]


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """What is named `<name>*.parquet` in `folder`, read as a stream. Each may be a file or a folder of part files.

    Files landing later (say `<name>-0002.parquet`, or one more part) are picked up by the next
    trigger; files already processed are remembered in the checkpoint.
    """
    landed = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def returns_stream(
    spark: SparkSession,
    folder: str,
    source_file: str = NEWEST_SNAPSHOT_FILE,
    max_files_per_trigger: int | None = None,
    name: str = RETURNS,
) -> DataFrame:
    """Lines of one snapshot file, streamed from the return-line files in `folder`."""
    lines = table_stream(spark, folder, name, max_files_per_trigger)
    return lines.where(F.col("source_file") == F.lit(source_file)).drop("source_file")


def run_batches(stream: DataFrame, checkpoint: str, sink: BatchHook, mode: str = "update") -> None:
    """Hand every micro-batch that has arrived to `sink`, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_tally(
    lines: DataFrame, tally: ManagedTable, checkpoint: str, after_batch: BatchHook | None = None
) -> None:
    """Keep `tally` equal to the staged returns of all lines seen so far."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        upsert(tally, batch, STAGED_RETURNS_KEY)
        if after_batch is not None:
            after_batch(batch, epoch_id)
        batch.unpersist()

    run_batches(stage_returns(lines), checkpoint, sink)


def streaming_tally(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    tally = ManagedTable(spark, f"{root}/staged_returns", partition_col="election_year")
    run_tally(lines, tally, f"{root}/checkpoints/tally")
    return tally.read()


def streaming_returns_tally(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "returns_tally")
    return streaming_tally(spark, returns_stream(spark, folder), root)


def daily_counts(lines: DataFrame) -> DataFrame:
    """Per state and calendar day of report: lines and presidential votes."""
    pres = normalize_label("office") == F.lit("US PRESIDENT")
    return (
        lines.select(
            normalize_label("state_po").alias("state_po"),
            F.to_date("reported_at").alias("day"),
            F.when(pres, F.col("candidatevotes")).alias("pres"),
        )
        .groupBy("state_po", "day")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("pres"), F.lit(0).cast("long")).alias("pres_votes"))
    )


def run_daily_counts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    table = ManagedTable(spark, f"{root}/daily_report_counts")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        upsert(table, batch, ["state_po", "day"])
        batch.unpersist()

    run_batches(daily_counts(lines), f"{root}/checkpoints/daily", sink)
    out = table.read()
    return out if out is not None else daily_counts(lines.sparkSession.createDataFrame([], lines.schema))


def streaming_daily_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "daily_counts")
    return run_daily_counts(spark, returns_stream(spark, folder), root)


def run_orphan_monitor(spark: SparkSession, lines: DataFrame, demographics: DataFrame, root: str) -> DataFrame:
    """After every batch, log the running orphan count and its grade; returns the log."""
    tally = ManagedTable(spark, f"{root}/staged_returns", partition_col="election_year")
    log = ManagedTable(spark, f"{root}/orphan_monitor")
    severity: Severity = STAGING_SEVERITIES[ORPHAN_CHECK]

    def after(batch: DataFrame, epoch_id: int) -> None:
        failures = orphan_returns(tally.read(), demographics).agg(F.count(F.lit(1)).alias("failures"))
        row = failures.select(
            F.lit(epoch_id).cast("long").alias("epoch"),
            F.lit(ORPHAN_CHECK).alias("check_name"),
            "failures",
            severity.status(F.col("failures")).alias("status"),
        )
        append_epoch(log, row, epoch_id)

    run_tally(lines, tally, f"{root}/checkpoints/tally", after)
    return log.read()


def latest_status(log: DataFrame) -> DataFrame:
    """The newest logged row, as (check_name, failures, status)."""
    newest = log.agg(F.max("epoch")).scalar()
    return log.where(F.col("epoch") == newest).select("check_name", "failures", "status")


def streaming_orphan_monitor(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    root = new_run_dir(spark, "orphan_monitor")
    demographics = stage_demographics(survey_table(spark, folder), vintage)
    log = run_orphan_monitor(spark, returns_stream(spark, folder), demographics, root)
    return latest_status(log)


def run_mart_upsert(spark: SparkSession, lines: DataFrame, demographics: DataFrame, root: str) -> DataFrame:
    """Keep a mart current: after each batch, rebuild and upsert the touched keys."""
    tally = ManagedTable(spark, f"{root}/staged_returns", partition_col="election_year")
    mart = ManagedTable(spark, f"{root}/county_vote_x_demographics", partition_col="election_year")

    def after(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select(*MART_GRAIN).distinct()
        staged = tally.read().join(touched, MART_GRAIN, "left_semi")
        upsert(mart, build_mart(staged, demographics), MART_GRAIN)

    run_tally(lines, tally, f"{root}/checkpoints/tally", after)
    return mart.read()


def streaming_mart_upsert(spark: SparkSession, folder: str, vintage: int = DEFAULT_VINTAGE) -> DataFrame:
    root = new_run_dir(spark, "mart_upsert")
    demographics = stage_demographics(survey_table(spark, folder), vintage)
    return run_mart_upsert(spark, returns_stream(spark, folder), demographics, root)


# The same results stated as DuckDB SQL over the landed tables, for tests ----

DAILY_COUNTS_SQL = """
SELECT upper(trim(state_po)) AS state_po, CAST(reported_at AS DATE) AS day, count(*) AS lines,
       CAST(coalesce(sum(candidatevotes) FILTER (WHERE upper(trim(office)) = 'US PRESIDENT'), 0) AS BIGINT) AS pres_votes
FROM county_returns WHERE source_file = 'countypres_2000-2024.csv'
GROUP BY 1, 2
"""
