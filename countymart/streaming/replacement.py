"""Tallies that follow whole snapshots as they stream in, the newest file replacing all before it.

Lines may come in any order and mixture of files. The state is a table of running sums, one
row for each tally of the newest file seen so far, and one row that only names that file. Each
micro-batch adds its lines of the newest file, so its cost follows the batch and the tallies,
not the lines of earlier batches. When a newer file begins, everything older drops out. The
state remembers which batch it holds last, so a batch that runs again after a stop isn't
added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.operators.aggregates import conditional_sum
from countymart.plans.inputs import RETURNS
from countymart.plans.staging import STAGED_RETURNS_COLUMNS, STAGED_RETURNS_KEY, clean_lines, two_party_lines
from countymart.session import new_run_dir
from countymart.sources.tables import ManagedTable
from countymart.streaming.returns import run_batches, table_stream


def partial_tallies(lines: DataFrame) -> DataFrame:
    """What each tally needs of these lines, in a form that can be added up: votes of TOTAL lines and of all lines."""
    is_total = F.col("vote_mode") == "TOTAL"
    return two_party_lines(clean_lines(lines, "source_file")).groupBy("source_file", *STAGED_RETURNS_KEY).agg(
        F.min("county_name").alias("county_name"),
        F.count_if(is_total).alias("totals"),
        conditional_sum(is_total, "candidate_votes").alias("total_votes"),
        F.sum("candidate_votes").alias("all_votes"),
    )


def added(tallies: DataFrame) -> DataFrame:
    """Partial tallies of the same key as one."""
    return tallies.groupBy("source_file", *STAGED_RETURNS_KEY).agg(
        F.min("county_name").alias("county_name"), *(F.sum(c).alias(c) for c in ("totals", "total_votes", "all_votes"))
    )


def staged(state: DataFrame) -> DataFrame:
    """The staged returns that the state stands for. A total replaces the per-mode lines beside it."""
    votes = F.when(F.col("totals") > 0, F.col("total_votes")).otherwise(F.col("all_votes"))
    return state.where(F.col("office").isNotNull()).withColumn("candidate_votes", votes).select(*STAGED_RETURNS_COLUMNS)


def follow_snapshots(lines: DataFrame, state: ManagedTable, checkpoint: str) -> None:
    """Keep `state` at the tallies of the newest snapshot among all `lines` streamed so far."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = state.current()
        if version and str(batch_id) in version.pieces:
            return
        batch = batch.persist()
        held = state.read() if version else None
        names = [rows.agg(F.max("source_file")).first()[0] for rows in (batch, held) if rows is not None]
        newest = max((name for name in names if name is not None), default=None)
        lines = batch.where(F.col("source_file") == newest)
        # The file counts as the newest even if none of its lines makes a tally.
        mark = lines.select("source_file").limit(1)
        now = partial_tallies(lines).unionByName(mark, allowMissingColumns=True)
        if held is not None:
            now = held.where(F.col("source_file") == newest).unionByName(now)
        state.replace(added(now), piece=batch_id)
        batch.unpersist()

    run_batches(lines, checkpoint, sink, "append")


def streaming_snapshot_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """The staged returns after all landed lines, of every snapshot, have streamed in."""
    root = new_run_dir(spark, "snapshot_replacement")
    state = ManagedTable(spark, f"{root}/tallies")
    follow_snapshots(table_stream(spark, folder, RETURNS), state, f"{root}/checkpoint")
    return staged(state.read())
