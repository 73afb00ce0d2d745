"""Survey API responses graded as they land; unusable ones go to quarantine.

A request id seen before (a response landed twice) is dropped by streaming
deduplication, whose seen-id state lives in the checkpoint and so survives
restarts. Grading is stateless (JSON parsing and array checks per row).
Each micro-batch's verdicts and quarantined bodies are stored as that
batch's piece of two tables, so a replayed batch overwrites its own piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.plans.inputs import PAYLOADS
from countymart.session import new_run_dir
from countymart.sources.payloads import VALIDATION_COLUMNS, grade_bodies
from countymart.sources.tables import ManagedTable
from countymart.streaming.returns import table_stream
from countymart.streaming.sinks import append_epoch

QUARANTINE_COLUMNS = ["request_id", "vintage", "state_code", "requested_at", "verdict", "body"]


def run_payload_validation(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Grade each new request once; returns the verdicts of every request seen."""
    verdicts = ManagedTable(spark, f"{root}/payload_verdicts")
    quarantine = ManagedTable(spark, f"{root}/payload_quarantine")
    graded = grade_bodies(payloads.dropDuplicates(["request_id"]))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        append_epoch(verdicts, batch.select(*VALIDATION_COLUMNS), epoch_id)
        append_epoch(quarantine, batch.where(F.col("verdict") != "ok").select(*QUARANTINE_COLUMNS), epoch_id)
        batch.unpersist()

    query = (
        graded.writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoints/payloads")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = verdicts.read()
    return out if out is not None else spark.createDataFrame([], graded.select(*VALIDATION_COLUMNS).schema)


def streaming_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "payload_stream")
    return run_payload_validation(spark, table_stream(spark, folder, PAYLOADS), root)
