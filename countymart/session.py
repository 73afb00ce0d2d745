"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(the same place `DataFrame.checkpoint()` uses), so every executor can read what
another wrote and a lost executor loses nothing. Only a local-mode session
without that setting gets a private temporary folder; a cluster session
without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countymart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job `name`."""
    return f"{work_root(spark)}/countymart/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and saved in the shared checkpoint folder, lineage cut.

    Later readers re-read the saved copy instead of recomputing `df`, and a
    lost executor costs a re-read, not a recomputation from the raw tables.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
