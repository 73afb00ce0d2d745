"""How each returns load compares with all before it, from summaries saved when they were loaded.

A load is read once. For each column its summary holds exact counts of lines and NULLs, and
two sketches that can be merged: one for distinct values and one for quantiles. Figures over
all loads so far come from merging saved sketches, so they cost the same however large the
old files were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countymart.plans.inputs import returns_table
from countymart.session import new_run_dir
from countymart.sources.tables import ManagedTable

# Sketch sizes: distinct counts then stray by about 0.8 %, ranks by about 0.3 %.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 1000


def _summary(column: T.StructField) -> Column:
    """The column's summary over all lines, as one struct."""
    value = F.col(column.name)
    whole = isinstance(column.dataType, T.LongType)
    exact = value if whole else value.cast("string")
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count("*").alias("lines"),
        F.count_if(value.isNull()).alias("nulls"),
        F.hll_sketch_agg(exact, DISTINCT_LOG_SIZE).alias("distinct_sketch"),
        (F.kll_sketch_agg_bigint(value, QUANTILE_SIZE) if whole else F.lit(None).cast("binary")).alias("rank_sketch"),
    )


def summarised(lines: DataFrame) -> DataFrame:
    """One row for each column of `lines`, from one pass over them."""
    return lines.agg(F.array(*map(_summary, lines.schema)).alias("columns")).select(F.inline("columns"))


def record_load(history: ManagedTable, load: str, lines: DataFrame) -> None:
    """Save the summary of `load`. A load that is already in the history is not read again."""
    version = history.current()
    if version is None or load not in version.pieces:
        history.replace_piece(load, summarised(lines).withColumn("source_file", F.lit(load)))


def compared(history: DataFrame) -> DataFrame:
    """Every load's figures beside those of it and all earlier loads together; loads follow each other by name."""
    so_far = Window.partitionBy("column_name").orderBy("source_file")
    lines = F.col("lines") - F.col("nulls")

    def median(sketch: Column, values: Column) -> Column:
        return F.when(values > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)))

    merged = history.select(
        "*",
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_merged"),
        F.kll_merge_agg_bigint("rank_sketch").over(so_far).alias("rank_merged"),
        F.sum(lines).over(so_far).alias("values"),
    )
    return merged.select(
        "source_file",
        "column_name",
        "lines",
        "nulls",
        F.hll_sketch_estimate("distinct_sketch").alias("distinct_in_file"),
        F.greatest(F.hll_sketch_estimate("distinct_merged"), F.hll_sketch_estimate("distinct_sketch")).alias("distinct_so_far"),
        F.when(F.col("rank_sketch").isNotNull(), median(F.col("rank_sketch"), lines)).alias("median_in_file"),
        F.when(F.col("rank_sketch").isNotNull(), median(F.col("rank_merged"), F.col("values"))).alias("median_so_far"),
    )


def load_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's lines summarised as one load, in order of their names, and compared."""
    returns = returns_table(spark, folder)
    history = ManagedTable(spark, f"{new_run_dir(spark, 'load_history')}/load_summaries")
    for row in returns.select("source_file").distinct().orderBy("source_file").collect():
        record_load(history, row["source_file"], returns.where(F.col("source_file") == row["source_file"]).drop("source_file"))
    saved = history.read()
    return compared(summarised(returns.drop("source_file")).withColumn("source_file", F.lit("")).limit(0) if saved is None else saved)
