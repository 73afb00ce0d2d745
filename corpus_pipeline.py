"""From raw documents to token ids for training, in five stages.

Each stage works on all that the one before kept, and is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.llm import jobs, mixture, repeated_passages, similar_documents, toxic_spans, unigram
from countymart.plans.inputs import read_table
from countymart.session import new_run_dir

# Share of the words that the mixture takes from what it is given.
MIXTURE_SHARE = 0.8


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without a word that is likely toxic."""
    labels = read_table(spark, folder, "labels").filter(~jobs.held_out())
    field = toxic_spans.learn(read_table(spark, folder, "documents"), labels)
    return toxic_spans.tagged(documents, field).filter("toxicity < 0.5").select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates one row: that with the smallest id, or one without an id if none has any.

    An id may stand for several texts, so rows are told apart by id and text. Of rows
    that agree in both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text"))
    rows = documents.withColumn("__row", row)
    groups = similar_documents.similar_documents(rows, key="__row")
    first = groups.filter("__row = component_id").select("__row").distinct()
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that stand in an earlier one. Documents that lose all their text go."""
    cut = repeated_passages.without_repeats(documents, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    left = cut.withColumn("text", text).filter("n_removed = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mixture, each once."""
    return mixture.mixed(documents, jobs.mixture_levels(), jobs.MIXTURE_WEIGHTS, MIXTURE_SHARE).select(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return unigram.encoded(documents, unigram.Vocabulary.of_model(jobs.tokenizer_model())).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of `folder`; each result is saved in the shared work folder."""
    documents, saved = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{saved}/{name}")
        documents = spark.read.parquet(f"{saved}/{name}")
    return documents
