"""Jobs over the corpus tables: each applies one operator to its whole table.

All take `(spark, folder)`, where the folder holds `documents`, `pages`, `embeddings` and
`labels` as Parquet. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.llm import (
    byte_pairs,
    line_quality,
    manifest,
    mixture,
    neighbours,
    repeated_passages,
    shards,
    similar_documents,
    spellings,
    token_counts,
    toxic_spans,
    unigram,
    url_rules,
)
from countymart.plans.inputs import read_table

# Which page addresses a crawl keeps; where rules overlap, the longest decides.
CRAWL_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)

# The training mixture: the one large crawl against all smaller sources, and languages in each.
MIXTURE_WEIGHTS = {
    ("crawl",): 0.3,
    ("sites",): 0.7,
    **{(domain, lang): weight for domain in ("crawl", "sites") for lang, weight in (("en", 0.6), ("de", 0.15), ("fr", 0.15), ("es", 0.1))},
}
LARGE_CRAWL = "src0"

CONTEXT_TOKENS = 4096
SHARDS = 40

# A document is rejected if its host's boilerplate makes up more than this share of its words.
DEPLETED = 0.7


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


def mixture_levels() -> dict[str, Column]:
    domain = F.when(F.col("source") == LARGE_CRAWL, "crawl").otherwise("sites")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, the rule that decides on it and the verdict."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    cut = repeated_passages.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents.similar_documents(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture of half the corpus's size, once for each epoch they are read in."""
    documents = read_table(spark, folder, "documents")
    mixed = mixture.mixed(documents, mixture_levels(), MIXTURE_WEIGHTS, share=0.5, epochs=2)
    return mixed.select("doc_id", "epoch", "source", "lang", mixture.word_count(F.col("text")).alias("n_words"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they exceed a context of 4,096."""
    counted = token_counts.counted(read_table(spark, folder, "documents"), tokenizer_model())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids, decoded again to prove that nothing is lost."""
    vocabulary = unigram.Vocabulary.of_model(tokenizer_model())
    encoded = unigram.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "exact", "token_ids")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text that they decode to."""
    vocabulary = byte_pairs.Vocabulary.of_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = byte_pairs.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "token_ids")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_pairs.decoded(ids, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def proofs(documents: DataFrame, claimed_chars: Column) -> DataFrame:
    """Proof that each document belongs to the dataset as it stands, tried on copies that claim another number of characters."""
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    stored, claimed = (manifest.digest(manifest.record(list(values.values()))) for values in (fields, fields | {"n_chars": claimed_chars}))
    rows = documents.select("doc_id", "lang", stored.alias("stored"), F.when(~claimed_chars.eqNullSafe(F.col("n_chars")), claimed).alias("claimed"))
    built = manifest.build(rows, "lang", ["doc_id"], F.col("stored"))
    return manifest.proved(built, F.col("claimed")).select(
        "doc_id", "leaf", "subroot", F.lit(built.root).alias("root"), F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified"
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's hash, its proof and the root of the dataset."""
    return proofs(read_table(spark, folder, "documents"), F.col("n_chars"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the spelling that it is a variant of."""
    words = read_table(spark, folder, "documents").select(F.explode(spellings.letter_runs(F.col("text"))).alias("word"))
    return spellings.variants(spellings.counted(words))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, its text without boilerplate, and whether what is left of it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    counts = line_quality.measured(line_quality.without_boilerplate(documents, "source"))
    depleted = F.col("boilerplate_words") > DEPLETED * F.col("n_words")
    left_fails = F.when(F.col("boilerplate_words").isNull(), False).otherwise(depleted | line_quality.text_breaks_rules(F.col("cleaned")))
    return counts.withColumn("kept", ~(F.col("base_failed") | left_fails)).drop("text", "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40 of nearly equal bytes, and its slot there."""
    placed = shards.sharded(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(key: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(F.encode(F.col(key).cast("string"), "utf-8")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity as learned from the labels, and where it is toxic."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    field = toxic_spans.learn(documents, read_table(spark, folder, "labels").filter(~held_out()))
    return toxic_spans.tagged(documents, field).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans"
    )
