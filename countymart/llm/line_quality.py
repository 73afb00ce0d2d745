"""Quality rules for documents, with boilerplate found across the documents of a host.

Each document gets counts of its words, symbols and repeats, and two base rules on them.
Then lines are normalised and hashed, and documents are counted for each host and line.
Lines that too many of a host's documents share are boilerplate and are removed from its
texts. What is left decides on a document. All of it is column expressions and
aggregations; only hashes of lines are shuffled, unless there is too much boilerplate to
send to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countymart.session import checkpointed

SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]+"

# Boilerplate lines (their hashes) that are sent to all tasks; more are joined by host.
SENT_LINES = 1_000_000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once for the row, also where inner functions read it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def repeated_words(found: Column) -> Column:
    """How many words stand in a run of three that occurs twice or more among `found`."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        twice = lambda s, at, by: (F.get(by, at - 1)["run"].eqNullSafe(s["run"])) | (F.get(by, at + 1)["run"].eqNullSafe(s["run"]))
        starts = _let(placed, lambda by: F.sort_array(F.transform(F.filter(by, lambda s, at: twice(s, at, by)), lambda s: s["at"])))
        reach = _let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    runs = _let(
        hashes,
        lambda h: F.when(
            F.size(h) > 2,
            F.transform(F.slice(h, F.lit(1), F.size(h) - 2), lambda first, i: F.xxhash64(first, F.get(h, i + 1), F.get(h, i + 2))),
        ),
    )
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0)).cast("long")


def line_hashes(text: Column) -> Column:
    """Of every line the hash of its normal form (lower case, single blanks), NULL for a line without a word."""
    plain = F.split(F.regexp_replace(F.lower(text), r"[ \t\x0B-\r]+", " "), "\n")
    return F.transform(plain, lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def breaks_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """The base rules: a text needs 50 words, and at most half of them in repeated runs."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def text_breaks_rules(text: Column) -> Column:
    return _let(words(text), lambda found: breaks_rules(F.size(found), repeated_words(found)))


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with their counts and `base_failed`; a NULL text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^ \t-\r]")))
    counted = documents.withColumn("__words", words(F.col(text))).withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
            "n_repeat_words": repeated_words(F.col("__words")),
        }
    )
    return counted.drop("__words").withColumn("base_failed", breaks_rules(F.col("n_words"), F.col("n_repeat_words")))


def boilerplate_lines(
    documents: DataFrame, host: str, key: str = "doc_id", text: str = "text", limit_share: float = 0.01, limit_count: int = 20, enough: int = 1000
) -> DataFrame:
    """The hashes (`host`, `line`) of the lines that are boilerplate on their host.

    More than `limit_count` documents of the host must hold the line, and more than
    `limit_share` of them or more than `enough`. So a line in thousands of documents
    counts on a host of any size. Repeated rows are one document.
    """
    hosts = F.xxhash64(host).alias("host")
    held = documents.select(F.xxhash64(key, text).alias("document"), hosts, F.explode(F.array_distinct(line_hashes(F.col(text)))).alias("line"))
    sizes = documents.groupBy(hosts).agg(F.count("*").alias("documents"))
    return (
        held.filter("line IS NOT NULL").distinct().groupBy("host", "line").agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > limit_count)
        .join(sizes, "host")
        .filter((F.col("holders") > limit_share * F.col("documents")) | (F.col("holders") > enough))
        .select("host", "line")
    )


def without_boilerplate(documents: DataFrame, host: str, key: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """`documents` with `cleaned`, the text without its host's boilerplate lines, and `boilerplate_words`, how many words went.

    `limits` are those of `boilerplate_lines`. A text without such lines stays as it is, with NULL words gone.
    """
    lines = checkpointed(boilerplate_lines(documents, host, key, text, **limits))
    common = lines.groupBy(F.col("host").alias("__host")).agg(F.collect_list("line").alias("__common"))
    if lines.count() <= SENT_LINES:
        common = F.broadcast(common)

    def left(hashes: Column) -> Column:
        stays = lambda found: lambda line, at: ~F.coalesce(F.array_contains(found, F.get(hashes, at)), F.lit(False))
        some = lambda found: F.when(F.size(found) > 0, F.array_join(F.filter(F.split(text, "\n"), stays(found)), "\n"))
        return _let(F.array_intersect(hashes, "__common"), some)

    joined = documents.join(common, F.xxhash64(host) == F.col("__host"), "left")
    cut = joined.withColumn("__left", F.when(F.col("__common").isNotNull(), _let(line_hashes(F.col(text)), left)))
    gone = F.when(F.col("__left").isNotNull(), F.size(words(F.col(text))) - F.size(words(F.col("__left")))).cast("long")
    return cut.withColumns({"cleaned": F.coalesce("__left", text), "boilerplate_words": gone}).drop("__host", "__common", "__left")
