"""Spelling variants: words one edit apart, gathered under their most frequent spelling.

Letters are hashed to a few symbols, which makes the whole neighbourhood of a word, every
insertion, deletion and replacement of one symbol, short enough to write out. It is joined
with the reduced forms of all words, and each pair that meets is compared in its original
spelling. A bitmap of the reduced forms, of a fixed size, drops most of a neighbourhood
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countymart.llm.rolling import mixed, row_chunks, utf8_column
from countymart.session import checkpointed

SYMBOLS = 8

# The bitmap has 2 ** MAP_BITS bits, in blocks of 2 ** 15 as Spark builds them.
MAP_BITS, BLOCK_BITS = 26, 15

# Letters whose neighbourhoods are written out at once.
CHUNK_LETTERS = 100_000

# Reduced words are numbers in this base; two such numbers are never known to clash by design, and a clash costs one comparison.
_BASE = 0x9E3779B97F4A7C15


def letter_runs(text: Column, least: int = 7) -> Column:
    """All maximal runs of letters (A-Z, a-z and U+00C0 to U+00FF) of at least `least` characters, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, upper, upper.lower()))


def counted(occurrences: DataFrame, word: str = "word", least: int = 7, often: int = 2) -> DataFrame:
    """`word` and `n`, how often it occurs, for words of at least `least` characters that occur `often` times or more."""
    return occurrences.filter(F.char_length(word) >= least).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= often)


def _reduced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols (from 1) of all words, and where each word starts among them."""
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1), heads[offsets]


def neighbourhoods(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each reduced word, and the keys of all that are at most one edit away from it, with the word they belong to.

    Each neighbour comes once: of equal symbols in a row only the last is deleted, and
    none is inserted before its like.
    """
    sizes = np.diff(starts)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) - starts[word]
    base, back = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(sizes.max(initial=0), base)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * powers[place], dtype=np.uint64)])
    whole = sums[starts[1:]] - sums[starts[:-1]]
    before = sums[:-1] - sums[starts[word]]
    after = whole[word] - before
    last = np.append((symbols[1:] != symbols[:-1]) | (word[1:] != word[:-1]), True)[: len(symbols)]
    found = [(np.arange(len(sizes)), whole), (word[last], (before + (after - symbols * powers[place]) * back)[last])]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        found.append((word[other], (whole[word] + (symbol - symbols) * powers[place])[other]))
        found.append((word[other], (before + symbol * powers[place] + after * base)[other]))
        found.append((np.arange(len(sizes)), whole + symbol * powers[sizes]))
    return mixed(whole), np.concatenate([owner for owner, _ in found]), mixed(np.concatenate([key for _, key in found]))


def _keyed(words: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """`words` (word, n) with the `key` of their reduced form, or, given a bitmap of known keys, with each known key near it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            for first, last in row_chunks(offsets, CHUNK_LETTERS):
                part = batch.slice(first, last - first)
                own, owner, near = neighbourhoods(*_reduced(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]))
                if known is not None:
                    bit = near >> np.uint64(64 - MAP_BITS)
                    held = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    part, own = part.take(pa.array(owner[held])), near[held]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.view(np.int64))], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(keys, "word string, n long, key long")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for the first bits of each key, set if some word has it. Its size is the same for any number of words."""
    bit = F.shiftrightunsigned("key", 64 - MAP_BITS)
    blocks = keys.groupBy(F.shiftright(bit, BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(bit % 2**BLOCK_BITS).alias("bits"))
    found = np.zeros((2 ** (MAP_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of `words` (word, n) that differ by one inserted, deleted or replaced character, as `word`, `near` and `near_n`; each in both directions."""
    keys = checkpointed(_keyed(words))
    around = _keyed(words, _bitmap(keys)).drop("n")
    met = around.join(keys.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
    return met.filter(F.levenshtein("word", "near", 1) == 1).drop("key")


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and the last of the forms that follow each other from it; each round doubles the steps taken."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = taken.drop("moved")
        if taken.filter("moved").isEmpty():
            return steps


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each of `words` (word, n; no word twice) with the spelling that it is a variant of.

    `form` is the most frequent near word (of equals the first in code-point order) if it
    occurs `times` as often as the word or more, else NULL, and `form_n` how often. `root`
    follows the forms to the last one, and is the word itself where it has none. `n_near`
    counts the near words. An empty table gives no rows.
    """
    words = checkpointed(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("chosen", F.when(F.col("best.near_n") >= times * F.col("n"), F.col("best")))
    judged = checkpointed(
        judged.select("word", F.col("chosen.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("chosen.near_n").alias("form_n"))
    )
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
