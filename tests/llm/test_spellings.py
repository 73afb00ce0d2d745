"""Spelling variants against a comparison of all pairs of words."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from countymart.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    """Made-up words over few letters, so that runs, ties and chains of forms are common."""
    draw = np.random.default_rng(11)
    words = {"".join(draw.choice(list("abié"), size=draw.integers(5, 8))) for _ in range(500)} | {"x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149}
    counts = {w: int(10 ** draw.integers(0, 5)) * int(draw.integers(1, 3)) for w in sorted(words)}
    counts |= {"harbour": 2, "harbours": 30, "harboursq": 400, "harboursqz": 5000}
    found = spellings.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain_variants(counts) and len(found) == len(counts)
    assert {r.word: r.root for r in found}["harbour"] == "harboursqz"


def test_neighbourhoods_hold_each_edit_once():
    word = np.array([1, 1, 2, 3, 3, 3], np.uint64)
    _, owner, keys = spellings.neighbourhoods(word, np.array([0, 6]))
    symbols = range(1, spellings.SYMBOLS + 1)
    edits = {tuple(word)} | {(*word[:i], *word[i + 1 :]) for i in range(6)}
    edits |= {(*word[:i], s, *word[i + 1 :]) for i, s in itertools.product(range(6), symbols)}
    edits |= {(*word[:i], s, *word[i:]) for i, s in itertools.product(range(7), symbols)}
    edits = sorted({tuple(map(int, e)) for e in edits})
    whole, _, _ = spellings.neighbourhoods(np.array([s for e in edits for s in e], np.uint64), np.cumsum([0, *map(len, edits)]))
    assert sorted(keys) == sorted(whole) and set(owner) == {0}


def test_words_are_runs_of_letters(spark):
    text = "Ångström ÅNGSTRÖMS naïveté's co-operate łódźłódź Überraschung÷x under_score abcdef ABCDEFG"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(F.explode(spellings.letter_runs(F.col("text"))).alias("word"))
    words = [r.word for r in rows.collect()]
    assert words == ["Ångström", "ÅngstrÖms", "naïveté", "operate", "Überraschung÷x", "abcdefg"]
    assert {tuple(r) for r in spellings.counted(rows.union(rows)).collect()} == {(w, 2) for w in words}
    assert spellings.variants(spellings.counted(rows.limit(0))).count() == 0
