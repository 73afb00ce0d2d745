"""The hash tree against a plain one, on parts of uneven size and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from countymart.llm import jobs, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over `level` and each leaf's siblings, as pairs of what stands before and after."""
    paths, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, at in enumerate(places):
            paths[leaf].append((level[at - 1], "") if at % 2 else ("", level[at + 1] if at + 1 < len(level) else ""))
            places[leaf] = at // 2
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


def plain_proofs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[str, str, str, str]]:
    """Leaf, part's root, root and siblings of each (id, part)."""
    names = sorted({part for _, part in rows}, key=lambda part: (part is not None, (part or "").encode()))
    ids = {name: sorted(i for i, part in rows if part == name) for name in names}
    trees = [plain_tree([sha(str(i)) for i in ids[name]]) for name in names]
    root, tops = plain_tree([part_root for part_root, _ in trees])
    return {
        i: (sha(str(i)), part_root, root, "".join(a + b for a, b in path + top))
        for name, (part_root, paths), top in zip(names, trees, tops)
        for i, path in zip(ids[name], paths)
    }


# Sizes of parts around powers of two, a part that holds most rows, and one that has no name.
SIZES = {None: 3, "": 1, "a": 2, "b": 4, "c": 5, "é": 9, "zz": 70}


@pytest.mark.parametrize("levels", [1, 2, 3, 8])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    parts = [part for part, size in SIZES.items() for _ in range(size)]
    rows = [((i * 37) % len(parts) - 5, part) for i, part in enumerate(parts)]
    frame = spark.createDataFrame(rows, "id long, part string")
    built = manifest.build(frame, "part", ["id"], manifest.digest(F.col("id").cast("string")))
    found = manifest.proved(built, F.when(F.col("id") % 4 == 0, manifest.digest(F.lit("forged")))).collect()
    assert {r.id: (r.leaf, r.subroot, built.root, r.siblings) for r in found} == plain_proofs(rows) and len(found) == len(rows)
    assert all(r.verified == (r.id % 4 != 0) == (r.folded_root == built.root) for r in found)


def test_records_tell_all_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("a-", ""), ("", "a-"), ("1:a", "b"), ("1", "a1:b"), ("é", "-"), (None, None)]
    found = spark.createDataFrame(rows, "a string, b string").select(manifest.record([F.col("a"), F.col("b")])).collect()
    assert len({r[0] for r in found}) == len(rows) and found[0][0] == "1:a-" and found[6][0] == "2:é1:-"


def test_documents_without_ids_repeats_and_empty_tables(spark):
    rows = [(1, "en", "s", 1, "x"), (1, "en", "s", 1, "x"), (None, None, None, None, None), (2, "en", None, None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    found = jobs.proofs(documents, F.col("n_chars") + 1).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (1, False), (1, False), (2, True)]
    assert {r.root for r in found} == {r.root for r in jobs.proofs(documents.orderBy(F.rand(1)), F.col("n_chars")).collect()}
    assert jobs.proofs(documents.limit(0), F.col("n_chars")).count() == 0
