"""Corpus operators against plain brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from countymart.llm import (
    jobs,
    line_quality,
    mixture,
    neighbours,
    repeated_passages,
    shards,
    similar_documents,
    token_counts,
    toxic_spans,
    unigram,
    url_rules,
)
from countymart.llm.components import components
from countymart.llm.rolling import row_chunks, utf8_column

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch marsh north ocean".split()


def prose(seed: int, words: int) -> str:
    """Invented text that is the same for the same seed."""
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(draw.integers(30)) for i in draw.integers(len(WORDS), size=words))


ODD_TEXTS = [None, "", " ", "\n\n", "x", "a" * 400, "ab" * 300, "é" * 150, "日本語 テキスト😀", "▁ ▁", "<s> a\tb\r\n c  d ", "word " * 900]


@pytest.fixture(scope="module")
def documents(spark):
    """Prose with exact and near copies, shared passages, odd texts, repeated rows and a column named like a result."""
    passage = prose(99, 40)
    texts = [prose(i, 60 + 7 * i) for i in range(8)]
    texts += [texts[0], texts[1] + " tail", texts[2].replace("amber1", "amber2"), prose(20, 30) + " " + passage, passage + " " + prose(21, 50)]
    rows = [(i, t, f"s{i % 3}", "kept") for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, source string, kept string").cache()


@pytest.fixture(scope="module")
def model():
    return jobs.tokenizer_model()


def test_url_rules_pick_the_longest_fitting_rule(spark):
    rules = [*jobs.CRAWL_RULES, url_rules.Rule("block", "a.b", "/x+y/")]
    urls = [
        "https://www.Example.ORG/en/12?q=1", "http://example.org/es/", "http://example.org/es", "http://badexample.org/es/1", "http://org",
        "http://x.com/de/#a", "http://a.b/x+y/z", "http://a.b/xxy/", "no scheme", "://", "", None, "http://É.com/fr/", "http://u:p@x.com:80/fr/a",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for row in url_rules.judge_urls(pages, rules).collect():
        host = path = ""
        if row.url and "://" in row.url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", row.url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.name), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.name, best.verdict if best else "allow")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, [], default="block").collect()} == {"block"}


def without_repeats(rows, width=100):
    seen, result = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - width + 1):
            window = data[start : start + width]
            if window in seen:
                gone[start : start + width] = b"\1" * width
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        result[key] = (sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return result


@pytest.mark.parametrize("crowded", [5000, 0])
def test_repeated_passages_match_brute_force(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "TASK_PHRASES", crowded)
    expected = without_repeats({(r.doc_id, r.text or "") for r in documents.collect()})
    rows = repeated_passages.without_repeats(documents).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert len(rows) == documents.count()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert sum(v[0] > 0 for v in expected.values()) > 4


def test_sorted_phrases_are_ranked_alike_in_batches_of_any_size():
    draw = np.random.default_rng(8)
    rows = sorted(tuple(map(int, draw.integers([6, 3, 9, 3]))) for _ in range(300))
    table = pa.table(list(map(list, zip(*rows))), names=["stretch", "phrase", "key", "start"]).append_column("size", pa.array([1] * len(rows)))
    found = lambda size: sorted(str(r) for batch in repeated_passages._ranked(iter(table.to_batches(size))) for r in batch.to_pylist())
    distinct, whole = set(rows), found(1000)
    assert len(whole) == len(distinct) and all(found(size) == whole for size in (1, 2, 7, 50))
    # Only ranks in the middle of a task can be told to hold equal phrases.
    same = [(s, 0, k, 0) for s in range(5) for k in range(4)]
    table = pa.table(list(map(list, zip(*same))), names=["stretch", "phrase", "key", "start"]).append_column("size", pa.array([1] * len(same)))
    assert all(len(found(size)) == 5 * 3 + 2 for size in (1, 3, 4, 100))


def test_repeated_passages_leave_whole_characters_and_rows_without_id(spark):
    text = "é" * 40 + "x" + "ü" * 120
    rows = [(1, "ü" * 50 + "y"), (2, text), (None, text), (2, "other " + text)]
    cut = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    kept = [(r.doc_id, r.text, bytes(r.kept).decode()) for r in cut.collect()]
    assert (None, text, text) in kept
    assert all(len(k) < len(t) for i, t, k in kept if i == 2)
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_documents_match_brute_force(documents):
    rows = documents.collect()
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a, b in product(sorted(sets), repeat=2):
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = similar_documents.similar_documents(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert similar_documents.similar_documents(documents.limit(0)).count() == 0


def test_linked_finds_every_connection_near_the_limit():
    draw = np.random.default_rng(3)
    base = draw.integers(1, 10**6, 60)
    sets = [np.unique(np.concatenate([draw.choice(base, 60 - n, replace=False), draw.integers(10**6, 10**7, n)])).astype(np.uint64) for n in draw.integers(0, 14, 150)]
    group = list(range(len(sets)))
    for a, b in product(range(len(sets)), repeat=2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if a < b and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = similar_documents.linked(sets)
    parts = lambda labels: {frozenset(i for i, g in enumerate(labels) if g == label) for label in set(labels)}
    assert parts(list(found)) == parts(group) and 1 < len(parts(group)) < len(sets)


def test_large_groups_are_searched_in_parts(documents, monkeypatch):
    whole = sorted(map(tuple, similar_documents.similar_documents(documents).collect()))
    monkeypatch.setattr(similar_documents, "TASK_SHINGLES", 100)
    assert sorted(map(tuple, similar_documents.similar_documents(documents).collect())) == whole


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 110), 100), 200: 200, 201: 200}


def test_nearest_neighbours_recall_and_order(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 24))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0]), (9004, [None] + [1.0] * 23), (None, [1.0] * 24), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 100 = 7 OR vec_id > 8000")).collect()
    hits = 0
    for query in range(7, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert [r[1] for r in own] == [r[1] for r in sorted(own, key=lambda r: (r[2], r[1]))]
        assert all(abs(distance[r[1]] - r[2]) < 1e-12 and r[1] != query for r in own)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & {r[1] for r in own})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("clusters", [20, 500])
def test_cells_of_clustered_vectors_hold_few_others(clusters):
    draw = np.random.default_rng(clusters)
    vectors = (draw.normal(size=(clusters, 32)) * 3)[draw.integers(clusters, size=20_000)] + draw.normal(size=(20_000, 32)) * 0.3
    tables = neighbours.sized_tables(vectors[: neighbours.SAMPLE], len(vectors), 10, 4, 8, 17)
    asking = vectors[-200:]
    distance = np.sqrt(((asking[:, None] - vectors[None]) ** 2).sum(axis=2))
    met = np.zeros(distance.shape, bool)
    for table in range(4):
        cells, visits = tables.cells(table, vectors)[0], tables.probes(table, asking, 8)
        for probe in range(8):
            met |= (visits[:, probe, None] == cells[None]).all(axis=2)
    near = distance <= np.partition(distance, 10, axis=1)[:, 10:11]
    assert met[near].mean() >= 0.9 and met.mean() < 0.2


def test_every_query_gets_all_its_neighbours_on_uneven_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 8)) * np.where(np.arange(400) % 40 == 0, 1000, 1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:200], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 40 = 0")).collect()
    for query in range(0, 400, 40):
        assert sorted(r.rank for r in found if r.query_id == query) == list(range(1, 11))
    few = neighbours.nearest(table.filter("vec_id % 40 < 1"), table.filter("vec_id % 40 = 0")).collect()
    assert {(r.query_id, r.vec_id) for r in few} == {(a, b) for a in range(0, 400, 40) for b in range(0, 400, 40) if a != b}


def test_mixture_shares_shortages_among_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 100), ("a", "y", 900), ("b", "x", 50), ("b", "y", 50)], "top string, leaf string, tokens long")
    plan = mixture.leaf_budgets(supply, ["top", "leaf"], {("a",): 1, ("b",): 1, ("a", "y"): 3}, 600)
    # b has only 100 of its 300; a takes the rest, and its x is short of a quarter of 500.
    assert {(r.top, r.leaf): round(r.budget) for r in plan.collect()} == {("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 50, ("b", "y"): 50}


def shared_budgets(tokens, weights, budget, path=()):
    """The budgets of the leaves below `path`, found by filling all siblings evenly by weight."""
    if path in tokens:
        return {path: min(budget, tokens[path])}
    children = sorted({leaf[: len(path) + 1] for leaf in tokens if leaf[: len(path)] == path})
    weight = {child: weights.get(child, 1) for child in children}

    def spendable(node):
        closed = lambda leaf: any(weights.get(leaf[:depth], 1) == 0 for depth in range(1, len(leaf) + 1))
        return sum(n for leaf, n in tokens.items() if leaf[: len(node)] == node and not closed(leaf))

    given, hungry, left = dict.fromkeys(children, 0.0), {c for c in children if weight[c] and spendable(c)}, budget
    while hungry and left > 1e-9:
        step = min([left / sum(weight[c] for c in hungry), *((spendable(c) - given[c]) / weight[c] for c in hungry)])
        for child in hungry:
            given[child] += step * weight[child]
            left -= step * weight[child]
        hungry = {c for c in hungry if spendable(c) - given[c] > 1e-9}
    return {leaf: n for child in children for leaf, n in shared_budgets(tokens, weights, given[child], child).items()}


def test_budgets_match_even_filling(spark):
    rng = np.random.default_rng(4)
    leaves = [(a, b, c) for a in "ab" for b in "xyz" for c in "12"]
    for _ in range(4):
        tokens = {leaf: int(rng.integers(0, 400)) for leaf in leaves}
        nodes = sorted({leaf[:depth] for leaf in leaves for depth in (1, 2, 3)})
        weights = {node: int(rng.integers(0, 4)) for node in nodes if rng.random() < 0.7}
        supply = spark.createDataFrame([(*leaf, n) for leaf, n in tokens.items()], "top string, middle string, leaf string, tokens long")
        plan = mixture.leaf_budgets(supply, ["top", "middle", "leaf"], weights, 900)
        found = {(r.top, r.middle, r.leaf): r.budget for r in plan.collect()}
        assert found == pytest.approx(shared_budgets(tokens, weights, 900), abs=1e-3)


def test_leaves_without_weight_hold_back_no_budget(spark):
    supply = spark.createDataFrame([("a", "x", 500), ("a", "y", 100), ("b", "x", 500)], "top string, leaf string, tokens long")
    plan = mixture.leaf_budgets(supply, ["top", "leaf"], {("a", "x"): 0}, 600)
    assert {(r.top, r.leaf): round(r.budget) for r in plan.collect()} == {("a", "x"): 0, ("a", "y"): 100, ("b", "x"): 500}


def test_mixture_takes_whole_epochs_and_a_seeded_part(documents):
    levels = {"source": F.col("source")}
    supply = dict(documents.groupBy("source").agg(F.sum(mixture.word_count(F.col("text")))).collect())
    total, least = sum(supply.values()), min(supply, key=supply.get)
    weights = {(least,): 50}
    mixed = mixture.mixed(documents, levels, weights, 0.9, epochs=3)
    rows = mixed.withColumn("words", mixture.word_count(F.col("text"))).collect()
    assert mixed.columns == [*documents.columns, "epoch"]
    assert 0.5 * total < sum(r.words for r in rows) <= 0.9 * total
    assert sum(r.words for r in rows if r.source == least) == 3 * supply[least]
    assert {r.epoch for r in rows if r.source == least} == {1, 2, 3}
    again = mixture.mixed(documents, levels, weights, 0.9, epochs=3).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in rows)
    assert mixture.mixed(documents.limit(0), levels, {}, 0.9).count() == 0


def test_token_counts_equal_the_library(documents, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.counted(documents, model).collect()}
    assert rows == {r.doc_id: (len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in documents.collect()}


def test_unigram_takes_the_best_of_all_cuts():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab", b"aba", *[bytes([i]) for i in range(256)]]
    scores = [-2.0, -2.5, -2.6, -3.1, -4.0, -3.3, -6.0, -5.5, *[None] * 256]
    encoder = unigram.Encoder(unigram.Vocabulary(tuple(pieces), tuple(scores), tuple(range(8, 264))))

    def best(text):
        if not text:
            return 0.0
        return max(s + best(text[len(p) :]) for p, s in zip(pieces, scores, strict=True) if s is not None and text.startswith(p))

    for letters in product("ab ", repeat=6):
        text = "".join(letters)
        ids = memoryview(encoder.encode([text])[0]).cast("i").tolist()
        assert b"".join(pieces[i] for i in ids) == b" " + text.encode()
        assert sum(scores[i] for i in ids) == pytest.approx(best(b" " + text.encode()))


def test_encoding_round_trip(documents, model):
    vocabulary = unigram.Vocabulary.of_model(model)
    encoded = unigram.encoded(documents.withColumn("original", F.col("text")), vocabulary)
    rows = unigram.decoded(encoded, vocabulary).collect()
    assert len(rows) == documents.count()
    assert all(r.exact and r.decoded == (r.original or "") for r in rows)


def test_batches_and_forgotten_words_do_not_change_ids(documents, model, monkeypatch):
    texts = [r.text for r in documents.select("text").collect()]
    vocabulary = unigram.Vocabulary.of_model(model)
    at_once = unigram.Encoder(vocabulary).encode(texts)
    monkeypatch.setattr(unigram, "REMEMBERED", 50)
    monkeypatch.setattr(unigram, "MATCHES_AT_ONCE", 7)
    encoder = unigram.Encoder(vocabulary)
    assert at_once == [encoder.encode([t])[0] for t in texts]


def test_quality_counts_match_brute_force(documents):
    for r in line_quality.measured(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {i + step for i, run in enumerate(runs) if times[run] > 1 for step in range(3)}
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", r.text or ""))
        counts = (len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert counts == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_boilerplate_is_counted_for_each_host(spark):
    rows = [(i, f"own line {i}\nShared  LINE here\nshared line here", "h1") for i in range(6)] + [(9, "shared line here", "h2"), (10, None, None)]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, host string")
    found = line_quality.without_boilerplate(table, "host", limit_share=0.5, limit_count=3).collect()
    assert {r.doc_id: r.boilerplate_words for r in found if r.boilerplate_words is not None} == dict.fromkeys(range(6), 6)
    assert len(found) == 9 and {r.doc_id: r.cleaned for r in found} == {**{i: f"own line {i}" for i in range(6)}, 9: "shared line here", 10: None}


@pytest.mark.parametrize("sent", [1000, 0])
def test_boilerplate_of_a_large_host_is_removed(spark, monkeypatch, sent):
    """The notice is in a twentieth of the documents: too small a share, but enough of them."""
    monkeypatch.setattr(line_quality, "SENT_LINES", sent)
    rows = [(i, f"first {i}\n\n" + ("The  notice\n" if i % 20 == 0 else "") + f"Last {i}", "h") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string")
    found = line_quality.without_boilerplate(table, "host", limit_share=0.1, limit_count=3, enough=10).collect()
    assert {r.doc_id: r.cleaned for r in found} == {i: f"first {i}\n\nLast {i}" for i in range(400)}


def test_quality_is_judged_on_what_is_left(spark, tmp_path):
    notice = prose(77, 30)
    rows = [(i, f"{notice}\n{prose(i, 30 if i % 2 else 60)}", "h", "en", 0) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_quality(spark, str(tmp_path)).collect()
    assert len(found) == 60 and all(r.kept == (r.doc_id % 2 == 0) and notice not in r.cleaned for r in found)


def test_texts_that_break_the_base_rules_are_never_kept(spark, tmp_path):
    """Made-up notices: one line stands 14 times in each text, and only without it does the text read well."""
    own = lambda doc: " ".join(f"word{doc}x{i}" for i in range(60))
    rows = [(doc, own(doc) + "\nall rights are reserved here" * 14, "s") for doc in range(60)] + [(60, own(60), "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    judged = jobs.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {**dict.fromkeys(range(60), (True, False)), 60: (False, True)}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, prose(i % 400, 20 + i % 50)) for i in range(900)] + [(900, None), (None, ""), (3, prose(3, 23))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = shards.sharded(table, 8).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * sum(sizes.values()) / 8
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(len({r.shard for r in found if r.text_crc32 == c}) == 1 for c in {r.text_crc32 for r in found})
    assert {(r.size, r.text_crc32) for r in found} == {(len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in rows}
    assert shards.sharded(table.limit(0), 8).count() == 0


def test_cuts_reach_the_smallest_capacity():
    draw = np.random.default_rng(1)
    for sizes in ([3, 1, 4, 1, 5, 9, 2, 6], [50, 1, 1, 1, 1, 1], [0, 0, 7], [], draw.integers(0, 20, 40).tolist()):
        for count in (1, 2, 5):
            cuts = [0, *shards.cut_points(sizes, count), len(sizes)]
            largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
            least = [[0] + [10**9] * len(sizes)]
            for _ in range(count):
                least.append([min(max(least[-1][a], sum(sizes[a:b])) for a in range(b + 1)) for b in range(len(sizes) + 1)])
            assert len(cuts) == count + 1 and cuts == sorted(cuts)
            assert largest == least[-1][-1] == (shards.smallest_capacity(sizes, count) if sum(sizes) else 0)


def test_messages_give_exact_marginals():
    """Against the sum over all ways to tag a short sentence."""
    own, pairs = np.array([0.3, 2.0, 0.1, 5.0]), (-0.5, 0.2, 1.0)
    words = toxic_spans.Words(*[np.arange(4)] * 2, np.zeros((4, 1)), np.zeros(4, int), np.array([0]), np.array([4]))
    forward, backward = toxic_spans.messages(own, pairs, words)
    weight = {(0, 0): 1.0, (0, 1): np.exp(pairs[0]), (1, 0): np.exp(pairs[1]), (1, 1): np.exp(pairs[2])}
    total, toxic = 0.0, np.zeros(4)
    for tags in product((0, 1), repeat=4):
        value = np.prod(own ** np.array(tags)) * np.prod([weight[p] for p in zip(tags, tags[1:], strict=False)])
        total += value
        toxic += value * np.array(tags)
    odds = forward * backward
    assert np.allclose(odds / (1 + odds), toxic / total)


def test_many_texts_are_cut_into_the_same_words_part_by_part(documents, monkeypatch):
    data, offsets = utf8_column(documents.select("text").toArrow().column(0).combine_chunks())
    whole = toxic_spans.words_of(data, offsets)
    monkeypatch.setattr(toxic_spans, "row_chunks", lambda offsets: row_chunks(offsets, 3000))
    parts = toxic_spans.words_in_parts(data, offsets)
    assert all(np.array_equal(getattr(whole, name), getattr(parts, name)) for name in vars(whole))


def test_toxic_words_are_learned_and_located(spark, documents):
    """The toxic words are made up; every third text holds some."""
    texts = [prose(i, 40) + (f". you {'grubnak' if i % 2 else 'Snorfle'} {prose(i + 500, 9)}" if i % 3 == 0 else ".") for i in range(240)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    field = toxic_spans.learn(table, labels)
    for r in toxic_spans.tagged(table, field).filter("doc_id >= 160").collect():
        assert (r.toxicity >= 0.5) == (r.doc_id % 3 == 0)
        if r.toxic_spans:
            assert {r.text[s.start : s.end].lower() for s in r.toxic_spans} <= {"grubnak", "snorfle", "you grubnak", "you snorfle"}
    odd = toxic_spans.tagged(documents, field)
    assert odd.count() == documents.count() and odd.filter("text IS NULL AND toxicity <> 0").count() == 0
    assert toxic_spans.tagged(table, toxic_spans.learn(table, labels.limit(0))).filter("toxicity >= 0.5").count() == 0


def test_toxic_words_of_a_rare_language_are_learned(spark):
    """The toxic words are made up; one of them is in 19 of 1,200 toxic texts."""
    texts = [prose(i, 20) + (f". {'brakzul' if i % 132 == 0 else 'grubnak'}." if i % 2 == 0 else ".") for i in range(2400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = toxic_spans.learn(table, table.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic")))
    new = spark.createDataFrame([(1, prose(9001, 20) + ". brakzul."), (2, prose(9002, 20))], "doc_id long, text string")
    assert {r.doc_id: r.toxicity >= 0.5 for r in toxic_spans.tagged(new, field).collect()} == {1: True, 2: False}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    import corpus_pipeline

    texts = [prose(i, 60) for i in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0] + " tail"), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (None, texts[1]), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[4]), (4, None)])


def test_pipeline_keeps_its_columns_on_odd_rows(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/odd"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, folder).schema.names == table.schema.names, name
    encoded = corpus_pipeline.run(spark, folder if os.path.exists(folder) else data_dir)
    assert 0 < encoded.count() < table.count()
