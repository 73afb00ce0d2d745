"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Documents with the same set of shingles are one class. Signatures of minimum hashes
bring classes together that may be similar: a pair at the limit is missed with a
probability under one in a billion. Within such a group, documents sharing enough
shingles are searched exactly by their inverted lists. Only the links that connect
documents matter, so no group ever lists all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countymart.llm.components import components
from countymart.llm.rolling import LOWER, RangeHasher, mixed, row_chunks, utf8_column, word_bounds
from countymart.session import checkpointed

# Signatures: so many bands of so many minimum hashes. At a similarity of 0.75 all bands differ once in 1.2 billion.
BANDS, BAND_SIZE = 55, 4

# Shingles that one task searches at once; larger groups are cut into parts, and each pair of parts is searched.
TASK_SHINGLES = 4_000_000

# What finding one candidate in a sorted list costs, in steps of merging.
PROBE_COST = 50

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_STEPS = np.random.default_rng(11).integers(0, 2**31, (BANDS * BAND_SIZE, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = len(_PLACES)) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. Fewer words than `size` are one shingle; a text without words has none."""
    data = LOWER[data]
    starts, ends, row = word_bounds(data, offsets)
    words = np.append(RangeHasher(data)(starts, ends), np.zeros(size, np.uint64))
    first = np.searchsorted(row, np.arange(len(offsets)))
    rows = np.append(row, np.full(size, -1))
    joined = np.zeros(len(starts), np.uint64)
    for at in range(size):
        same = rows[at : at + len(starts)] == row
        joined += np.where(same, mixed(words[at : at + len(starts)] + _PLACES[at]), np.uint64(at))
    joined = mixed(joined)
    return [np.unique(joined[a : max(min(a + 1, b), b - size + 1)]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """A row of band hashes for each set; the sets are not empty."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(values * step + shift, starts) for step, shift in _STEPS], axis=1).astype(np.uint64)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for at in range(BAND_SIZE):
        bands = mixed(bands + least[:, at::BAND_SIZE] * _PLACES[at % len(_PLACES)])
    return bands + np.arange(BANDS, dtype=np.uint64)


def _set_hash(found: np.ndarray) -> int:
    return int((mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))).view(np.int64))


def sketched(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: `key`, `n_shingles`, `node` (the hash of its set, NULL if empty) and `bands`."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            for first, last in row_chunks(offsets):
                sets = shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                full = [s for s in sets if len(s)]
                bands = _signatures(full).view(np.int64).ravel() if full else np.zeros(0, np.int64)
                ends = np.cumsum([0] + [BANDS * (len(s) > 0) for s in sets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(ends, bands),
                    ],
                    ["key", "n_shingles", "node", "bands"],
                )

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_shingles long, node long, bands array<long>"
    return documents.select(key, text).mapInArrow(sketch, schema).withColumnRenamed("key", key)


def linked(sets: Sequence[np.ndarray], percent: int = 75) -> np.ndarray:
    """For each set the first one it is connected with by links of at least `percent` Jaccard similarity.

    Sets are taken by size. For each, the sets before it with enough common shingles are
    searched: the shortest inverted lists are merged, as a partner must stand in one of
    them, and the long lists are probed for the candidates so found.
    Candidates already connected with the set can't change the result and are passed over.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    count = len(sets)
    _, shingles = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # All inverted lists in one sorted array of (shingle, holder).
    lists = np.sort(shingles * count + np.repeat(np.arange(count), sizes))
    holders = lists % count
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shingles))])
    group = np.arange(count)

    def link(at: int, others: np.ndarray, unseen: np.ndarray, held: np.ndarray | int = 0) -> None:
        """Connects `at` with those of `others` that have enough in common; `held` counts all but the `unseen` lists."""
        probes = unseen * count + others[:, None]
        held = held + (lists[np.minimum(np.searchsorted(lists, probes), len(lists) - 1)] == probes).sum(axis=1)
        # common / (both sizes - common) >= percent / 100
        for other in np.unique(group[others[(100 + percent) * held >= percent * (sizes[at] + sizes[others])]]):
            group[group == max(other, group[at])] = min(other, group[at])

    for at in range(1, count):
        own = shingles[ends[at] : ends[at + 1]]
        needed = -(-percent * sizes[at] // 100)
        lengths = bounds[own + 1] - bounds[own]
        own = own[np.argsort(lengths, kind="stable")]
        short, long = own[: sizes[at] - needed + 1], own[sizes[at] - needed + 1 :]
        short = short[bounds[short + 1] - bounds[short] > 1]
        if not len(short):
            continue
        # The first holders of the short lists are probed at once: in a group of near copies one of them links.
        firsts = np.unique(holders[bounds[short]])[:4]
        link(at, firsts[firsts < at], own)
        found = np.concatenate([holders[bounds[s] : bounds[s + 1]] for s in short])
        found, times = np.unique(found[(found < at) & (group[found] != group[at])], return_counts=True)
        fits = sizes[found] >= needed
        found, times = found[fits], times[fits]
        # A long list is merged as well where that costs less than a probe for each candidate.
        merged = long[bounds[long + 1] - bounds[long] < PROBE_COST * len(found)]
        if len(found) and len(merged):
            times = times + np.bincount(np.concatenate([holders[bounds[s] : bounds[s + 1]] for s in merged]), minlength=count)[found]
        link(at, found, long[len(merged) :], times)
    result = np.empty(count, np.int64)
    result[order] = order[group]
    return result


def similar_documents(documents: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `n_shingles` and `component_id` for each row of `documents`.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    at least `percent` (75 or more) percent. The component is the smallest key that a
    document reaches by links, itself included. Texts that are NULL or without words have no
    shingles and stay alone. Repeated rows are copies and linked. With a NULL key a
    document still links others; it gets the smallest other key of its component, or NULL.
    """
    if percent < 75:
        raise ValueError("signatures are made for similarities of 75 percent or more")
    sketches = checkpointed(sketched(documents, key, text))
    classes = checkpointed(
        sketches.filter("node IS NOT NULL").groupBy("node")
        .agg(F.min(key).alias("first"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("held")).filter("held > 1").drop("held")
    near = components(banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    member = checkpointed(near.join(classes.drop("bands"), "node"))
    parts = member.groupBy("component").agg(F.ceil(F.sum("size") / TASK_SHINGLES).cast("int").alias("parts"))
    # A row goes to the pairs of parts that hold its own: to one task, unless the group is cut.
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")),
    )
    placed = (
        member.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .select(F.col("first").alias(key), "node", F.col("component").alias("near"), "parts", F.explode(pairs).alias("pair"))
    )
    texts = documents.select(key, text).join(placed, key).select("near", "pair", "parts", "node", F.col(text).alias("text"))

    def search(table: pa.Table) -> pa.Table:
        column = table.column("text").combine_chunks()
        data, offsets = utf8_column(column)
        sets = []
        for first, last in row_chunks(offsets):
            sets += shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        # A key may stand for several texts; the wanted one has the node's hash.
        wanted = {}
        for node, found in zip(table.column("node").to_pylist(), sets, strict=True):
            if len(found) and node not in wanted and _set_hash(found) == node:
                wanted[node] = found
        nodes = np.array(list(wanted), np.int64)
        to = nodes[linked(list(wanted.values()), percent)] if len(nodes) > 1 else nodes
        return pa.table({"node": nodes, "component": to, "parts": np.full(len(nodes), table["parts"][0].as_py(), np.int32)})

    searched = checkpointed(texts.groupBy("near", "pair").applyInArrow(search, "node long, component long, parts int"))
    found = searched.filter("parts = 1").select("node", "component")
    if parts.filter("parts > 1").limit(1).count():
        # What the parts of a cut group found is joined.
        found = found.unionByName(components(searched.filter("parts > 1").select(F.col("node").alias("a"), F.col("component").alias("b"))))
    smallest = found.join(classes.select("node", "first"), "node")
    smallest = smallest.join(smallest.groupBy("component").agg(F.min("first").alias("least")), "component").select("node", "least")
    named = classes.select("node", "first").join(smallest, "node", "left").select("node", F.coalesce("least", "first").alias("component_id"))
    return sketches.join(named, "node", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
