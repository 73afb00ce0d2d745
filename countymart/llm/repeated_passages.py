"""Removal of long passages that stand earlier in the corpus.

Passages are found by hashes of anchored phrases. Every window of 100 bytes is anchored
at its smallest 24-byte stretch. Windows in a row with the same anchor form a phrase,
which is hashed as a whole. Phrases whose anchor is unique are done; of equal phrases,
all but the first are repeats. Only phrases that share their anchor but differ go on, and
each of their windows is compared by a hash of its whole content. Sorting all suffixes by
prefix doubling would find the same, but shuffle about 20 bytes a round for every byte of text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countymart.llm.rolling import RangeHasher, row_chunks, utf8_column
from countymart.session import checkpointed

# Bytes of the stretches that give windows their first rank.
STRETCH = 24

# Phrases with one first rank that a single task compares; the windows of more are dealt out one by one.
TASK_PHRASES = 5000

# A place is the byte in the text, below these bits, and above them a checksum of the text: a key may stand for several.
_PLACE_BITS = 43


def _edition(text: memoryview) -> int:
    return (zlib.crc32(text) & 0xFFFFF) << _PLACE_BITS


def phrases(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows and both ranks (stretch, whole phrase) of each phrase."""
    count, reach = len(data) - width + 1, width - STRETCH + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    full = RangeHasher(data).windows(STRETCH)
    # The place in the low bits makes the first of equal stretches the smallest.
    bits = np.uint64(int(len(full)).bit_length())
    marked = (full >> bits << bits) | np.arange(len(full), dtype=np.uint64)
    blocks = np.append(marked, np.full(-len(marked) % reach, np.iinfo(np.uint64).max)).reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:count] == row[width - 1 :]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:count] != row[: count - 1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, count))
    first, size = first[inside[first]], size[inside[first]]
    stretch = full[(least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    return row[first], first, size, stretch, RangeHasher(data, 1)(first, first + size - 1 + width)


def _chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their texts' bytes, offsets and editions."""
    for batch in batches:
        data, offsets = utf8_column(batch.column(text))
        for first, last in row_chunks(offsets):
            own, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            view = memoryview(np.ascontiguousarray(own))
            editions = np.array([_edition(view[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], np.int64)
            yield batch.slice(first, last - first), own, ends, editions


def _changed(*columns: pa.ChunkedArray) -> np.ndarray:
    """Where a row differs from the one before in any of the columns; the first row does."""
    changed = np.ones(len(columns[0]), bool)
    if len(changed) > 1:
        changed[1:] = np.logical_or.reduce([np.asarray(c.combine_chunks()[1:]) != np.asarray(c.combine_chunks()[:-1]) for c in columns])
    return changed


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted phrases those that are repeats (`again`), and those that differ from others of the same first rank.

    Rows are walked through batch by batch. Of an open rank only its first phrase is held
    back, until another phrase of that rank shows up.
    """
    # The first and the last rank may go on in other tasks; their phrases are compared in the last round.
    before, waiting, differs = None, None, True
    for batch in batches:
        table = pa.Table.from_batches([batch] if before is None else [before, batch])
        table = table.filter(pa.array(_changed(*table.columns[:4])))  # a repeated row is the same document
        seen = 0 if before is None else 1
        if len(table) == seen:
            continue
        new_stretch, new_phrase = _changed(table["stretch"]), _changed(table["stretch"], table["phrase"])
        group = np.cumsum(new_stretch) - 1
        differing = np.bincount(group, new_phrase) > 1
        differing[0] |= differs and (before is None or not new_stretch[seen])
        if waiting is not None and differing[0]:
            yield waiting
        if differing[0] or group[-1]:
            waiting = None
        chosen = ~new_phrase | differing[group]
        chosen[:seen] = False
        marked = table.append_column("again", pa.array(~new_phrase))
        open_first = int(np.flatnonzero(new_stretch)[-1])
        if not differing[-1] and open_first >= seen:
            waiting = _columns(marked.slice(open_first, 1))
        yield from marked.filter(pa.array(chosen)).select(_MARKS).to_batches()
        before, differs = table.slice(len(table) - 1).to_batches()[0], bool(differing[-1])
    if waiting is not None:
        yield waiting


_MARKS = ["key", "start", "size", "stretch", "again"]


def _columns(row: pa.Table) -> pa.RecordBatch:
    return row.select(_MARKS).combine_chunks().to_batches()[0]


def _whole_ranks(batches: Iterator[pa.RecordBatch], size: int = 16_000_000) -> Iterator[pa.Table]:
    """Rows sorted by `stretch` in parts of about `size` bytes that never cut through a rank."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > size:
            table = pa.Table.from_batches(held)
            stretch = np.asarray(table["stretch"])
            ended = int(np.searchsorted(stretch, stretch[-1]))
            if ended:
                yield table.slice(0, ended)
                held = table.slice(ended).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _window_repeats(width: int) -> callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of phrases sorted by first rank and place: the windows that stand earlier as well. Equal windows share their first rank."""
        for table in _whole_ranks(batches):
            some = table.filter(pa.array(_changed(table["key"], table["start"]))).combine_chunks()
            text = some["text"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            sizes = np.asarray(some["size"])
            row = np.repeat(np.arange(len(sizes)), sizes)
            before = np.cumsum(sizes) - sizes
            at = np.arange(len(row)) - before[row]
            starts = (offsets[:-1] - offsets[0])[row] + at
            again = np.ones(len(row), bool)
            again[np.unique(RangeHasher(data)(starts, starts + width), return_index=True)[1]] = False
            opens = again & ~(np.append(False, again[:-1]) & (at > 0))
            closes = again & ~(np.append(again[1:], False) & (at + 1 < sizes[row]))
            first = np.flatnonzero(opens)
            found = some.take(pa.array(row[first])).select(["key"])
            found = found.append_column("start", pa.array(np.asarray(some["start"])[row[first]] + at[first]))
            yield from found.append_column("size", pa.array(np.flatnonzero(closes) - first + 1)).to_batches()

    return compare


def repeated_windows(documents: DataFrame, width: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of windows of `width` bytes whose content stands earlier: (key, start, size).

    Earlier is in a document with a smaller key, or before it in the same one.
    """
    known = documents.filter(F.col(key).isNotNull())
    kind = T.StructField("key", known.schema[key].dataType)
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets, editions in _chunks(batches, 1):
            row, first, size, stretch, phrase = phrases(data, offsets, width)
            places = first - offsets[row] + editions[row]
            columns = [pa.array(c) for c in (stretch.view(np.int64), phrase.view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [*columns, part.column(0).take(pa.array(row)), pa.array(places), pa.array(size)], ["stretch", "phrase", "key", "start", "size"]
            )

    order = ["stretch", "phrase", "key", "start"]
    found = known.select(key, text).mapInArrow(find, T.StructType([*long("stretch", "phrase"), kind, *long("start", "size")]))
    # A full sort deals even a rank that half the corpus shares to many tasks.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = checkpointed(
        found.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .mapInArrow(_ranked, T.StructType([kind, *long("start", "size", "stretch"), T.StructField("again", T.BooleanType())]))
    )
    again, open_ = ranked.filter("again").select("key", "start", "size"), ranked.filter("NOT again").drop("again")
    own, marks_type = documents.columns, [*long("start", "size", "stretch"), T.StructField("text", T.BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the marked phrases."""
        for part, data, offsets, editions in _chunks(batches, own.index(text)):
            view = data.tobytes()
            rows = {n: [] for n in ("at", "start", "size", "stretch", "text")}
            for at, marks in enumerate(part.column(len(own)).to_pylist()):
                for mark in marks:
                    if mark["start"] >> _PLACE_BITS << _PLACE_BITS == editions[at]:
                        start = int(offsets[at]) + mark["start"] - int(editions[at])
                        for name, value in (("at", at), *mark.items(), ("text", view[start : start + mark["size"] - 1 + width])):
                            rows[name].append(value)
            keys = part.column(own.index(key)).take(pa.array(rows.pop("at"), pa.int64()))
            values = [pa.array(v, pa.binary() if n == "text" else pa.int64()) for n, v in rows.items()]
            yield pa.RecordBatch.from_arrays([keys, *values], ["key", *rows])

    def texts(phrases: DataFrame) -> DataFrame:
        # All columns go along, so that this join and the caller's can share one shuffle of the texts.
        marks = phrases.groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("start", "size", "stretch")).alias("__marks"))
        return known.join(marks, F.col(key) == F.col("__key")).drop("__key").mapInArrow(cut, T.StructType([kind, *marks_type]))

    crowded = open_.groupBy("stretch").count().filter(F.col("count") > TASK_PHRASES).select("stretch")
    compared = (
        texts(open_.join(crowded, "stretch", "left_anti").select(*open_.columns)).repartition(tasks, "stretch").sortWithinPartitions("stretch", "key", "start")
        .mapInArrow(_window_repeats(width), T.StructType([kind, *long("start", "size")]))
    )
    windows = F.transform(F.sequence(F.lit(1), F.col("size").cast("int")), lambda at: F.xxhash64(F.substring("text", at, F.lit(width))))
    single = (
        texts(open_.join(crowded, "stretch", "left_semi").select(*open_.columns))
        .select("key", "start", F.posexplode(windows).alias("at", "window"))
        .select("window", "key", (F.col("start") + F.col("at")).alias("start"))
    )
    earliest = single.groupBy("window").agg(F.min(F.struct("key", "start")).alias("first"))
    dealt = single.join(earliest, "window").filter(F.struct("key", "start") > F.col("first")).select("key", "start", F.lit(1).cast("long").alias("size"))
    return again.unionByName(compared).unionByName(dealt)


def without_repeats(
    documents: DataFrame, width: int = 100, whole_characters: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`documents` with `kept` (the remaining UTF-8 bytes), `n_removed` bytes and `n_spans`, the removed runs.

    A byte goes if some stretch of `width` bytes over it also starts earlier: in a
    document with a smaller key, or before it in the same one. All is judged on the texts as
    they are. With `whole_characters`, a character goes only with all of its bytes, so
    `kept` is valid text. NULL texts count as empty. Repeated rows are one document and
    stay alike. Rows with a NULL key are neither compared nor cut. Several texts under one
    key count as documents of their own, in a fixed order. Columns of the new names are replaced.
    """
    own = [c for c in documents.columns if c not in ("kept", "n_removed", "n_spans")]
    texts = documents.select(*own)
    runs = repeated_windows(texts, width, key, text).groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("start", "size")).alias("__runs"))
    joined = texts.filter(F.col(key).isNotNull()).join(runs, F.col(key) == F.col("__key"), "left").drop("__key")
    joined = joined.unionByName(texts.filter(F.col(key).isNull()), allowMissingColumns=True)
    at = own.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets, editions in _chunks(batches, at):
            runs = part.column(len(own))
            row = np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths().fill_null(0)))
            start, size = (np.asarray(runs.flatten().field(n)) for n in (0, 1))
            mine = start >> _PLACE_BITS << _PLACE_BITS == editions[row]
            row, start, size = row[mine], start[mine], size[mine]
            first = offsets[row] + start - editions[row]
            depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + size - 1 + width, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters and len(data):
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
            sums = np.concatenate([[0], np.cumsum(gone)])
            begins = gone & ~np.append(False, gone[:-1])
            begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            spans = np.concatenate([[0], np.cumsum(begins)])
            left = data[~gone]
            ends = offsets - sums[offsets]
            kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(left))])
            counts = [pa.array(np.diff(s[offsets])) for s in (sums, spans)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], kept, *counts], [*own, "kept", "n_removed", "n_spans"])

    added = [T.StructField("kept", T.BinaryType()), *[T.StructField(n, T.LongType()) for n in ("n_removed", "n_spans")]]
    return joined.mapInArrow(remove, T.StructType([*documents.select(*own).schema, *added]))
