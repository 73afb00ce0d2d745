"""Encoding texts to SentencePiece ids by the unigram rule, and decoding them again.

Of all ways to cut a text into pieces, the one with the highest sum of log scores is
taken (Viterbi). The pieces lie in a double-array trie, so all pieces that start at a
place are found in one walk. Characters without a piece become their UTF-8 bytes, and
blanks belong to the piece after them, so decoding gives the exact text back.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from countymart.llm.rolling import row_chunks, utf8_column

# How far a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0

# Encoded words that a task remembers (about 220 bytes each) before it starts afresh.
REMEMBERED = 400_000

# Matches that are unpacked into Python numbers at once.
MATCHES_AT_ONCE = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes with blanks for whitespace marks, their log scores (None: never chosen) and the ids of the 256 byte pieces."""

    pieces: tuple[bytes, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def of_model(cls, model: bytes) -> Vocabulary:
        """The vocabulary of a SentencePiece model file.

        A merge vocabulary has ranks where log scores are needed. Frequencies fall
        about as one over the rank, so the score is the logarithm of that. The ids can
        then differ from those of the merge tokenizer itself; decoding stays exact.
        """
        held = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = held.get_piece_size()
        special = [held.is_control(i) or held.is_unknown(i) or held.is_unused(i) for i in range(size)]
        scores = [held.get_score(i) for i in range(size)]
        ranked = all(s == round(s) for s in scores)
        log = lambda s: -math.log((2.0 + min(-s, size)) * math.log(size)) if ranked else s
        texts = [held.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        bytes_at = {int(held.id_to_piece(i)[1:-1], 16): i for i in range(size) if held.is_byte(i)}
        for value, i in bytes_at.items():
            texts[i] = bytes([value])
        return cls(
            tuple(b"" if special[i] else texts[i] for i in range(size)),
            tuple(None if special[i] or held.is_byte(i) else log(scores[i]) for i in range(size)),
            tuple(bytes_at[v] for v in range(256)),
        )


class DoubleArrayTrie:
    """Byte strings in two arrays: the child of node n by byte b is `base[n] + b + 1` if `check` names n there."""

    def __init__(self, strings: Sequence[tuple[bytes, int]]):
        tree: dict = {}
        for string, value in strings:
            node = tree
            for byte in string:
                node = node.setdefault(byte, {})
            node[-1] = value
        # Room for every node and a last stretch, so that a lookup never leaves the arrays.
        nodes = 1 + self._count(tree)
        base, check, value = (np.full(4 * nodes + 4096, v, np.int64) for v in (0, -1, -1))
        free = np.ones(len(base), bool)
        free[0] = False
        waiting, lowest, roomy = [(0, tree)], 257, 257
        for at, node in waiting:
            value[at] = node.pop(-1, -1)
            if not node:
                continue
            codes = np.array(sorted(node)) + 1
            while not free[lowest]:
                lowest += 1
            if len(codes) == 1:
                start = lowest - int(codes[0])  # single children fill the gaps
            else:
                start, roomy = self._fitting(free, codes, roomy)
            base[at], free[start + codes], check[start + codes] = start, False, at
            waiting += [(start + int(c), node[int(c) - 1]) for c in codes]
        # A lookup goes at most 256 cells past the base of a node.
        size = int(base.max()) + 257
        self.base, self.check, self.value = (a[:size].astype(np.int32) for a in (base, check, value))

    @classmethod
    def _count(cls, node: dict) -> int:
        """Nodes below `node`; strings are short, so this doesn't go deep."""
        return sum(1 + cls._count(child) for key, child in node.items() if key >= 0)

    @staticmethod
    def _fitting(free: np.ndarray, codes: np.ndarray, lowest: int) -> tuple[int, int]:
        """A base at which the cells of all `codes` are free, and where to look next time: past stretches without one."""
        while True:
            bases = lowest + np.flatnonzero(free[lowest : lowest + 1024]) - codes[0]
            bases = bases[bases + 257 < len(free)]
            fits = bases[free[bases[:, None] + codes].all(axis=1)]
            if len(fits):
                return int(fits[0]), lowest
            lowest += 1024


class Encoder:
    """Encodes texts; a stretch between blanks is searched once and then remembered."""

    def __init__(self, vocabulary: Vocabulary):
        scored = [(p, i) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores, strict=True)) if s is not None and p]
        crossing = any(b" " in p.lstrip(b" ") or (b"\n" in p and p != b"\n") for p, _ in scored)
        # Pieces that cross blanks or line ends would tie stretches together: then a text is searched whole.
        self._stretch = re.compile(r"(?s).+" if crossing else r" +[^ \n]*|[^ \n]+|\n")
        self._trie, self._byte_ids = DoubleArrayTrie(scored), np.array(vocabulary.byte_ids, np.int32)
        unknown = min([s for s in vocabulary.scores if s is not None], default=0.0) - UNKNOWN_PENALTY
        self._scores = np.array([-math.inf if s is None else s for s in vocabulary.scores] + [unknown])
        self._known: dict[str, bytes] = {}

    def _matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found in `data`, by start. A character that is no piece has the id -1."""
        base, check, value = self._trie.base, self._trie.check, self._trie.value
        characters = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        lead = data[characters]
        after = np.zeros(len(data), np.int32)
        after[characters] = characters + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        alone = np.zeros(len(data), bool)
        start, end, node, found = characters, characters, np.zeros(len(characters), np.int32), []
        while len(start):  # all places take one step down the trie
            child = base[node] + data[end] + 1
            there = check[child] == node
            start, end, node = start[there], end[there] + 1, child[there]
            hit = value[node] >= 0
            found.append((start[hit], end[hit], value[node[hit]]))
            alone[start[hit & (end == after[start])]] = True
        other = characters[~alone[characters]]
        found.append((other, after[other], np.full(len(other), -1, np.int32)))
        starts, ends, ids = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], ids[order]

    def search(self, stretches: Sequence[str]) -> list[bytes]:
        """The ids of each stretch's best cut, as packed 32-bit numbers; of equal cuts, that with the longer last piece."""
        texts = [s.encode() for s in stretches]
        # No character starts with the byte between two stretches, so no piece goes on past it.
        data = np.frombuffer(b"\x80".join([*texts, b""]), np.uint8)
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        starts, ends, ids = self._matches(data)
        reached = np.full(len(data), -math.inf)
        reached[bounds[:-1]] = 0.0
        score, before, last = reached.tolist(), [0] * len(data), [0] * len(data)
        for first in range(0, len(starts), MATCHES_AT_ONCE):
            part = slice(first, first + MATCHES_AT_ONCE)
            gains = self._scores[ids[part]].tolist()
            for match, (start, end, gain) in enumerate(zip(starts[part].tolist(), ends[part].tolist(), gains, strict=True), first):
                total = score[start] + gain
                if total > score[end]:
                    score[end], before[end], last[end] = total, start, match
        cut = []
        for start, end in zip(bounds[-2::-1].tolist(), (bounds[:0:-1] - 1).tolist(), strict=True):
            while end > start:
                cut.append(last[end])
                end = before[end]
        chosen = np.array(cut[::-1], np.int64)
        starts, ends, ids = starts[chosen], ends[chosen], ids[chosen]
        sizes = np.where(ids < 0, ends - starts, 1)
        places = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = self._byte_ids[data[at[ids < 0]]]
        packed, borders = ids.tobytes(), 4 * places[np.searchsorted(starts, bounds)]
        return [packed[a:b] for a, b in pairwise(borders.tolist())]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as packed 32-bit numbers."""
        cut = [self._stretch.findall(" " + t) if t else [] for t in texts]
        new = set().union(*cut).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*cut)
        if new:
            new = list(new)
            self._known.update(zip(new, self.search(new), strict=True))
        return [b"".join(map(self._known.__getitem__, c)) for c in cut]


def texts_of(vocabulary: Vocabulary, ids: np.ndarray, ends: Sequence[int]) -> list[str]:
    """The texts whose ids lie between neighbouring `ends`."""
    piece = vocabulary.pieces.__getitem__
    return [b"".join(map(piece, ids[a:b].tolist()))[1:].decode("utf-8", "replace") for a, b in pairwise(ends)]


def encoded(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "token_ids", exact: str = "exact") -> DataFrame:
    """`documents` with the ids of each text in `out` instead of the text. A NULL or empty text has no ids.

    `exact` tells whether the ids, decoded again, give the text (for NULL the empty one). Columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in (text, out, exact)]
    encoder = Encoder(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, column = batch.columns
            _, offsets = utf8_column(column)
            for first, last in row_chunks(offsets):
                texts = column.slice(first, last - first).to_pylist()
                packed = encoder.encode(texts)
                ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
                ids = np.frombuffer(b"".join(packed), np.int32)
                same = [a == (b or "") for a, b in zip(texts_of(vocabulary, ids, ends.tolist()), texts, strict=True)]
                added = [pa.ListArray.from_arrays(ends, ids), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in others), *added], [*kept, out, exact])

    source = documents.select(*kept, text)
    added = [T.StructField(out, T.ArrayType(T.IntegerType())), T.StructField(exact, T.BooleanType())]
    return source.mapInArrow(encode, T.StructType([*source.schema[:-1], *added]))


def decoded(encodings: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """`encodings` with the text of each row's `ids` in `out` (replaced if there). NULL ids give an empty text."""
    kept = [c for c in encodings.columns if c != out]
    at = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            ends = np.cumsum(np.concatenate([[0], column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)]))
            texts = texts_of(vocabulary, column.flatten().to_numpy(zero_copy_only=False), ends.tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, out])

    source = encodings.select(*kept)
    return source.mapInArrow(decode, T.StructType([*source.schema, T.StructField(out, T.StringType())]))
