"""Token ids by byte-level pair merging, and texts from token ids.

A text is first cut into slices: words, numbers and other marks with the blank before
them, English contractions, and white space. The cut is an automaton over classes of
characters. Each class is a function from the state before a character to the state
after it. Functions compose associatively, so the states of all characters of a batch
come from one scan over a table of composed functions, without regular expressions.
Each slice then merges its bytes pair by pair, and workers remember frequent slices.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from countymart.llm.rolling import row_chunks, utf8_column

# States: what stands before a character. LETTERS, DIGITS and MARKS go on with their kind, BLANK joins what
# follows, SPACES goes on with white space, and the last two await letters of a contraction.
ENDED, LETTERS, DIGITS, MARKS, BLANK, SPACES, ONE_MORE, TWO_MORE = range(8)

# Classes of characters. White space counts as SPACE, unless text follows it directly: then a blank is a JOINT
# and any other kind a LONE one. SHORT and LONG are apostrophes that a contraction of one or two letters follows.
LETTER, DIGIT, MARK, SPACE, JOINT, LONE, SHORT, LONG = range(8)

CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# Slices that a worker remembers, and the longest of them in bytes.
REMEMBERED, REMEMBERED_BYTES = 500_000, 48


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class `kind`, and whether a slice starts with it."""
    if kind == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (ENDED if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, BLANK)
    if kind == DIGIT:
        return DIGITS, state not in (DIGITS, BLANK)
    if kind == SPACE:
        return SPACES, state != SPACES
    if kind in (JOINT, LONE):
        return (BLANK if kind == JOINT else ENDED), True
    if state in (MARKS, BLANK) or kind == MARK:
        return MARKS, state not in (MARKS, BLANK)
    return (ONE_MORE if kind == SHORT else TWO_MORE), True


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that classes compose to: their composition table, their values, and which characters start a slice.

    A class plus 8 stands for the first character of a text, where the state before it
    plays no part.
    """
    steps = [tuple(_step(state, kind)[0] for state in range(8)) for kind in range(8)]
    steps += [(_step(ENDED, kind)[0],) * 8 for kind in range(8)]
    known = dict.fromkeys(steps)
    found = list(known)
    for function in found:  # grows while composed functions are new
        for step in steps:
            composed = tuple(step[state] for state in function)
            if composed not in known:
                known[composed] = None
                found.append(composed)
    number = {function: at for at, function in enumerate(found)}
    composed = np.array([[number[tuple(second[state] for state in first)] for second in found] for first in found], np.int32)
    # The classes come first, as some of them may be the same function.
    classes = np.array([number[step] for step in steps], np.int32)
    starts = np.array([[_step(state, kind)[1] for state in range(8)] for kind in range(8)] + [[True] * 8] * 8)
    return composed, np.array(found, np.int32), classes, starts


def states_before(classes: np.ndarray) -> np.ndarray:
    """The state before each character, by scanning the functions of their `classes`.

    The characters form columns. All columns are scanned side by side, then the columns'
    totals are, and each column applies its functions to the state that it starts from.
    """
    composed, values, numbers, _ = _functions()
    width = max(1, int(len(classes) ** 0.5))
    height = -(-len(classes) // width)
    grid = np.full(width * height, numbers[SPACE], np.int32)
    grid[: len(classes)] = numbers[classes]
    grid = np.ascontiguousarray(grid.reshape(width, height).T)
    flat, size = composed.ravel(), len(composed)
    for row in range(1, height):
        grid[row] = flat[grid[row - 1] * size + grid[row]]
    entry = np.zeros(width, np.int32)
    for column in range(1, width):
        entry[column] = values[grid[-1, column - 1], entry[column - 1]]
    after = values[grid, entry]
    return np.concatenate([entry[None], after[:-1]]).T.ravel()[: len(classes)]


def character_kinds() -> np.ndarray:
    """LETTER, DIGIT, SPACE or MARK for every code point, as the tokenizer's own library sees it."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    single = {bytes([b]): b for b in range(256)}
    kinds = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        chosen = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        kinds[np.frombuffer(bytes(chosen).decode().encode("utf-32-le"), "<u4")] = kind
    return kinds


def slice_starts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The byte at which each slice of each text starts."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(heads):
        return heads
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = kinds[points]
    first = np.zeros(len(points) + 2, bool)  # with room for what follows the last character
    first[np.searchsorted(heads, offsets[offsets < len(data)])] = True
    first[len(points) :] = True
    space = np.append(classes == SPACE, True)
    followed = space[:-1] & ~space[1:] & ~first[1:-1]
    classes[followed] = np.where(points[followed] == 32, JOINT, LONE)
    apostrophes = np.flatnonzero(points == 39)
    after = np.append(points, [0, 0])
    near, far = after[apostrophes + 1], after[apostrophes + 2]
    for letters in CONTRACTIONS:
        fits = (near == ord(letters[0])) & ~first[apostrophes + 1]
        if len(letters) == 2:
            fits &= (far == ord(letters[1])) & ~first[apostrophes + 2]
        classes[apostrophes[fits]] = SHORT if len(letters) == 1 else LONG
    classes += first[:-2].astype(np.uint8) * 8
    return heads[_functions()[3][classes, states_before(classes)]]


def merged(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of one slice: again and again, the pair of neighbours with the lowest rank becomes one, the first of equals first."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at : at + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, at, end = heappop(pairs)
        middle = ends[at]
        # An entry counts only while its two parts still stand as they did.
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[at], ends[middle] = end, 0
        if end < size:
            before[end] = at
            if (rank := ranks.get(piece[at : ends[end]])) is not None:
                heappush(pairs, (rank, at, ends[end]))
        if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heappush(pairs, (rank, left, end))
    found, at = [], 0
    while at < size:
        found.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return tuple(found)


@dataclass(frozen=True)
class Vocabulary:
    """A rank file's content and the kinds of all characters."""

    rank_lines: bytes
    kinds: np.ndarray

    @classmethod
    def of_ranks(cls, rank_lines: bytes) -> Vocabulary:
        """From lines of a token in base64 and its rank. Every single byte must be a token."""
        ranks = read_ranks(rank_lines)
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("some bytes are no tokens of this vocabulary, so it can't encode every text")
        return cls(rank_lines, character_kinds())


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines.splitlines() if line)}


class SliceEncoder(dict):
    """Ids by slice; a slice not yet known is merged."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        ids = merged(piece, self._ranks)
        if len(piece) <= REMEMBERED_BYTES and len(self) < REMEMBERED:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> SliceEncoder:
    """One for each worker process, so that later tasks find what earlier ones have merged."""
    return SliceEncoder(read_ranks(rank_lines))


@lru_cache(maxsize=1)
def _token_bytes(rank_lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in one array, and where each id's bytes start and how many they are."""
    tokens = sorted((rank, token) for token, rank in read_ranks(rank_lines).items())
    sizes = np.zeros(tokens[-1][0] + 1, np.int64)
    sizes[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
    return np.frombuffer(b"".join(token for _, token in tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int32()))


def encoded(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """`documents` with `token_ids` and `token_ends`, the byte of the text at which each token ends.

    A NULL or empty text has no tokens. Strings that look like special tokens are ordinary
    text. Columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("token_ids", "token_ends")]
    at = kept.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoder(vocabulary.rank_lines), _token_bytes(vocabulary.rank_lines)[2]
        for batch in batches:
            data, offsets = utf8_column(batch.column(at))
            for first, last in row_chunks(offsets):
                own = offsets[first : last + 1] - offsets[first]
                part = data[offsets[first] : offsets[last]]
                starts = slice_starts(part, own, vocabulary.kinds)
                content, cuts = part.tobytes(), [*starts.tolist(), len(part)]
                found = map(encoder.__getitem__, (content[a:b] for a, b in zip(cuts, cuts[1:])))
                ids = np.fromiter(chain.from_iterable(found), np.int32)
                ends = np.cumsum(sizes[ids])
                held = np.searchsorted(ends, own[1:], side="right")
                rows = np.repeat(own[:-1], np.diff(held, prepend=0))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, last - first).columns, _lists(ids, held), _lists(ends - rows, held)], [*kept, "token_ids", "token_ends"]
                )

    source = documents.select(*kept)
    added = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("token_ids", "token_ends")]
    return source.mapInArrow(encode, T.StructType([*source.schema, *added]))


def decoded(encodings: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """`encodings` with `decoded`, the bytes that the ids stand for; NULL and empty lists give none.

    Bytes, since a part of a text's tokens may end inside a character. A column `decoded` is replaced.
    """
    kept = [c for c in encodings.columns if c != "decoded"]
    at = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, starts, sizes = _token_bytes(vocabulary.rank_lines)
        for batch in batches:
            counts = np.asarray(batch.column(at).value_lengths().fill_null(0))
            offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            numbers = np.asarray(batch.column(at).flatten())
            for first, last in row_chunks(offsets, 250_000):
                own = numbers[offsets[first] : offsets[last]]
                ends = np.cumsum(sizes[own])
                source = np.repeat(starts[own] - ends + sizes[own], sizes[own]) + np.arange(ends[-1] if len(ends) else 0)
                texts = np.concatenate([[0], ends])[offsets[first : last + 1] - offsets[first]]
                content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(texts), pa.py_buffer(tokens[source])])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, content.cast(pa.binary())], [*kept, "decoded"])

    source = encodings.select(*kept)
    return source.mapInArrow(decode, T.StructType([*source.schema, T.StructField("decoded", T.BinaryType())]))
