"""Vectorised hashing of text bytes inside Arrow batches.

Shared by the operators that compare byte windows or word shingles. Texts stay
UTF-8 bytes in one flat numpy array; a hash of any byte range is a difference of
two prefix sums, so every window of a text costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEEDS = (0x51ED27A3, 0x2C1B3C6D)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Bytes hashed at once: the working arrays take eight bytes for each and stay small.
CHUNK_BYTES = 1_000_000


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; a longer text makes a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all of their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class RangeHasher:
    """64-bit hashes of byte ranges of `data`; `which` picks one of two independent functions."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        forward, self._back = self._tables(which, len(data) + 1)
        codes = np.random.default_rng(_SEEDS[which]).integers(1, 2**63, 256, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * forward[: len(data)], out=self._sums[1:])

    @classmethod
    def _tables(cls, which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        held = cls._powers.get(which)
        if held is None or len(held[0]) < size:
            size = max(size, CHUNK_BYTES + 2)
            base = _BASES[which]
            steps = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
            for s in steps:
                s[0] = 1
            held = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
            if size <= 4 * CHUNK_BYTES:
                cls._powers[which] = held
        return held

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of `width` bytes, by its start."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._back[:n]) if n > 0 else np.zeros(0, np.uint64)


BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words and the row of each; `between` tells by byte value what stands between words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    edges = np.diff(inside)
    # A text's end is a word's end as well.
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    joint = np.flatnonzero(first[1:-1] & (inside[1:-2] == 1) & (inside[2:-1] == 1)) + 1
    starts, ends = (np.flatnonzero(edges == edge) for edge in (1, -1))
    if len(joint):
        starts, ends = np.union1d(starts, joint), np.union1d(ends, joint)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
