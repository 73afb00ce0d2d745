"""Token counts of whole texts, as a SentencePiece model would give them.

No piece of such a vocabulary goes on past a blank or holds a line end beside other
characters, so a text falls into stretches that are tokenised on their own. For every
piece it is checked beforehand whether it stays one token. Stretches that are such
pieces count directly; only the others go through the merges, and frequent ones once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from countymart.llm.rolling import row_chunks, utf8_column

MARK = "▁"

# Counted stretches that a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 800_000, 64


def whole_pieces(model: bytes) -> frozenset[str]:
    """The pieces of the vocabulary that are one token where they stand alone.

    Raises ValueError if some piece crosses a blank or a line end, so that texts can't be cut there.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    pieces = [processor.id_to_piece(i) for i in ids]
    if any(MARK in p.lstrip(MARK) or ("\n" in p and p != "\n") for p in pieces):
        raise ValueError("pieces of this vocabulary cross blanks or line ends")
    alone = processor.encode(["\n" + p for p in pieces], num_threads=1)
    return frozenset(p for p, tokens in zip(pieces, alone, strict=True) if len(tokens) == 3)


class StretchCounter(dict):
    """Tokens by stretch; a stretch not yet known is tokenised."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self["\n"] = 1
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._limit = len(self) + REMEMBERED
        self._stretches = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n").findall

    def __missing__(self, stretch: str) -> int:
        # The line end keeps the mark that the model puts before a text apart from the stretch: two tokens more.
        count = len(self._encode("\n" + stretch)) - 2
        if len(stretch) <= REMEMBERED_LENGTH and len(self) < self._limit:
            self[stretch] = count
        return count

    def tokens(self, text: str) -> int:
        return sum(map(self.__getitem__, self._stretches(MARK + text.replace(" ", MARK)))) if text else 0


@lru_cache(maxsize=1)
def _counter(model: bytes, whole: frozenset[str]) -> StretchCounter:
    """One for each worker process, so that later tasks find what earlier ones have counted."""
    return StretchCounter(model, whole)


def counted(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, the text's UTF-8 `n_bytes` and its `n_tokens`, one row for each row of `documents`.

    `model` is the content of a SentencePiece model file that leaves texts as they are
    (no normalising). Begin and end tokens are not counted, and strings that look like
    special tokens are ordinary text. A NULL text counts as empty and has no tokens.
    """
    whole = whole_pieces(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, whole)
        for batch in batches:
            _, offsets = utf8_column(batch.column(1))
            for first, last in row_chunks(offsets):
                texts = batch.column(1).slice(first, last - first)
                tokens = pa.array([counter.tokens(t or "") for t in texts.to_pylist()], pa.int64())
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), size, tokens], ["key", "n_bytes", "n_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
