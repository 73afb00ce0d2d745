"""Byte-level token ids against the library that the rank file is made for."""

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from countymart.llm import byte_pairs, jobs

# How texts are split for this vocabulary, as its description gives it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.of_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(vocabulary.rank_lines), special_tokens={})


def odd_texts(count: int) -> list[str | None]:
    """Invented texts of characters that decide where a slice ends."""
    parts = [*"''stmdlrea12 \n\t!-.", " ", "  ", "re", "ve", "ll", "é", "日本", "😀", " ", "　", "́", "​", "٣", "’", "S"]
    draw = np.random.default_rng(5)
    texts = ["".join(parts[i] for i in draw.integers(len(parts), size=draw.integers(0, 16))) for _ in range(count)]
    return [None, "", "<|endoftext|>", "a" * 3000, "ab" * 2000, " " * 900 + "x", "é" * 700, "it's we'll 'tis o'clock 's's", *texts]


def test_ids_and_decoded_texts_equal_the_library(spark, vocabulary, library):
    texts = odd_texts(4000)
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = byte_pairs.encoded(rows, vocabulary)
    found = byte_pairs.decoded(encoded, vocabulary).collect()
    assert encoded.columns == ["doc_id", "text", "token_ids", "token_ends"] and len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and row.decoded == text.encode()
        sizes = [len(library.decode_single_token_bytes(i)) for i in row.token_ids]
        assert row.token_ends == np.cumsum(sizes, dtype=int).tolist()


def test_small_parts_and_forgotten_slices_change_nothing(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    encoder = byte_pairs.SliceEncoder(byte_pairs.read_ranks(vocabulary.rank_lines))
    words = ["unbelievably", " counted", "xqzv", "aaaaaaaaab"] * 2
    assert [list(encoder[w.encode()]) for w in words] == [library.encode_ordinary(w) for w in words] and len(encoder) == 3


def test_empty_tables_and_missing_lists(spark, vocabulary):
    empty = spark.createDataFrame([], "text string")
    assert byte_pairs.decoded(byte_pairs.encoded(empty, vocabulary), vocabulary).count() == 0
    rows = spark.createDataFrame([(None,), ([],), ([104, 105],)], "token_ids array<int>")
    tokens = {rank: token for token, rank in byte_pairs.read_ranks(vocabulary.rank_lines).items()}
    assert [r.decoded for r in byte_pairs.decoded(rows, vocabulary).select(F.col("decoded")).collect()] == [b"", b"", tokens[104] + tokens[105]]


def test_vocabularies_that_lack_bytes_are_refused():
    with pytest.raises(ValueError, match="no tokens"):
        byte_pairs.Vocabulary.of_ranks(b"YQ== 0\n")
