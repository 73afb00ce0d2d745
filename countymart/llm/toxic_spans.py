"""Toxic spans, tagged by a linear-chain conditional random field.

The field has two tags, clean and toxic. Each sentence is a chain of words. A word
speaks for a tag by itself and by its first letters, and neighbouring tags influence
each other. Forward and backward messages give every word's probability of being toxic.
The most toxic word gives the document's score, and runs of likely words are its
spans. All sentences of a batch are worked through together, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countymart.llm.rolling import BLANK, LOWER, RangeHasher, mixed, row_chunks, utf8_column, word_bounds

# The field keeps its weights in a table of so many slots, and drops weights below the least.
SLOTS, LEAST_WEIGHT = 2**18, 0.02
# A word's features: the whole word and so many of its first bytes.
PREFIXES = (4, 5, 6)

# Labelled documents of each class to learn from, and the largest text among them.
SAMPLE, SAMPLE_BYTES = 2500, 20_000
# Toxic texts that must hold a word before it can tell. A count, so that rare languages keep their words among many texts.
LEAST_TEXTS = 5
# Sentences without a toxic word to learn from, besides all those with one.
CLEAN_SENTENCES = 20_000

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()[]{}<>*#$%&|+-_/\\=~`^")] = True
_END = np.zeros(256, bool)
_END[list(b".!?\n")] = True


@dataclass(frozen=True)
class Words:
    """Words of several texts: where each starts and ends, its features, its text and the chain it belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    row: np.ndarray
    chain_starts: np.ndarray
    chain_sizes: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cuts texts into words (without punctuation, A-Z lower-cased) and their sentences into chains."""
    data = LOWER[data]
    starts, ends, row = word_bounds(data, offsets, BLANK | _PUNCTUATION)
    hasher = RangeHasher(data)
    columns = [hasher(starts, ends)]
    columns += [hasher(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIXES]
    features = np.stack(columns, axis=1)
    sentence = np.concatenate([[0], np.cumsum(_END[data])])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (sentence[1:] != sentence[:-1]) | (row[1:] != row[:-1])
    chain_starts = np.flatnonzero(new)
    return Words(starts, ends, features, row, chain_starts, np.diff(np.append(chain_starts, len(starts))))


def words_in_parts(data: np.ndarray, offsets: np.ndarray) -> Words:
    """`words_of` for many texts: cut part by part, so that the working arrays stay small."""
    parts, held = [], 0
    for first, last in row_chunks(offsets):
        start, end = offsets[first], offsets[last]
        part = words_of(data[start:end], offsets[first : last + 1] - start)
        parts.append(Words(part.starts + start, part.ends + start, part.features, part.row + first, part.chain_starts + held, part.chain_sizes))
        held += len(part.starts)
    if not parts:
        return words_of(data, offsets)
    return Words(*(np.concatenate([getattr(part, field.name) for part in parts]) for field in fields(Words)))


def messages(own: np.ndarray, pairs: Sequence[float], words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's forward and backward message as odds of toxic against clean, from the words' `own` odds."""
    enter, leave, stay = np.exp(pairs)
    forward, backward = own.copy(), np.ones(len(own))
    order = np.argsort(-words.chain_sizes, kind="stable")
    starts, sizes = words.chain_starts[order], words.chain_sizes[order]
    lasts = starts + sizes - 1
    left = len(sizes)
    for step in range(1, int(sizes[0]) if left else 0):
        while sizes[left - 1] <= step:
            left -= 1
        at = starts[:left] + step
        before = forward[at - 1]
        forward[at] = own[at] * (enter + stay * before) / (1 + leave * before)
        at = lasts[:left] - step
        after = own[at + 1] * backward[at + 1]
        backward[at] = (leave + stay * after) / (1 + enter * after)
    return forward, backward


def _odds(evidence: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(evidence, -30, 30))


@dataclass(frozen=True)
class ChainField:
    """Log weights for the toxic tag against the clean one, and of the pairs of tags (clean-toxic, toxic-clean, toxic-toxic).

    `features` holds the hash of the feature whose weight stands in the slot, so that an
    unknown word never gets the weight of another.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: tuple[float, float, float]

    @classmethod
    def of(cls, features: np.ndarray, weights: np.ndarray, bias: float, pairs: Sequence[float]) -> ChainField:
        order = np.argsort(np.abs(weights))
        order = order[np.abs(weights[order]) >= LEAST_WEIGHT]
        slots = features[order] % np.uint64(SLOTS)
        held, values = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.float32)
        held[slots], values[slots] = features[order], weights[order]  # of two in a slot, the stronger comes last and stays
        return cls(held, values, float(bias), tuple(map(float, pairs)))

    def toxic(self, words: Words) -> np.ndarray:
        """The probability of each word to be toxic, given its sentence."""
        slots = words.features % np.uint64(SLOTS)
        evidence = np.where(self.features[slots] == words.features, self.weights[slots], 0).sum(axis=1)
        forward, backward = messages(_odds(evidence + self.bias), self.pairs, words)
        odds = forward * backward
        return odds / (1 + odds)


def label_words(words: Words, toxic: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Which words make their document toxic, told from the labels of the `used` documents.

    A word counts if one of its features is far more frequent in toxic texts than chance
    allows: it is in `LEAST_TEXTS` toxic texts, with a log-likelihood ratio of 20 (about one
    in 100,000), and at least 90 % of the texts with it are toxic, after weighing both
    classes alike.
    """
    sizes = np.maximum(np.array([(used & ~toxic).sum(), (used & toxic).sum()], float), 1)
    share = sizes[1] / sizes.sum()
    found = np.zeros(len(words.row), bool)
    # Whole words and beginnings of each length never share a feature, so they are told apart one after another.
    for column in words.features.T:
        known, features = np.unique(column, return_inverse=True)
        pairs = np.unique(words.row * len(known) + features)
        marks = toxic[pairs // max(1, len(known))]
        held = np.stack([np.bincount(pairs[marks == kind] % max(1, len(known)), minlength=len(known)) for kind in (False, True)]).astype(float)
        total = held.sum(axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * sum(np.nan_to_num(h * np.log(h / (total * p))) for h, p in ((held[1], share), (held[0], 1 - share)))
            purity = np.nan_to_num((held[1] / sizes[1]) / (held[1] / sizes[1] + held[0] / sizes[0]))
        found |= ((held[1] >= LEAST_TEXTS) & (ratio >= 20) & (purity >= 0.9))[features]
    return found & toxic[words.row]


def distinct_texts(words: Words, rows: int) -> np.ndarray:
    """The rows to learn from: of texts that are nearly equal, only the first.

    Copies would make any of their words look telling. Two texts count as nearly equal if
    the smallest hash of their word triples agrees under one of three hash functions.
    """
    word = words.features[:, 0]
    triples = word.copy()
    triples[:-2] = mixed(word[:-2] + mixed(word[1:-1] + mixed(word[2:])))
    new = np.ones(rows, bool)
    firsts = np.flatnonzero(np.diff(words.row, prepend=-1))
    for salt in (1, 2, 3) if len(firsts) else ():
        least = np.minimum.reduceat(mixed(triples + np.uint64(salt)), firsts)
        repeated = np.ones(len(firsts), bool)
        repeated[np.unique(least, return_index=True)[1]] = False
        new[words.row[firsts[repeated]]] = False
    return new


def _chosen(words: Words, chains: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of the given chains, and their places."""
    sizes = words.chain_sizes[chains]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else sizes
    at = np.repeat(words.chain_starts[chains] - starts, sizes) + np.arange(sizes.sum())
    return Words(words.starts[at], words.ends[at], words.features[at], words.row[at], starts, sizes), at


def fit(words: Words, labels: np.ndarray, rounds: int = 120, rate: float = 0.3, decay: float = 0.1) -> ChainField:
    """The field that makes the tags `labels` likeliest, by gradient steps on the whole sample."""
    used, slots = np.unique(words.features, return_inverse=True)
    slots = slots.reshape(words.features.shape)
    joined = np.ones(len(labels), bool)
    joined[words.chain_starts] = False
    right = np.flatnonzero(joined)
    left = right - 1
    tags = labels.astype(float)
    seen = np.array([np.sum((1 - tags[left]) * tags[right]), np.sum(tags[left] * (1 - tags[right])), np.sum(tags[left] * tags[right])])
    values = np.zeros(len(used) + 4)
    values[-4] = -3.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        own = _odds(values[slots].sum(axis=1) + values[-4])
        forward, backward = messages(own, values[-3:], words)
        odds = forward * backward
        miss = tags - odds / (1 + odds)
        enter, leave, stay = np.exp(values[-3:])
        f, b = forward[left], own[right] * backward[right]
        whole = 1 + enter * b + leave * f + stay * f * b
        expected = np.array([np.sum(enter * b / whole), np.sum(leave * f / whole), np.sum(stay * f * b / whole)])
        gradient = np.zeros_like(values)
        for column in slots.T:
            gradient[:-4] += np.bincount(column, miss, len(used))
        gradient[-4], gradient[-3:] = miss.sum(), seen - expected
        gradient -= decay * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainField.of(used, values[:-4], values[-4], values[-3:])


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ChainField:
    """A field learned from up to `SAMPLE` labelled texts of each class, drawn by a hash of the key.

    Texts over `SAMPLE_BYTES` are not drawn. Rows without a label or text don't count. Without toxic
    examples the field finds every text clean.
    """
    known = documents.select(key, text).filter(F.octet_length(text) <= SAMPLE_BYTES)
    drawn = [
        labels.filter(F.col(toxic) == kind).select(key, toxic).distinct().orderBy(F.xxhash64(key), key).limit(SAMPLE) for kind in (0, 1)
    ]
    # At most 2 x SAMPLE keys, so they can go to all executors.
    sample = known.join(F.broadcast(drawn[0].unionByName(drawn[1])), key).select(text, toxic).toArrow()
    data, offsets = utf8_column(sample.column(0).combine_chunks())
    words = words_in_parts(data, offsets)
    marks = np.asarray(sample.column(1)).astype(bool)
    new = distinct_texts(words, len(marks))
    words, _ = _chosen(words, np.flatnonzero(new[words.row[words.chain_starts]]))
    found = label_words(words, marks, new)
    with_toxic = np.add.reduceat(found, words.chain_starts) > 0 if len(found) else found
    clean = np.random.default_rng(0).permutation(np.flatnonzero(~with_toxic))[:CLEAN_SENTENCES]
    words, at = _chosen(words, np.sort(np.concatenate([np.flatnonzero(with_toxic), clean])))
    return fit(words, found[at])


def tagged(documents: DataFrame, field: ChainField, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """`documents` with `toxicity` (0 to 1) and `toxic_spans`.

    The score is the probability of the most toxic word, 0 for texts without words and
    for NULL. Spans are runs of words of one text with at least `threshold`, as start and
    end in characters (from 0, end excluded), without punctuation around them. Columns of
    these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("toxicity", "toxic_spans")]
    at = kept.index(text)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(at))
            for first, last in row_chunks(offsets):
                own = data[offsets[first] : offsets[last]]
                score, spans, ends = _judged(field, own, offsets[first : last + 1] - offsets[first], threshold)
                listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(s, pa.int32()) for s in spans], fields=list(span)))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), listed], [*kept, "toxicity", "toxic_spans"])

    source = documents.select(*kept)
    spans_type = T.StructType().add("start", "integer").add("end", "integer")
    added = [T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(spans_type))]
    return source.mapInArrow(tag, T.StructType([*source.schema, *added]))


def _judged(field: ChainField, data: np.ndarray, offsets: np.ndarray, threshold: float) -> tuple[np.ndarray, Sequence[np.ndarray], np.ndarray]:
    """Scores by text, starts and ends of all spans, and where each text's spans end."""
    words = words_of(data, offsets)
    likely = field.toxic(words)
    score = np.zeros(len(offsets) - 1)
    np.maximum.at(score, words.row, likely)
    hit = np.flatnonzero(likely >= threshold)
    opens = np.ones(len(hit), bool)
    opens[1:] = (hit[1:] != hit[:-1] + 1) | (words.row[hit[1:]] != words.row[hit[:-1]])
    closes = np.append(opens[1:], True)[: len(hit)]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    rows = words.row[hit[opens]]
    base = characters[offsets[rows]]
    spans = characters[words.starts[hit[opens]]] - base, characters[words.ends[hit[closes]]] - base
    return score, spans, np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(score)))]).astype(np.int32)
