"""Words, word hashes and shingles of whole Arrow text batches, with numpy over their UTF-8 bytes.

Separators are ASCII characters in every rule used here, so words can be found on the bytes:
no byte of a longer UTF-8 sequence is ASCII. Batches are taken in slices of about a megabyte
(one document at least), which bounds memory by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: An odd multiplier and its inverse modulo 2**64, for position-free polynomial hashes.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 booleans, true inside the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but white space.
NOT_BLANK = ~byte_set([(0x09, 0x0D), (0x20, 0x20)])
#: ASCII digits and letters, and everything beyond ASCII.
ALPHANUMERIC = byte_set([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of some documents in text order; ``first`` has each document's first word, and
    the number of all words at its end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, text bytes, offsets) for runs of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The runs of ``word_bytes`` in each text; none crosses from one text into the next."""
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate([[False], inside[:-1]])[:len(data)]
    before[edges] = False
    after = np.concatenate([inside[1:], [False]])[:len(data)]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal contents wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(STEP, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(STEP_BACK, len(data) + 1)[starts])


def word_hashes(words: Words) -> np.ndarray:
    """Hashes of the words with A-Z in lower case."""
    return range_hashes(LOWER[words.data], words.starts, words.ends)


def gram_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of every run of ``size`` words within one text."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(count, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(STEP) + hashes[k:k + count]
    at = np.flatnonzero(words.doc[:count] == words.doc[size - 1:])
    return at, mixed(grams[at])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct shingles, ordered by both. A text of fewer than
    ``size`` words, but not none, has all of them as its only shingle."""
    hashes = word_hashes(words)
    at, grams = gram_hashes(words, hashes, size)
    docs = words.doc[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [gram_hashes(Words(words.data, words.starts, words.ends, np.zeros(counts[d], int), words.first),
                         hashes[words.first[d]:words.first[d + 1]], int(counts[d]))[1][0] + np.uint64(counts[d])
             for d in short]
    docs, grams = np.concatenate([docs, short]), np.concatenate([grams, np.array(whole, np.uint64)])
    order = np.lexsort((grams, docs))
    docs, grams = docs[order], grams[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (grams[1:] != grams[:-1])
    return docs[new], grams[new]
