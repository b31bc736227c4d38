"""Texts of Arrow batches as byte arrays, and their words as arrays of 64-bit hashes.

A word is a maximal run of word bytes.  Both word classes used here treat
every byte of a non-ASCII character alike, so splitting the UTF-8 bytes gives
the same words as splitting the characters:

* ``LETTERS_DIGITS``: ASCII letters and digits and all non-ASCII characters;
* ``NON_SPACE``: everything but the ASCII space, tab, line feed, vertical tab,
  form feed and carriage return.

A-Z hash like a-z.  A word's hash is a polynomial in an odd base over random
64-bit byte codes, then mixed; two different words or shingles share a hash
with a probability of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_rng = np.random.default_rng(20250101)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASED_CODES = _CODES.copy()
_CODES[65:91] = _CODES[97:123]
_BASE = (int(_rng.integers(2**60, 2**61)) * 8 + 5) % 2**64

LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = True
LETTERS_DIGITS[128:] = True
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False


def slices(batches: Iterator[pa.RecordBatch], column: str | int = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes.

    Keeps the memory of array work on texts bounded whatever the batch size;
    only a single text longer than the limit makes a larger slice.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each text; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def keep_rows(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents whose text ``decide`` marks True, with all their columns and without a shuffle."""
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, position):
            yield part.filter(pa.array(decide(part.column(position)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; different seeds give independent hashes."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; no word reaches from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    at = np.flatnonzero(edge)
    if len(cuts):
        at = np.sort(np.concatenate([at, cuts, cuts]))
    return at[::2], at[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hashes of disjoint spans of bytes, given in order."""
    codes = _CODES if fold_case else _CASED_CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            value = 0
            for at in range(int(first), int(ends[i]), _BLOCK):
                part = codes[data[at:min(at + _BLOCK, int(ends[i]))]]
                value = (value * 31 + int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % 2**64
            out[i] = value
            i += 1
            continue
        last = ends[j - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        part = codes[data[first:last]]
        part *= _UP[:last - first]
        np.cumsum(part, out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a batch of texts and their offsets: text ``i`` owns
    ``hashes[offsets[i]:offsets[i + 1]]``.  A null text has no words."""
    data, offsets = utf8(texts)
    starts, ends = word_spans(data, offsets, word_bytes)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of each text, and their offsets.

    A text with fewer words, but not none, has its whole sequence as its one run.
    """
    counts = np.diff(offsets)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + len(total)]
    total = mix(total ^ np.uint64(size), seed)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(offsets[:-1] - out_offsets[:-1], runs) + np.arange(out_offsets[-1])
    short = np.flatnonzero((counts > 0) & (counts < size))
    at[out_offsets[short]] = 0
    out = total[at] if len(total) else np.zeros(len(at), np.uint64)
    for i in short:
        value = 0
        for w in words[offsets[i]:offsets[i + 1]].tolist():
            value = (value * _BASE + w) % 2**64
        out[out_offsets[i]] = mix(np.array([value ^ int(counts[i])], np.uint64), seed)[0]
    return out, out_offsets
