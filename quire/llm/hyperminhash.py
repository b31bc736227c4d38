"""HyperMinHash sketches of shingle sets: compressed minima with estimates of their similarity.

Each of ``REGISTERS`` buckets keeps the minimum of a uniform hash over the set,
compressed to 16 bits: the number of leading zeros (5 bits) and the next 11
bits (the mantissa).  Buckets that stay empty after ``STEPS`` hashes, as in
small sets, take the minimum over the whole set of a hash of their own.  So a
register of two sets agrees with a probability equal to their Jaccard
similarity whatever their sizes, apart from the accidental agreement of
compressed values, which ``estimate`` corrects.
"""

from __future__ import annotations

import numpy as np

from quire.llm.texts import mix

REGISTERS = 192
MANTISSA_BITS = 11
STEPS = 3
_TOP = np.iinfo(np.uint64).max
_PAIRS = 1 << 19


def _compress(low: np.ndarray) -> np.ndarray:
    """16-bit codes of 64-bit minima: leading zeros, then mantissa."""
    zeros = 64 - np.frexp(np.maximum(low >> np.uint64(11), 1).astype(np.float64))[1].astype(np.int64) - 11
    zeros = np.clip(zeros, 0, 31).astype(np.uint64)
    mantissa = (low << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Registers (one row per set) of non-empty sets of 64-bit shingle hashes;
    set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``."""
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), REGISTERS), np.uint16)
    empty = np.ones(len(sizes) * REGISTERS, bool)
    owner = np.repeat(np.arange(len(sizes)) * REGISTERS, sizes)
    for step in range(STEPS):
        if step:  # only sets that still have an empty bucket
            open_sets = empty.reshape(out.shape).any(axis=1)
            keep = np.repeat(open_sets, sizes)
            values, at = shingles[keep], owner[keep]
        else:
            values, at = shingles, owner
        h = mix(values, 100 + step)
        at = at + ((h >> np.uint64(40)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.int64)
        low = np.full(len(empty), _TOP)
        np.minimum.at(low, at, mix(h, 1))
        hit = np.zeros(len(empty), bool)
        hit[at] = True
        new = np.flatnonzero(hit & empty)
        out.reshape(-1)[new] = _compress(low[new])
        empty[new] = False
    left = np.flatnonzero(empty)
    need = sizes[left // REGISTERS]
    ends = np.cumsum(need)
    i = 0
    while i < len(left):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + _PAIRS, side="right")))
        begins = ends[i:j] - need[i:j] - done
        at = np.repeat(offsets[left[i:j] // REGISTERS] - begins, need[i:j]) + np.arange(ends[j - 1] - done)
        seeds = np.repeat(mix((left[i:j] % REGISTERS).astype(np.uint64), 98), need[i:j])
        out.reshape(-1)[left[i:j]] = _compress(np.minimum.reduceat(mix(shingles[at] ^ seeds, 99), begins))
        i = j
    return out


def collision_rate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that registers of two disjoint sets of ``a`` and ``b`` shingles agree."""
    x, y = np.maximum(np.asarray(a) / REGISTERS, 1.0), np.maximum(np.asarray(b) / REGISTERS, 1.0)
    total = np.zeros(np.broadcast(x, y).shape)
    for zeros in range(32):
        high, low = 2.0 ** -zeros, 2.0 ** -(zeros + 1)
        total += (low * 2.0 ** -MANTISSA_BITS * x * y / (x + y)
                  * (np.exp(-(x + y) * low) - np.exp(-(x + y) * high)))
    return total


def estimate(agreeing: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, corrected for collisions."""
    chance = collision_rate(a, b)
    return (agreeing - chance) / (1 - chance)
