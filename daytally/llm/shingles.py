"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are the longest runs without ASCII white space, with A to Z in lower case.
"""

from __future__ import annotations

import numpy as np

BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]
PLACE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), base, np.uint64)]))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts in order, and the offsets of the texts in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))[-len(data) :] if starts[0] == 0 else None
    if place is None:
        lead = np.concatenate([[0], starts])
        place = np.arange(len(data)) - np.repeat(lead, np.diff(np.append(lead, len(data))))
    weights = powers(PLACE, int(place.max()) + 1)
    values = np.where(inside, BYTE[data] * weights[place], np.uint64(0))
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct sequences of ``words`` words.  A text
    with fewer words has one, of all of them, and one without words has none."""
    hashes, bounds = word_hashes(data, offsets)
    factors = powers(np.uint64(0xC2B2AE3D27D4EB4F), words + 1)[1:]
    joined = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        joined += hashes[k : k + len(joined)] * factors[k]
    joined = mix(joined)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        else:
            sets.append(mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return sets
