"""Hashes of spans of an array that depend on their content alone, not on where they lie."""

from __future__ import annotations

import numpy as np

from daytally.llm.shingles import mix, powers

FACTOR = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The 64-bit hash of ``values[start:end]`` for each span; ``values`` are 64-bit numbers that
    stand for the symbols at random."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(FACTOR, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])
