"""Packing tokenised documents into training sequences of a fixed length.

How documents fit together depends only on their lengths, so the packing is planned on the
histogram of lengths, which has at most ``CAPACITY`` entries however large the corpus is.  The
plan solves the configuration linear program: a configuration is a set of lengths that fits into
one sequence, and all lengths must be covered by as few configurations as possible.
Multiplicative weights price each length by how far it lags behind, and dynamic programming finds
the most valuable configurations at these prices.  The fractional solution is rounded down.  What is
left over is planned by the same prices in whole numbers, and the last pieces are packed by best fit.

With thousands of different lengths nearly every sequence can be filled, and the second part alone
may do better than a rounded solution, so the shorter of both plans is taken.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.numbering import numbered
from daytally.llm.texts import blocks
from daytally.llm.word_tokens import word_tokenizer
from daytally.operators.lineage import materialize

PIECES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
#: Beyond the linear program, sequences that leave more than this share empty wait for best fit.
SLACK = 0.002
ROUNDS = 60
#: Pricing rounds of the linear program; the steps in each, whatever the number of lengths; and how
#: fast a length loses weight.
PRICINGS, STEPS, RATE = 40, 5000, 0.1


@dataclass(frozen=True)
class Use:
    """``times`` sequences, numbered from ``first``, that each hold ``lengths``."""

    first: int
    times: int
    lengths: tuple[int, ...]


def price(capacity: int, lengths: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each room up to ``capacity`` the length to take next in the most valuable filling of
    it (0: none fits), by unbounded knapsack."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        total = value[:fits] + best[room - lengths[:fits]]
        k = int(total.argmax())
        best[room], choice[room] = total[k], lengths[k]
    return choice


def filled(choice: np.ndarray, room: int) -> list[int]:
    """The lengths that :func:`price` chose for ``room``."""
    held = []
    while choice[room]:
        held.append(int(choice[room]))
        room -= held[-1]
    return held


def fractional_solution(count: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], float]]:
    """Configurations and how often to use each, in fractions, so that all pieces are covered.

    Weights are found for the configurations known so far; then the most valuable ones at the prices
    that this gives join them, until none is worth more than those known.
    """
    lengths = np.flatnonzero(count)
    held = count[lengths].astype(float)
    known: dict[tuple[int, ...], None] = {}
    cells, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = [(length,) * (capacity // length) for length in lengths.tolist()]
    for pricing in range(PRICINGS):
        owner = np.repeat(np.arange(len(known), len(known) + len(fresh)), [len(c) for c in fresh])
        found = np.unique(owner * len(lengths) + np.searchsorted(lengths, np.concatenate(fresh)), return_counts=True)
        cells, times = np.append(cells, found[0]), np.append(times, found[1])
        known |= dict.fromkeys(fresh)
        used, covered, weight, worth = weighted_use(*np.divmod(cells, len(lengths)), times, lengths, held)
        value = weight / held
        choice = price(capacity, lengths, value)
        prices = dict(zip(lengths.tolist(), value.tolist(), strict=True))
        fresh = {tuple(sorted([length, *filled(choice, capacity - length)], reverse=True)): None for length in lengths.tolist()}
        fresh = [c for c in fresh if c not in known and sum(prices[k] for k in c) > 1.0001 * worth.max()]
        if not fresh:
            break
    return [(c, n / covered.min()) for c, n in zip(known, used, strict=False) if n] if covered.min() else []


def weighted_use(config: np.ndarray, place: np.ndarray, times: np.ndarray, lengths: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
    """How often ``STEPS`` steps use each configuration, what share of each length that covers, and the
    weights of the lengths and worths of the configurations at the end.

    Configuration ``config`` holds the length at ``place`` so many ``times``.  Each step takes the
    configuration worth most until it has used up one of its lengths, then lowers the weights of its
    lengths and the worth of all that share them.  At first a piece is worth its length.
    """
    share = times / held[place]
    own = np.searchsorted(config, np.arange(config[-1] + 2)).tolist()
    amount = 1 / np.maximum.reduceat(share, own[:-1])
    order = np.argsort(place, kind="stable")
    sharing, part = config[order], share[order]
    spans = np.searchsorted(place[order], np.arange(len(held) + 1)).tolist()
    used, covered = np.zeros(config[-1] + 1), np.zeros(len(held))
    for step in range(STEPS + 1):
        if step % 100 == 0:  # anew, before rounding errors add up
            weight = lengths * held * np.exp(-RATE * (covered - covered.min()))
            worth = np.bincount(config, share * weight[place])
        if step == STEPS:
            break
        best = int(worth.argmax())
        used[best] += amount[best]
        for at in range(own[best], own[best + 1]):
            k, more = place[at], share[at] * amount[best]
            less = weight[k] * -math.expm1(-RATE * more)
            weight[k] -= less
            covered[k] += more
            worth[sharing[spans[k] : spans[k + 1]]] -= less * part[spans[k] : spans[k + 1]]
    return used, covered, weight, worth


def plan(histogram: dict[int, int], capacity: int) -> list[Use]:
    """Sequences that together hold every piece of ``histogram`` (length: how many)."""
    count = np.zeros(capacity + 1, np.int64)
    for length, held in histogram.items():
        count[length] = held
    if not count.any():
        return []
    plans = [round_off(count, capacity, start) for start in ([], fractional_solution(count, capacity))]
    return min(plans, key=lambda uses: sum(u.times for u in uses))


def round_off(count: np.ndarray, capacity: int, solution: list[tuple[tuple[int, ...], float]]) -> list[Use]:
    """A whole-numbered plan that begins with ``solution``, rounded down."""
    left, uses, made = count.copy(), [], 0

    def use(lengths: tuple[int, ...], times: int) -> None:
        nonlocal made
        uses.append(Use(made, times, lengths))
        made += times
        for length in lengths:
            left[length] -= times

    def most(lengths: tuple[int, ...]) -> int:
        return min(int(left[k]) // n for k, n in Counter(lengths).items())

    for lengths, times in sorted(solution, key=lambda x: -x[1]):
        if whole := min(int(times), most(lengths)):
            use(lengths, whole)
    weight = np.ones(capacity + 1)
    for _ in range(ROUNDS):
        lengths = np.flatnonzero(left)
        if not len(lengths):
            break
        behind = left[lengths] / count[lengths]
        weight[lengths] *= 1 + 0.01 * behind / behind.max()
        choice, before = price(capacity, lengths, lengths * weight[lengths]), made
        for length in lengths[::-1].tolist():
            held = (length, *filled(choice, capacity - length))
            if sum(held) >= (1 - SLACK) * capacity and (times := most(held)):
                use(held, times if len(held) == 1 else -(-times // 2))
        if made == before:
            break
    best_fit(left, capacity, use)
    return uses


def best_fit(left: np.ndarray, capacity: int, use: Callable[[tuple[int, ...], int], None]) -> None:
    """Pack what is left, the longest first, each time adding the longest piece that fits.  Equal
    sequences are made together."""
    while len(lengths := np.flatnonzero(left)):
        rest, held, room = left.copy(), [], capacity
        while len(fits := np.flatnonzero(rest[: room + 1])):
            held.append(int(fits[-1]))
            rest[held[-1]] -= 1
            room -= held[-1]
        use(tuple(held), min(int(left[k]) // n for k, n in Counter(held).items()))


class Assignment:
    """Looks up, for the ``number``-th piece of a length, its sequence and place there."""

    def __init__(self, uses: list[Use]) -> None:
        rows = []
        for use in uses:
            offset = 0
            for length in use.lengths:
                rows.append((length, use.times, use.first, offset))
                offset += length
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.length, times, self.sequence, self.offset = table.T
        self.start = np.cumsum(times) - times  # over all lengths, in order

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.start[np.searchsorted(self.length, length)] + number
        row = np.searchsorted(self.start, at, side="right") - 1
        return self.sequence[row] + at - self.start[row], self.offset[row]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of at most
    ``capacity`` ids.  A document's ids are those of its text and an end mark, 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in blocks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = words.text(text) + bytes(4)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(held) // 4, crc32(held)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE, strict=True)], PIECES)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The pieces of all documents with the sequence that holds each (``sequence_id``) and its
    place there (``offset``).

    A null text counts as empty and has the end mark only.  Documents of at most ``capacity`` ids
    stay whole; longer ones are cut into full sequences and a rest.  Repeated rows are packed
    each time.  An empty table gives no pieces.
    """
    # Sorting reads its input twice, so the pieces are stored first.
    pieces = materialize(token_pieces(docs, tokenizer, capacity))
    pieces = numbered(pieces, ["doc_id", "piece"], "number", within="length")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Assignment(plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = [batch.column(c) for c in PIECES] + [pa.array(x) for x in found]
            yield pa.RecordBatch.from_arrays(columns, [*PIECES, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {t}" for c, t in pieces.select(*PIECES).dtypes)
    return pieces.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
