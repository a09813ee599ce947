"""Text quality from a small byte-level convolutional network, trained and run in numpy.

The network slides learned filters over overlapping chunks that cover the whole text, keeps
each filter's strongest response (max pooling) and combines them into one probability.  Each
byte enters with one bit more, which tells whether it repeats the byte at the same place of
the word before; that lets a filter see stuttering text.

A filter is a table of weights by place in the chunk and byte value, so a response is a sum of
table rows and texts of any length cost time in proportion to their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.texts import kept_rows, text_bytes, with_results

CHUNK = 16
STRIDE = 8
FILTERS = 16
SYMBOLS = 512
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def byte_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's value, plus 256 where it repeats the byte at its place in the word before.  The
    first word of a text has none before it."""
    n = len(data)
    at = np.arange(n, dtype=np.int32)
    heads = np.zeros(n + 1, bool)
    heads[offsets] = True
    begins = heads[:-1].copy()
    begins[1:] |= SPACES[data[:-1]]
    starts = np.flatnonzero(begins).astype(np.int32)
    before = np.where(heads[starts], starts, np.concatenate([starts[:1], starts[:-1]]))
    lag = np.repeat(starts - before, np.diff(np.append(starts, n)))
    again = (lag > 0) & (data[at - lag] == data)
    return data.astype(np.int16) + (again.astype(np.int16) << 8)


def chunk_grid(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' codes with every text padded by zeros to whole strides and one chunk more;
    the start of every chunk; and each text's first chunk.  Every text has a chunk."""
    lengths = np.diff(offsets)
    chunks = np.maximum(1, -(-lengths // STRIDE))
    first = np.concatenate([[0], np.cumsum(chunks)[:-1]]).astype(np.int64)
    room = chunks * STRIDE + CHUNK
    places = np.concatenate([[0], np.cumsum(room)[:-1]])
    codes = np.zeros(int(room.sum()), np.int16)
    if len(data):
        codes[np.arange(len(data)) + np.repeat(places - offsets[:-1], lengths)] = byte_codes(data, offsets)
    starts = np.arange(int(chunks.sum())) * STRIDE + np.repeat(places - first * STRIDE, chunks)
    return codes, starts, first


@dataclass
class ByteConvNet:
    """``filters``: place in the chunk x byte code x filter; ``combine``: weight of each
    filter's strongest response; ``bias``: of the filters, and last of the sum; ``learned``:
    whether it was trained on both good and bad texts."""

    filters: np.ndarray
    combine: np.ndarray
    bias: np.ndarray
    learned: bool = False

    @classmethod
    def start(cls, seed: int) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        combine = np.where(np.arange(FILTERS) % 2, 0.5, -0.5).astype(np.float32)
        filters = rng.normal(0, 0.05, (CHUNK, SYMBOLS, FILTERS)).astype(np.float32)
        return cls(filters, combine, np.zeros(FILTERS + 1, np.float32))

    def responses(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.take(self.filters[0], codes[starts], axis=0)
        for place in range(1, CHUNK):
            total += np.take(self.filters[place], codes[starts + place], axis=0)
        return total

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality of each text."""
        if len(offsets) < 2:
            return np.zeros(0)
        codes, starts, first = chunk_grid(data, offsets)
        pooled = np.maximum.reduceat(self.responses(codes, starts), first, axis=0)
        return self.probability(np.maximum(pooled + self.bias[:-1], 0))

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((pooled * self.combine).sum(axis=1) + self.bias[-1], -30, 30).astype(np.float64)))


def fit(texts: list[str | None], good: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Train on whole texts by Adam on the logistic loss.  The loss reaches a filter through
    the chunk that gave its strongest response."""
    net, rng = ByteConvNet.start(seed), np.random.default_rng(seed)
    parts = [net.filters, net.combine, net.bias]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    good = np.asarray(good, np.float32)
    net.learned = len(np.unique(good)) > 1
    for _ in range(epochs if len(texts) else 0):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, -(-len(order) // batch)):
            data, offsets = text_bytes(pa.array([texts[i] for i in rows], pa.large_string()))
            codes, starts, first = chunk_grid(data, offsets)
            found = net.responses(codes, starts)
            pooled = np.maximum.reduceat(found, first, axis=0)
            ends = np.append(first[1:], len(starts))
            best = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
            active = np.maximum(pooled + net.bias[:-1], 0)
            error = ((net.probability(active) - good[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * net.combine * (active > 0)
            slope = np.zeros_like(net.filters)
            which = np.broadcast_to(np.arange(FILTERS), best.shape)
            for place in range(CHUNK):
                np.add.at(slope[place], (codes[starts[best] + place], which), back)
            slopes = [slope, active.T @ error, np.append(back.sum(axis=0), error.sum()).astype(np.float32)]
            step += 1
            for p, g, m, s in zip(parts, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, most_bytes: int = 32_768) -> tuple[list[str], np.ndarray]:
    """At most ``most_rows`` labelled texts, drawn by a hash of ``doc_id``, and whether each is good.
    Of a text beyond ``most_bytes`` the beginning is learned.  This bounds what the driver holds.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with anything else don't count).
    """
    drawn = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(most_rows)
    )
    piece = F.when(F.octet_length("text") > most_bytes, F.substring("text", 1, most_bytes // 4)).otherwise(F.col("text"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", piece.alias("text"))
    rows = texts.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "good").toPandas()
    return rows["text"].tolist(), rows["good"].to_numpy(np.float32)


def train(docs: DataFrame, labels: DataFrame, **bounds: int) -> ByteConvNet:
    """The network fitted on a bounded sample of the labelled texts.  Without labelled texts it
    is untrained, and every score lies near one half."""
    return fit(*training_rows(docs, labels, **bounds))


def score_quality(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.  Null and
    empty texts get the score of an empty chunk."""
    return with_results(docs, "doc_id", "text", {"score": "double"}, lambda texts: [net.scores(*text_bytes(texts))])


def keep_good(docs: DataFrame, net: ByteConvNet, least: float) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns.  A network that has
    not seen both good and bad texts can't tell them apart, and all rows stay."""
    if not net.learned:
        return docs
    return kept_rows(docs, "text", lambda texts: net.scores(*text_bytes(texts)) >= least)
