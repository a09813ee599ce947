"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern into words, and each word, as bytes, is folded by merging the pair
whose union has the lowest rank until no pair has one.  Texts repeat their words, so a worker
encodes each distinct word once and looks it up from then on.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from daytally.llm.texts import with_results

#: Contractions, words, numbers and other signs, each with the space before it; white space
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers before it starts anew, which bounds its memory.
REMEMBERED = 500_000


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word.  Of equal ranks the leftmost merges first.  The time is about
    proportional to the length, also for a word of many thousand bytes."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    queue = [(ranks[word[a : a + 2]], a, a + 1, a + 2) for a in range(size - 1) if word[a : a + 2] in ranks]
    heapify(queue)
    while queue:
        _, start, middle, stop = heappop(queue)
        if end[start] != middle or end[middle] != stop:
            continue
        end[start], end[middle], before[stop] = stop, 0, start
        left = before[start]
        for a, b, c in ((left, start, stop), (start, stop, end[stop] if stop < size else 0)):
            if a >= 0 and c > b and (rank := ranks.get(word[a:c])) is not None:
                heappush(queue, (rank, a, b, c))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class ByteTokenizer:
    """Encodes and decodes with the ranks in the file at ``path``: on each line the base64 of a
    token's bytes and its rank, which is its id."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        lines = Path(path).read_bytes().splitlines()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        ids = self.known[word] = merged(word.encode(), self.ranks)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text, without special tokens; a null counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        return list(chain.from_iterable([known.get(w) or self.word(w) for w in self.split.findall(text or "")]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The worker's tokenizer for the file at ``path``."""
    return ByteTokenizer(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` for every row of ``docs``; ``ranks`` is the file of ranks."""
    return with_results(docs, "doc_id", "text", {"ids": "array<int>"}, lambda texts: [pa.array([byte_tokenizer(ranks).encode(t) for t in texts.to_pylist()], pa.list_(pa.int32()))])


def check_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, the number of ids, and the SHA-256 digests of the
    ids (decimal, joined by commas) and of the bytes that they decode to.  The ids stay in the
    task that made them."""

    def work(texts: pa.Array) -> list:
        tokenizer, rows = byte_tokenizer(ranks), []
        for text in texts.to_pylist():
            ids = tokenizer.encode(text)
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(tokenizer.decode(ids)).hexdigest()))
        return [list(column) for column in zip(*rows, strict=True)] or [[]] * 3

    return with_results(docs, "doc_id", "text", {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, work)
