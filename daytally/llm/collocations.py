"""Phrases whose words occur together far more often than apart, for each language.

All phrases of two to four words are counted by sorting pointers to suffixes: the word at which
a phrase may begin and the three after it.  Pointers are routed by their leading words, so that
those of one phrase meet in one task.  There a multikey quicksort orders them by one word after
the other; the pointers that are equal so far form a partition, its size is the count of the
phrase, and partitions that are too small are abandoned before the next word is looked at.

A common word alone would bring too many pointers together.  Pointers are therefore routed by
all words up to the first that isn't common, and the parts of counts of phrases made of common
words alone are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.rolling import span_hashes
from daytally.llm.shingles import BYTE, mix
from daytally.llm.texts import blocks, text_bytes
from daytally.operators.lineage import materialize

DEPTH = 4
BLOCK_BYTES = 4 << 20
#: Suffix pointers that one task sorts at a time, and the count from which a word is common.
BUCKET, COMMON = 1 << 20, 1 << 18
#: Bits of a filter of words; a filter's size doesn't depend on the data.
FILTER_BITS = 1 << 25
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: 1: parts words; 2: ends a piece, which no phrase crosses.
PARTS = np.zeros(256, np.uint8)
PARTS[[0x20, 0x09]] = 1
PARTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
WORDS = [f"w{k}" for k in range(DEPTH)]


def split_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of ``text`` and ``lang``: their numbers, which are hashes of word and
    language and never 0; whether the next word is in the same piece; the row; start and end."""
    data, offsets = text_bytes(batch.column("text"))
    part = PARTS[data]
    inside = np.concatenate([[False], part == 0, [False]])
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | borders))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | borders))
    row = np.searchsorted(offsets, starts, side="right") - 1
    pieces = np.concatenate([[0], np.cumsum(part == 2)])
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (row[1:] == row[:-1]) & (pieces[starts[1:]] == pieces[ends[:-1]])
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "big") for x in langs.dictionary.to_pylist()], np.uint64)
    numbers = span_hashes(BYTE[data], starts, ends)
    if len(starts):
        numbers = np.maximum(mix(numbers ^ seeds[langs.indices.to_numpy()[row]]), np.uint64(1))
    return numbers, joined, row, starts, ends


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their number and count."""
    for batch in blocks(batches, "text", BLOCK_BYTES):
        numbers, _, row, starts, ends = split_words(batch)
        found, first, counts = np.unique(numbers, return_index=True, return_counts=True)
        lower = LOWER[text_bytes(batch.column("text"))[0]].tobytes()
        words = pa.array([lower[a:b] for a, b in zip(starts[first], ends[first], strict=True)], pa.binary()).cast(pa.string())
        columns = [batch.column("lang").take(pa.array(row[first])), words, pa.array(found.view(np.int64)), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "number", "f"])


def word_filter(numbers: DataFrame) -> np.ndarray:
    """A set of word numbers in bits, which may hold others too."""
    bit = F.col("number").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    groups = numbers.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in groups.collect():
        bits[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def within(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    at = (numbers & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def route(words: list[np.ndarray], common: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each suffix, from its words up to the first that isn't common."""
    key, going = words[0].copy(), within(common, words[0])
    for word in words[1:]:
        key = np.where(going, mix(key) ^ word, key)
        going &= within(common, word)
    return (mix(key) % np.uint64(buckets)).astype(np.int64)


def suffixes(numbers: np.ndarray, joined: np.ndarray, frequent: np.ndarray) -> list[np.ndarray]:
    """The words of each suffix that begins with two frequent ones, up to the end of the piece or
    the first infrequent word; 0 beyond."""
    alive = within(frequent, numbers)
    words, going = [numbers], alive
    for k in range(1, DEPTH):
        going = going & np.append(joined[k - 1 :], np.zeros(min(k - 1, len(joined)), bool)) & np.append(alive[k:], np.zeros(min(k, len(alive)), bool))
        after = np.append(numbers[k:], np.zeros(min(k, len(numbers)), np.uint64))
        words.append(np.where(going, after, np.uint64(0)))
    kept = alive & (words[1] != 0)
    return [w[kept] for w in words]


def merged(words: list[np.ndarray], counts: np.ndarray, first: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Equal suffixes as one with their count, in order of ``first`` and the words."""
    first = np.zeros(len(counts), np.int64) if first is None else first
    order = np.lexsort([*reversed(words), first])
    words, first = [w[order] for w in words], first[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in [first, *words]], axis=0)
    heads = np.flatnonzero(new)
    return [w[heads] for w in words], np.add.reduceat(counts[order], heads) if len(heads) else counts, first[heads]


def sorted_counts(words: list[np.ndarray], counts: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Multikey quicksort of a bucket's suffixes.  For each depth from two words on: the phrases,
    one array for each of their words, and their counts.  A count below ``least`` ends a partition
    unless more of it may lie in other buckets."""
    group, open_ended = np.zeros(len(counts), np.int64), np.ones(len(counts), bool)
    for depth in range(DEPTH):
        alive = words[depth] != 0
        words, counts, group, open_ended = [w[alive] for w in words], counts[alive], group[alive], open_ended[alive]
        if not len(counts):
            return
        order = np.lexsort([words[depth], group])
        words, counts, group, open_ended = [w[order] for w in words], counts[order], group[order], open_ended[order]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (words[depth][1:] != words[depth][:-1])
        heads = np.flatnonzero(new)
        sizes = np.add.reduceat(counts, heads)
        open_ended &= within(common, words[depth])
        kept = (sizes >= least) | open_ended[heads]
        if depth:
            yield [w[heads[kept]] for w in words[: depth + 1]], sizes[kept]
        group = np.cumsum(new) - 1
        alive = kept[group]
        words, counts, group, open_ended = [w[alive] for w in words], counts[alive], group[alive], open_ended[alive]


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``ids`` (word numbers) and ``f`` of every phrase of two to four words that occurs at least
    ``least`` times."""
    total = words.agg(F.sum("f")).first()[0] or 0
    buckets = 1 + total // BUCKET
    frequent, common = (word_filter(words.where(F.col("f") >= n)) for n in (least, COMMON))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            found = suffixes(*split_words(batch)[:2], frequent)
            if not len(found[0]):
                continue
            found, counts, bucket = merged(found, np.ones(len(found[0]), np.int64), route(found, common, buckets))
            heads = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(heads[1:], len(bucket))
            packed = [pa.compress(np.concatenate([*[w[a:b] for w in found], counts[a:b].view(np.uint64)]).tobytes(), "zstd", asbytes=True) for a, b in zip(heads, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[heads]), pa.array(ends - heads), pa.array(packed, pa.binary())], ["bucket", "size", "packed"])

    def sort(table: pa.Table) -> pa.Table:
        parts = [
            np.frombuffer(pa.decompress(p, n * 8 * (DEPTH + 1), "zstd", asbytes=True), np.uint64).reshape(DEPTH + 1, n)
            for p, n in zip(table["packed"].to_pylist(), table["size"].to_pylist(), strict=True)
        ]
        *found, counts = np.concatenate(parts, axis=1)
        ids, sizes = [], []
        for phrase, count in sorted_counts(found, counts.view(np.int64), common, least):
            ids += np.stack(phrase, axis=1).view(np.int64).tolist()
            sizes += count.tolist()
        return pa.table([pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.int64())], ["ids", "f"])

    sent = docs.mapInArrow(send, "bucket bigint, size bigint, packed binary")
    parts = sent.groupBy("bucket").applyInArrow(sort, "ids array<bigint>, f bigint")
    return parts.groupBy("ids").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def part(ids: Column | str, start: Column | int, length: Column | int) -> Column:
    return F.slice(ids, start, length)


def cut_scores(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the two parts at their weakest cut and its
    ``score``: two million times the phrase's count over the sum of both, rounded down."""
    counts = phrases.unionByName(words.select(F.array("number").alias("ids"), "f"))
    size, k = F.size("ids"), F.col("k")
    cuts = phrases.select("ids", "f", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("ids", "f", "k", part("ids", F.lit(1), k).alias("first"), part("ids", k + 1, size - k).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(side), F.col("f").alias(name)), side)
    score = F.expr("CAST(f AS decimal(20, 0)) * 2000000 div (CAST(l AS decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("ids", "f").agg(weakest).select("ids", "f", "cut.l", "cut.r", "cut.score")


def without_fragments(scored: DataFrame, phrases: DataFrame, share: int = 80) -> DataFrame:
    """Drop phrases that lie inside a longer one which has at least ``share`` percent of their count."""
    size = F.size("ids")
    lengths = F.sequence(F.lit(2), size - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("ids"), F.col("f").alias("longer")).groupBy("ids").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, "ids", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * share))
    return kept.drop("longer")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words that occur at least
    ``least`` times: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its
    parts at the weakest cut), ``n`` (all words of the language) and ``score``.

    A to Z count as lower case.  Words are parted by spaces and tabs, and no phrase crosses a
    punctuation mark or line break.  A null or empty text has no words, and a null language counts
    as ``und``.  Ties go to the more frequent phrase, then to the smaller text.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    found = texts.mapInArrow(count_words, "lang string, word string, number bigint, f bigint")
    words = materialize(found.groupBy("lang", "word", "number").agg(F.sum("f").alias("f")))
    phrases = materialize(count_phrases(texts, words, least))
    frequent = words.where(F.col("f") >= least)
    scored = without_fragments(cut_scores(phrases, frequent), phrases)

    spelled = scored.select("*", F.posexplode("ids").alias("place", "number")).join(frequent.select("number", "lang", "word"), "number")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ")
    named = spelled.groupBy("ids", "lang", F.col("f").alias("a"), "l", "r", "score").agg(text.alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
