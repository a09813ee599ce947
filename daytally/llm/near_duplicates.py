"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes the set of its word shingles, and the set a row of minima under
   ``BANDS * ROWS`` hash functions.  The whole minima of a band make one bucket key; of each
   minimum, four low bits are kept and packed into a signature.
2. Equal sets form one class, and only its first document goes on.
3. Sets that share a bucket are candidates.  Counting equal bits of their signatures, corrected
   for chance, estimates their similarity and drops the clearly different ones.  So does a
   parity map, in which each shingle flips one bit: two sets differ in as many shingles as
   their maps differ in bits, or more.  The others are confirmed on the full sets.
4. In a bucket, first each set is compared with the most central one, which lies in the fullest
   buckets.  That joins large groups of copies in linear time.  What is left outside the
   bucket's largest component is then compared with the whole bucket.

Two sets with a similarity of 0.8 share no bucket once in 300,000 times; pairs above it, and
groups held together by several links, are lost less often still.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.numbering import numbered
from daytally.llm.shingles import mix, shingle_sets
from daytally.llm.texts import text_bytes, with_results
from daytally.operators.graph import connected_components
from daytally.operators.lineage import materialize

BANDS, ROWS, BITS = 24, 4, 4
HASHES = BANDS * ROWS
PACKED = HASHES * BITS // 64
PARITY = 1024
#: From a generator of their own, so that they are the same in every worker, whatever it imported before.
FACTORS = np.random.default_rng(20240302).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
#: Five standard deviations of the estimate at the least similarity
MARGIN = 0.21
MARKS = 1 << 17


def signatures(texts: pa.Array, words: int) -> list[pa.Array]:
    """For each text: the size of its shingle set, a 128-bit digest of the set, its bucket keys,
    its packed signature and its parity map.  The last three are empty for an empty set."""
    sets = shingle_sets(*text_bytes(texts), words)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    digest, keys, packed = np.zeros((len(sets), 2), np.uint64), np.zeros((len(full), BANDS), np.uint64), np.zeros((len(full), PACKED), np.uint64)
    if len(full):
        values = np.concatenate([sets[i] for i in full])
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        digest[full, 0] = np.add.reduceat(mix(values), starts)
        digest[full, 1] = np.add.reduceat(mix(values ^ FACTORS[0]), starts)
        for k, factor in enumerate(FACTORS):
            least = mix(np.minimum.reduceat(values * factor, starts))
            keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k))
            packed[:, k * BITS // 64] |= (least & np.uint64(2**BITS - 1)) << np.uint64(k * BITS % 64)
    parity = np.zeros((len(full), PARITY), np.uint8)
    for row, i in enumerate(full):
        parity[row] = np.bincount((sets[i] >> np.uint64(20)).astype(np.int64) % PARITY, minlength=PARITY) & 1
    maps = np.packbits(parity, axis=1).view(np.uint64)
    lists = np.concatenate([[0], np.cumsum(sizes > 0)]).astype(np.int32)
    rows = [pa.ListArray.from_arrays(lists * x.shape[1], x.ravel().view(np.int64)) for x in (keys, packed, maps)]
    return [pa.array(sizes), pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)), *rows]


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed signatures: the share of equal minima, where
    unequal ones look equal once in ``2 ** BITS`` times."""
    different = F.lit(0)
    for k in range(PACKED):
        x = a[k].bitwiseXOR(b[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different = different + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return 1 - different / F.lit(HASHES * (1 - 2.0**-BITS))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sets of the rows ``a`` and ``b`` of a join can be similar enough: neither the
    parity maps nor the estimate tell them apart."""
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY // 64)])
    close = differ * (100 + percent) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return close & (estimate(F.col(f"{a}.packed"), F.col(f"{b}.packed")) >= percent / 100 - MARGIN)


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``.  A broadcast map of ``MARKS`` words of 64
    bits, of the same size for any input, drops most others before their texts are shuffled."""

    def slot() -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(64 * MARKS))

    word, bit = F.shiftright(slot(), 6), F.expr("shiftleft(1L, int(pmod(xxhash64(id), 64L)))")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    likely = docs.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0)
    return likely.drop("word", "marks").join(ids, "id")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) of documents whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))

    def listed(texts: pa.Array) -> list:
        return [[x.tobytes() for x in shingle_sets(*text_bytes(texts), words)]]

    pairs = materialize(pairs)
    ids = materialize(pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct())
    texts = rows_with_ids(docs.select(F.col("doc_id").alias("id"), "text"), ids)
    sets = materialize(with_results(texts, "id", "text", {"shingles": "binary"}, listed).dropDuplicates(["id"]))
    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    both = pairs.join(left, "src").join(right, "dst").select("src", "dst", "a", "b")
    return materialize(both.mapInArrow(compare, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest ``doc_id`` that links lead
    to.  A document with fewer words has one shingle, of all of them; one without words (or with
    a null text) is linked with nothing.  Rows without a ``doc_id`` don't take part in links and
    have no ``component_id``.  Repeated rows are copies of each other.
    """
    kinds = {"n_shingles": "bigint", "digest": "bigint", "digest2": "bigint", "keys": "array<bigint>", "packed": "array<bigint>", "parity": "array<bigint>"}
    signed = materialize(with_results(docs, "doc_id", "text", kinds, lambda texts: signatures(texts, words)))
    one = ["digest", "digest2", "n_shingles"]
    classes = materialize(signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy(*one).agg(F.min("doc_id").alias("id")))
    firsts = signed.join(classes, [*[signed[c] == classes[c] for c in one], signed["doc_id"] == classes["id"]], "left_semi")
    firsts = materialize(firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "keys", "packed", "parity").dropDuplicates(["id"]))
    known = firsts.drop("keys")

    bucket = ["band", "key"]
    members = firsts.select("id", F.posexplode("keys").alias(*bucket))
    shared = materialize(members.groupBy(*bucket).agg(F.count("id").alias("held")).where("held > 1"))
    members = materialize(members.join(shared, bucket))
    central = members.groupBy("id").agg(F.sum("held").alias("weight"))
    centres = members.join(central, "id").groupBy(*bucket).agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    centres = materialize(centres.select(*bucket, (-F.col("top.col2")).alias("centre")))
    stars = members.join(centres, bucket).where("id != centre").select(F.least("id", "centre").alias("src"), F.greatest("id", "centre").alias("dst")).distinct()
    near = stars.join(known.alias("a"), F.col("src") == F.col("a.id")).join(known.alias("b"), (F.col("dst") == F.col("b.id")) & may_link("a", "b", percent))
    links = confirmed(near.select("src", "dst"), docs, words, percent)

    parts = connected_components(links).withColumnRenamed("node", "id")
    placed = materialize(members.join(parts, "id", "left").select(*bucket, "id", F.coalesce("component", "id").alias("part")))
    sizes = placed.groupBy(*bucket, "part").agg(F.count("id").alias("size")).groupBy(*bucket)
    mixed = materialize(sizes.agg(F.max_by("part", "size").alias("main"), F.count("part").alias("parts")).where("parts > 1"))
    inside = materialize(placed.join(mixed, bucket).join(known, "id").select(*bucket, "id", "part", "main", "n", "packed", "parity"))
    here = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in bucket]
    across = inside.where("part != main").alias("a").join(inside.alias("b"), [*here, F.col("a.part") != F.col("b.part"), may_link("a", "b", percent)])
    across = across.select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")).distinct()
    links = links.unionByName(confirmed(across, docs, words, percent))

    parts = connected_components(links).withColumnRenamed("node", "id")
    found = materialize(classes.join(parts, "id", "left").select(*one, F.coalesce("component", "id").alias("component_id")))
    return signed.join(found, one, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates: of each group the
    document with the smallest ``doc_id`` stays.  Rows that repeat both ``doc_id`` and text are one
    document; different texts with the same ``doc_id`` are documents of their own.  Rows without a
    ``doc_id`` all stay."""
    named, unnamed = docs.where(F.col("doc_id").isNotNull()), docs.where(F.col("doc_id").isNull())
    if named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("held")).where("held > 1").isEmpty():
        kept = near_duplicates(named, words, percent).where("doc_id = component_id").select("doc_id")
        return named.join(materialize(kept), "doc_id", "left_semi").unionByName(unnamed)

    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    texts = named.select("doc_id", digest.alias("digest"), "text")
    places = materialize(numbered(texts.select("doc_id", "digest").distinct(), ["doc_id", "digest"], "place"))
    placed = materialize(texts.join(places, ["doc_id", "digest"]).select(F.col("place").alias("doc_id"), "text"))
    kept = near_duplicates(placed, words, percent).where("doc_id = component_id").select(F.col("doc_id").alias("place")).distinct()
    kept = materialize(places.join(kept, "place").select(F.col("doc_id").alias("kept id"), F.col("digest").alias("kept digest")))
    stay = named.join(kept, (F.col("doc_id") == F.col("kept id")) & (digest == F.col("kept digest")), "left_semi")
    return stay.dropDuplicates(["doc_id", "text"]).unionByName(unnamed)
