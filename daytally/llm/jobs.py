"""The corpus operators applied to the tables ``documents``, ``labels`` and ``embeddings`` of a
folder, each with the parameters used in production."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import language, quality
from daytally.llm.byte_pairs import check_round_trip
from daytally.llm.collocations import collocations
from daytally.llm.fingerprints import fingerprints, likeness, written
from daytally.llm.merkle import audit, row_digest
from daytally.llm.near_duplicates import near_duplicates
from daytally.llm.numbering import numbered
from daytally.llm.packing import pack
from daytally.llm.private_data import find_private_data, learn
from daytally.llm.repeated_passages import remove_repeated
from daytally.llm.sharding import layout, shard_of, with_region
from daytally.llm.token_counts import count_tokens
from daytally.llm.top_k import top_products, usable
from daytally.operators.lineage import checkpoint_root, materialize

GOOD = 0.7


def remainder(divisor: int) -> Column:
    """A stable split of documents by a checksum of their number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from a network that has learned from three quarters of
    the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = remainder(4) == 2
    net = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    scores = quality.score_quality(docs, net)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from samples of two thirds of the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = remainder(3) == 1
    found = language.detect_language(docs, language.sample_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = near_duplicates(docs, words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder of tokenizers that every Python process is told of."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, root: str, most: int = 4096) -> DataFrame:
    """Every document's token count and whether it exceeds ``most``.  The cache is a new one, so
    that all texts are encoded; a scheduled run names a lasting folder instead."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), f"{checkpoint_root(docs)}/token-counts-{uuid4()}")
    return counts.withColumn("over_limit", F.col("n_tokens") > most)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data and secrets in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_private_data(docs, learn(docs))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 24, its place there, and its shard once another region with
    one shard is added."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text, tree = F.coalesce(F.col("text"), F.lit("")), layout(24)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_region(tree)).alias("grown_shard"),
    )
    placed = numbered(materialize(rows), ["doc_id"], "slot", within="shard")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def compare_edits(docs: DataFrame) -> DataFrame:
    """The fingerprint of every text beside that of an edited version, whose last quarter is
    replaced by the beginning of the next document, and how alike they are.  ``docs`` has ``text``,
    which is never null, and ``doc_id``, which is never null or repeated."""
    sizes = materialize(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")))
    order = materialize(numbered(sizes, ["doc_id"], "place"))
    count = order.count()
    following = order.select(F.pmod(F.col("place") - 1, F.lit(max(count, 1))).alias("place"), F.col("doc_id").alias("next_id"))
    links = materialize(order.join(following, "place").select("doc_id", "n_chars", "next_id", F.floor(F.col("n_chars") / 4).alias("cut")))

    heads = docs.join(links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "cut"), "doc_id")
    heads = heads.select(F.col("before").alias("doc_id"), F.expr("substring(text, 1, int(cut))").alias("head"))
    edited = F.concat(F.expr("substring(text, 1, int(n_chars - cut))"), "head")
    both = docs.join(links, "doc_id").join(heads, "doc_id").select("doc_id", "next_id", "n_chars", "text", edited.alias("edited"))

    versions = both.select("doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    samples = fingerprints(versions, ["doc_id", "version"], "text")
    sides = [F.any_value(F.when(F.col("version") == k, F.col("samples")), True).alias(c) for k, c in enumerate(("own", "changed"))]
    # Digests and samples come from one plan, which shuffles the texts once for both.
    rows = both.select("doc_id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    rows = materialize(rows.join(samples.groupBy("doc_id").agg(*sides), "doc_id", "left"))
    rows = rows.join(rows.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next")), "next_id", "left")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how like those of its edited text and of the next
    document it is.  Rows that repeat both ``doc_id`` and text are one document.  Different texts with
    one ``doc_id``, or without any, are documents of their own, in the order of their digests."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("held")).where("held > 1 or doc_id is null").isEmpty():
        return compare_edits(docs)
    told = docs.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    places = materialize(numbered(told.select("doc_id", "digest").distinct(), ["doc_id", "digest"], "place")).alias("p")
    same = F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.digest") == F.col("p.digest"))
    texts = told.alias("t").join(places, same).select(F.col("place").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    found = compare_edits(materialize(texts)).withColumnRenamed("doc_id", "place")
    return found.join(places.select("doc_id", "place"), "place").select("doc_id", *[c for c in found.columns if c != "place"])


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in whole
    numbers of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's byte-level tokens and what they decode to, as digests."""
    return check_round_trip(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def tamper_check(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, checked against a copy in which a
    fifth of the texts have lost their capitals."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def digest(text: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    kept = digest(F.col("text"))
    found = F.when(remainder(5) == 0, digest(lower)).otherwise(kept)
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("name"), kept.alias("digest"), found.alias("found"))
    return audit(rows).withColumnRenamed("name", "doc_id")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur more than once are removed."""
    return remove_repeated(spark.read.parquet(f"{root}/documents.parquet"))
