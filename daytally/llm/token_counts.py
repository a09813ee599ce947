"""Token counts of documents with a cache that is shared by runs.

A count depends only on the text and the tokenizer.  The cache holds it under the digests of
both, so a text is encoded once however often it is copied and however many runs see it, and a
new tokenizer version never finds the counts of an old one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.texts import blocks
from daytally.operators.lineage import materialize

CACHE = "content binary, tokenizer string, n_tokens bigint"


@lru_cache(maxsize=1)
def piece_tokenizer(path: str):
    """The worker's ``sentencepiece`` processor for the model at ``path``."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def stored_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The cache's rows; none if nothing has been stored yet."""
    try:
        return spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, model: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    ``model`` is a ``sentencepiece`` file, and ``cache`` a folder in shared storage to which the
    counts of new texts are appended.  A null text counts as empty.  If a run stops half-way, its
    rows are not in the cache, and the next run encodes their texts again.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(model).read_bytes()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    keyed = materialize(rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "content"))

    def known() -> DataFrame:
        return stored_counts(spark, cache).where(F.col("tokenizer") == version)

    firsts = keyed.groupBy("content").agg(F.min("doc_id").alias("first"))
    missing = materialize(firsts.join(known(), "content", "left_anti"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_tokenizer(model)
        for batch in blocks(batches, "text"):
            counts = [len(pieces.encode(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    same = (F.col("r.content") == F.col("m.content")) & F.col("doc_id").eqNullSafe(F.col("first"))
    fresh = rows.alias("r").join(missing.alias("m"), same, "left_semi").select("content", "text").mapInArrow(encode, "content binary, n_tokens bigint")
    fresh.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counts = materialize(known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")
