"""Prepares the table ``documents`` for training: drops poor texts, texts without letters or
in unfamiliar scripts, and near duplicates, removes personal data, and packs the rest into sequences.

Each stage takes the Spark session, the rows that the stage before has kept, and the folder of
tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import language, private_data, quality
from daytally.llm.jobs import GOOD, tokenizer_file
from daytally.llm.near_duplicates import one_of_each
from daytally.llm.packing import pack
from daytally.operators.lineage import checkpoint_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts that a network trained on the table ``labels`` scores as good; all texts, if
    the labels don't show both good and bad ones."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{root}/labels.parquet")), GOOD)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts that have letters and a familiar script; all with letters, if no row has a
    ``lang`` to learn from."""
    return language.keep_known_languages(docs, language.sample_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def remove_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count characters anew."""
    clean = private_data.redact(docs, private_data.learn(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order.  Each result is written to the shared checkpoint folder and read again,
    so a later stage never repeats an earlier one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(docs)}/corpus-{uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
