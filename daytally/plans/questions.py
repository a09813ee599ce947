"""Answers to questions in free wording, which may ask about several days."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import utc_date
from daytally.functions.questions import named_days
from daytally.operators.lineage import materialize
from daytally.operators.reconcile import Reconciliation
from daytally.sinks.results import StoredRuns, scratch_folder
from daytally.sources.tables import SourceTables
from daytally.spec import DEFAULT_SPEC, ReconSpec


def asked_days(questions: DataFrame) -> DataFrame:
    """``question_id, business_date`` for each day that a question names, or one row without a day.  The
    log may hold a question more than once."""
    once = questions.dropDuplicates(["question_id"]).select("question_id", "question", utc_date("asked_at").alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = [named_days(q, d) or [None] for q, d in zip(batch.column("question").to_pylist(), batch.column("asked").to_pylist(), strict=True)]
            ids = [i for i, found in zip(batch.column("question_id").to_pylist(), days, strict=True) for _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([d for found in days for d in found], pa.date32())], ["question_id", "business_date"])

    return once.mapInArrow(read, "question_id bigint, business_date date")


def written_answers(answers: DataFrame) -> DataFrame:
    """One Markdown answer for each question, with a line for each of its days."""
    figures = F.format_string("mismatch, volume off by %s and revenue by %s", F.col("volume_variance").cast("string"), F.col("revenue_variance").cast("string"))
    result = F.when(F.col("status") == "match", "all settled sales match").when(F.col("status") == "mismatch", figures).otherwise("no source file, so nothing was compared")
    line = F.when(F.col("business_date").isNotNull(), F.concat(F.lit("- **"), F.col("business_date").cast("string"), F.lit("**: "), result))
    lines = F.array_join(F.array_sort(F.collect_list(line)), "\n")
    return answers.groupBy("question_id").agg(F.when(lines == "", "The question names no day.").otherwise(lines).alias("answer"))


def answer_free_questions(spark: SparkSession, root: str, answers_path: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per question and day that it names, the day's status and variances.

    Each distinct day is reconciled once, however many questions ask about it.  The written answers, one
    for each question, become the content of the table at ``answers_path`` (a new scratch folder by
    default).
    """
    t = SourceTables.from_folder(spark, root)
    asked = materialize(asked_days(t.read("chat_questions")))
    days = asked.select("business_date").where("business_date IS NOT NULL").distinct()
    results = Reconciliation(t.sales_feed, t.feed_files, t.settled_data, spec, days).summary
    rows = asked.join(results, "business_date", "left").select(
        "question_id", "business_date", F.coalesce("status", F.lit("error")).alias("status"), "volume_variance", "revenue_variance"
    )
    rows = materialize(rows)
    StoredRuns(spark, answers_path or scratch_folder(spark, "answers")).replace(written_answers(rows))
    return rows
