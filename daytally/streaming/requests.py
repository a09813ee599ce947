"""Answering reconciliation requests as they are logged.

The log is delivered at least once, so a request can come twice, possibly weeks apart, and a
request can arrive late.  Every batch therefore drops the requests that earlier batches have
answered, by looking them up among the stored answers.  A batch is written to a folder named
after its number, and a replayed batch looks only at the batches before it and writes its folder
anew.  So each request is answered exactly once, whenever it arrives and wherever a run stops.

A day's report can be long and many requests can ask for it.  Each batch therefore stores its
reports once per day, in a folder beside the answers, and :func:`read_answers` puts them together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.render import not_arrived_report
from daytally.plans.requests import requested_days


def answer_batch(requests: DataFrame, answers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Verdict and variances for the requests of a batch that are not among the ``stored`` answers."""
    new = requested_days(requests)
    if stored is not None:
        new = new.join(stored.select("request_id"), "request_id", "left_anti")
    # The calendar bounds the days, so every task can have their verdicts.
    verdicts = F.broadcast(answers.select("business_date", "status", "volume_variance", "revenue_variance"))
    return new.join(verdicts, "business_date", "left").select(
        "request_id",
        "asked_at",
        "business_date",
        F.coalesce(F.col("status"), F.lit("error")).alias("status"),
        "volume_variance",
        "revenue_variance",
    )


def _reports_path(output_path: str) -> str:
    return f"{output_path.rstrip('/')}-reports"


def read_answers(spark: SparkSession, output_path: str) -> DataFrame:
    """The answers stored at ``output_path``, each with its day's report as it was when the request was answered."""
    answered = spark.read.parquet(output_path)
    reports = spark.read.schema("business_date date, report string").parquet(_reports_path(output_path))
    # Requests without a day have no report to look up, and as one NULL key would meet in one task.
    dated = answered.where("business_date IS NOT NULL").join(reports, ["batch_id", "business_date"], "left")
    undated = answered.where("business_date IS NULL").withColumn("report", F.lit(None).cast("string"))
    return dated.unionByName(undated).select(
        "request_id",
        "asked_at",
        "business_date",
        "status",
        "volume_variance",
        "revenue_variance",
        F.coalesce(F.col("report"), not_arrived_report()).alias("report"),
    )


def start_request_answers(
    requests: DataFrame,
    answers: Callable[[], DataFrame],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start answering a stream of logged requests into ``output_path``, to be read with :func:`read_answers`.

    ``answers`` is called for every batch and returns the day answers as they stand then, for
    example by reading a results table that another job keeps current.
    """
    spark = requests.sparkSession

    def earlier(batch_id: int) -> DataFrame | None:
        try:
            return spark.read.parquet(output_path).where(F.col("batch_id") < batch_id)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def write(batch: DataFrame, batch_id: int) -> None:
        days = answers()
        rows = answer_batch(batch, days, earlier(batch_id) if batch_id else None).persist()
        try:
            # The reports come first, so that no answer is ever without its own.
            reports = days.select("business_date", "report").join(rows.select("business_date"), "business_date", "left_semi")
            reports.write.mode("overwrite").parquet(f"{_reports_path(output_path)}/batch_id={batch_id}")
            rows.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = requests.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
