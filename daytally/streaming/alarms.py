"""Alarms for source files that are overdue, raised while the landing folder is watched.

The clock is the latest landing time seen, of any file.  Each batch adds what landed to a small
table of arrivals and brings the alarms up to date from it: one for each day whose deadline has passed
on the clock before its file arrived, closed once the file is there.  All of this gives the same when
a batch is repeated after a stop, so a day never has two alarms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.sinks.results import ResultsTable
from daytally.sources.feed import listed_days
from daytally.spec import DEFAULT_SPEC, ReconSpec

ARRIVALS = "business_date date, landed_at timestamp"


def arrivals_of(listing: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """When each day's file landed, and, without a day, when anything last did."""
    days = listed_days(listing, spec).where("available").groupBy("business_date").agg(F.min("landed_at").alias("landed_at"))
    last = listing.agg(F.max("landed_at").alias("landed_at")).where("landed_at IS NOT NULL")
    return days.unionByName(last.select(F.lit(None).cast("date").alias("business_date"), "landed_at"))


def alarms(arrivals: DataFrame, first: dt.date, last: dt.date, due_hour: int = 6) -> DataFrame:
    """The days from ``first`` to ``last`` whose file was not there when due, at ``due_hour`` UTC on the
    day after: ``business_date, due_at, closed_at`` (NULL while it is missing).  A file that lands at the
    very moment is in time."""
    spark = arrivals.sparkSession
    expected = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("business_date"))
    micros = (F.unix_date("business_date").cast("long") + 1) * 86_400_000_000 + due_hour * 3_600_000_000
    landed = arrivals.where("business_date IS NOT NULL").groupBy("business_date").agg(F.min("landed_at").alias("closed_at"))
    now = arrivals.agg(F.max("landed_at")).first()[0]
    days = expected.select("business_date", F.timestamp_micros(micros).alias("due_at")).join(landed, "business_date", "left")
    late = F.col("closed_at").isNull() | (F.col("closed_at") > F.col("due_at"))
    return days.where(late & (F.col("due_at") <= F.lit(now).cast("timestamp")))


def start_overdue_alarms(
    listing: DataFrame,
    results_path: str,
    checkpoint_path: str,
    first: dt.date,
    last: dt.date,
    due_hour: int = 6,
    spec: ReconSpec = DEFAULT_SPEC,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Watch the stream ``listing`` of landed files (``file_name, landed_at, header``) and keep the alarms
    at ``results_path`` up to date."""
    spark = listing.sparkSession
    results, seen = ResultsTable(spark, results_path), f"{results_path.rstrip('/')}/arrivals"

    def update(batch: DataFrame, _batch_id: int) -> None:
        arrivals_of(batch, spec).coalesce(1).write.mode("append").parquet(seen)
        results.upsert(alarms(spark.read.schema(ARRIVALS).parquet(seen), first, last, due_hour))

    writer = listing.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
