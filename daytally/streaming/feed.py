"""Reconciling each day as its file lands.

Three streams feed one stateful aggregation keyed by business day: the landing
listing (is the day's file listed, does it have a header), the rows of landed files
(settled sums and invalid rows) and the processed-table loads (table sums).  They
are unioned into one event shape and summed per day, so a late file or a late
table row simply updates its day; every batch upserts the changed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.operators.totals import summary_columns
from daytally.sinks.results import ResultsTable
from daytally.sources.feed import listed_days, settled_rows, typed_feed
from daytally.spec import DEFAULT_SPEC, ReconSpec


def day_events(listing: DataFrame, feed_rows: DataFrame, table_rows: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """One event shape for the three inputs: ``business_date``, listing flags and the
    exact measures of each side."""
    dec = spec.input_type
    none_dec = F.lit(None).cast(dec)

    def shape(df, listed, header, src, invalid, tbl, tbl_row):
        return df.select(
            "business_date",
            listed.cast("int").alias("listed"),
            header.cast("int").alias("has_header"),
            *[c.cast(dec).alias(f"src_{m.name}") for m, c in zip(spec.measures, src)],
            invalid.cast("long").alias("src_invalid"),
            *[c.cast(dec).alias(f"tbl_{m.name}") for m, c in zip(spec.measures, tbl)],
            tbl_row.cast("long").alias("tbl_rows"),
        )

    files = listed_days(listing, spec)
    lst = shape(files, F.lit(1), F.col("header").isNotNull(), [none_dec] * len(spec.measures), F.lit(None), [none_dec] * len(spec.measures), F.lit(None))
    settled = settled_rows(typed_feed(feed_rows, spec), spec)
    src = shape(
        settled, F.lit(None), F.lit(None), [F.col(m.feed_column) for m in spec.measures], F.col("invalid"),
        [none_dec] * len(spec.measures), F.lit(None),
    )
    tbl_in = table_rows.withColumn("business_date", F.to_date(F.col(spec.table_date_column))).where(
        F.col("business_date").isNotNull()
    )
    tbl = shape(
        tbl_in, F.lit(None), F.lit(None), [none_dec] * len(spec.measures), F.lit(None),
        [F.col(m.table_column) for m in spec.measures], F.lit(1),
    )
    return lst.unionByName(src).unionByName(tbl)


def streaming_day_results(events: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-day verdict rows from the event stream, for days in scope (a listed day
    file or table rows)."""
    agg = events.groupBy("business_date").agg(
        F.max("listed").alias("listed"),
        F.max("has_header").alias("has_header"),
        *[F.sum(f"src_{m.name}").alias(f"src_{m.name}") for m in spec.measures],
        F.sum("src_invalid").alias("src_invalid"),
        *[F.sum(f"tbl_{m.name}").alias(f"tbl_{m.name}") for m in spec.measures],
        F.sum("tbl_rows").alias("tbl_rows"),
    )
    in_scope = (F.coalesce(F.col("listed"), F.lit(0)) == 1) | (F.coalesce(F.col("tbl_rows"), F.lit(0)) > 0)
    available = F.coalesce(F.col("has_header"), F.lit(0)) == 1
    return agg.where(in_scope).select(*summary_columns(available, spec))


def start_feed_reconciliation(
    listing: DataFrame,
    feed_rows: DataFrame,
    table_rows: DataFrame,
    results_path: str,
    checkpoint_path: str,
    spec: ReconSpec = DEFAULT_SPEC,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; each batch upserts the days it changed into the results table."""
    results = ResultsTable(listing.sparkSession, results_path)
    writer = (
        streaming_day_results(day_events(listing, feed_rows, table_rows, spec), spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _batch_id: results.upsert(batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
