"""Per-day totals of the processed table, maintained from its stream of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.measures import round_measure, zero_if_empty
from daytally.sinks.results import ResultsTable
from daytally.spec import DEFAULT_SPEC, ReconSpec


def table_load_totals(loads: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Running totals per settlement day of a (streaming) table of loaded rows.

    The state keeps exact sums; rounding happens on output, so a row loaded weeks
    late updates its day exactly as if it had come on time.
    """
    dated = loads.withColumn("_day", F.to_date(F.col(spec.table_date_column))).where(F.col("_day").isNotNull())
    agg = dated.groupBy("_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m.table_column).alias(f"tbl_{m.name}") for m in spec.measures],
        F.max(spec.table_loaded_column).alias("last_loaded_at"),
    )
    return agg.select(
        F.col("_day").alias(spec.table_date_column),
        F.col("row_count").cast("long"),
        *[round_measure(zero_if_empty(f"tbl_{m.name}", spec), spec).alias(f"table_{m.name}") for m in spec.measures],
        "last_loaded_at",
    )


def start_table_load_totals(
    loads: DataFrame,
    results_path: str,
    checkpoint_path: str,
    spec: ReconSpec = DEFAULT_SPEC,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; each batch upserts the days it changed into the results table."""
    spark = loads.sparkSession
    results = ResultsTable(spark, results_path, key=spec.table_date_column)
    writer = (
        table_load_totals(loads, spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _batch_id: results.upsert(batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
