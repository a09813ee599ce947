"""Control totals.

Sums are exact decimal sums; rounding to two places half up happens once, on the
final total.  Day totals can be taken straight from rows (cheapest: only partial
aggregates are shuffled) or from exact per-key sums, which gives the same exact
values and lets a plan that needs both reuse one key-level shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import round_measure, variance, zero_if_empty
from daytally.spec import DEFAULT_SPEC, ReconSpec


def _source_aggs(spec: ReconSpec) -> list[Column]:
    return [
        *[F.sum(m.feed_column).alias(f"src_{m.name}") for m in spec.measures],
        F.count(F.lit(1)).alias("src_rows"),
        F.sum(F.col("invalid").cast("long")).alias("src_invalid"),
    ]


def _table_aggs(spec: ReconSpec) -> list[Column]:
    return [
        *[F.sum(m.table_column).alias(f"tbl_{m.name}") for m in spec.measures],
        F.count(F.lit(1)).alias("tbl_rows"),
    ]


def table_rows(table: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Processed-table rows with ``business_date`` (the settlement date, a timestamp
    read as its date) and a non-NULL date; there is no status filter on this side."""
    return table.withColumn("business_date", F.to_date(F.col(spec.table_date_column))).where(
        F.col("business_date").isNotNull()
    )


def filter_period(table: DataFrame, dates, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Table rows of the requested days; ``dates`` is a list of dates or a DataFrame
    with ``business_date`` (then a semi-join, broadcast when the day list is small)."""
    col = F.to_date(F.col(spec.table_date_column))
    if isinstance(dates, DataFrame):
        keys = dates.select(F.col("business_date").alias("__day")).distinct()
        return table.join(keys, col == F.col("__day"), "left_semi")
    return table.where(col.isin(list(dates)))


def source_key_sums(settled: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact per-(day, key) sums of settled feed rows, with row and invalid-row counts."""
    return settled.groupBy("business_date", *spec.key_columns).agg(*_source_aggs(spec))


def table_key_sums(table: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact per-(day, key) sums of table rows, NULLs skipped (NULL when all are NULL)."""
    return table_rows(table, spec).groupBy("business_date", *spec.key_columns).agg(*_table_aggs(spec))


def source_day_sums(settled: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact per-day sums of settled feed rows."""
    return settled.groupBy("business_date").agg(*_source_aggs(spec))


def table_day_sums(table: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact per-day sums of table rows."""
    return table_rows(table, spec).groupBy("business_date").agg(*_table_aggs(spec))


def rounded_source(spec: ReconSpec = DEFAULT_SPEC) -> list[Column]:
    """Rounded source totals, never NULL."""
    return [round_measure(zero_if_empty(f"src_{m.name}", spec), spec).alias(f"source_{m.name}") for m in spec.measures]


def rounded_table(spec: ReconSpec = DEFAULT_SPEC, keep_null: bool = True) -> list[Column]:
    """Rounded table totals; NULL when every value was NULL unless ``keep_null`` is off."""
    out = []
    for m in spec.measures:
        c = F.col(f"tbl_{m.name}")
        c = c if keep_null else zero_if_empty(c, spec)
        out.append(round_measure(c, spec).alias(f"table_{m.name}"))
    return out


def day_scope(listed: DataFrame, table_days: DataFrame) -> DataFrame:
    """Days in scope: listed day files plus settlement dates of the table, with
    ``available`` (listed with a header) and ``landed_at``."""
    listed_part = listed.select("business_date", "available", "landed_at")
    table_part = table_days.select("business_date")
    return listed_part.join(table_part, "business_date", "full").select(
        "business_date",
        F.coalesce(F.col("available"), F.lit(False)).alias("available"),
        "landed_at",
    )


SUMMARY_COLUMNS = (
    "business_date",
    "status",
    "source_volume",
    "table_volume",
    "volume_variance",
    "source_revenue",
    "table_revenue",
    "revenue_variance",
    "invalid_rows",
)


def verdict(available: Column, source: list[Column], table: list[Column]) -> Column:
    """``error`` for an unavailable day, ``match`` when every rounded source total
    equals its table total, ``mismatch`` otherwise."""
    equal = F.lit(True)
    for s, t in zip(source, table):
        equal = equal & (s == t)
    return F.when(~available, "error").when(equal, "match").otherwise("mismatch")


def summary_columns(available, spec: ReconSpec = DEFAULT_SPEC) -> list[Column]:
    """Verdict, rounded totals, variances and invalid rows over exact day sums
    (``src_*``, ``tbl_*``, ``src_invalid``); on an unavailable day every number is
    NULL, as the day could not be read."""
    source = [round_measure(zero_if_empty(f"src_{m.name}", spec), spec) for m in spec.measures]
    table = [round_measure(zero_if_empty(f"tbl_{m.name}", spec), spec) for m in spec.measures]
    numbers = []
    for m, s, t in zip(spec.measures, source, table):
        numbers += [
            F.when(available, s).alias(f"source_{m.name}"),
            F.when(available, t).alias(f"table_{m.name}"),
            F.when(available, variance(s, t, spec)).alias(f"{m.name}_variance"),
        ]
    invalid = F.when(available, F.coalesce(F.col("src_invalid"), F.lit(0)).cast("long")).alias("invalid_rows")
    return [F.col("business_date"), verdict(available, source, table).alias("status"), *numbers, invalid]


def pair_totals(days: DataFrame, source_day: DataFrame, table_day: DataFrame) -> DataFrame:
    """Each day of ``days`` with both sides' exact day sums next to it; a day missing
    on a side keeps NULL sums there (counted as zero by the verdict)."""
    return days.join(source_day, "business_date", "left").join(table_day, "business_date", "left")


def summarize(days: DataFrame, source_day: DataFrame, table_day: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Verdict, rounded totals and signed variances per day in ``days``.

    ``days`` has ``business_date, available``; the day sums have ``src_*``/``tbl_*``.
    """
    return pair_totals(days, source_day, table_day).select(*summary_columns(F.col("available"), spec))
