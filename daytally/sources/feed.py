"""The landing listing and the rows of landed day files.

A day file is named exactly ``Sales_Out_<yyMMdd>.csv`` (case counts) and the token is
a real date; its business day is taken from the name, never from the rows.  Copies,
temporary files, other cases and impossible dates are stray files and never make a
day available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import day_file_date, day_token, format_period, parse_period
from daytally.functions.measures import is_invalid_measure, is_plain_decimal, parse_measure
from daytally.operators.filters import fill_measures, filter_status
from daytally.spec import DEFAULT_SPEC, ReconSpec


def day_file_listing(feed_files: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Every listed file with its token, business date and whether it is a day file."""
    token = day_token("file_name", spec)
    return feed_files.select(
        "file_name",
        token.alias("token"),
        parse_period(token, spec).alias("business_date"),
    ).withColumn("is_day_file", F.col("business_date").isNotNull())


def listed_days(feed_files: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Listed day files, one per business day (the exact name is unique per day):
    ``business_date, file_name, landed_at, header, available``.  A file whose header is
    NULL is a zero-byte drop and leaves the day unavailable."""
    return (
        feed_files.select("file_name", "landed_at", "header")
        .withColumn("business_date", parse_period(day_token("file_name", spec), spec))
        .where(F.col("business_date").isNotNull())
        .withColumn("available", F.col("header").isNotNull())
    )


def day_file_names(spark: SparkSession, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The name of the day file of each day from 2000 to 2099, with its ``business_date``."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    name = F.concat(F.lit(spec.file_prefix), format_period(day, spec), F.lit(spec.file_suffix))
    names = spark.range(36525, numPartitions=1).select(name.alias("file_name"), day.alias("business_date"))
    return names.where(day_file_date("file_name", spec) == F.col("business_date"))


def day_file_rows(sales_feed: DataFrame, spec: ReconSpec = DEFAULT_SPEC, listing: DataFrame | None = None) -> DataFrame:
    """Rows of day files with ``business_date`` from the file name; rows of stray files
    are dropped.

    With the landing ``listing`` the name is looked up instead of parsed on every
    row: the listing holds one row per landed file, so Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles it otherwise.  Only
    rows whose file is missing from the listing have their name parsed.  A stream has
    no listing to look into, so there the name is looked up among those of all days.
    """
    if listing is None and sales_feed.isStreaming:
        names = F.broadcast(day_file_names(sales_feed.sparkSession, spec))
        return sales_feed.drop("business_date").join(names, "file_name")
    if listing is None:
        return sales_feed.withColumn("business_date", day_file_date("file_name", spec)).where(
            F.col("business_date").isNotNull()
        )
    names = listing.select(
        F.col("file_name").alias("_listed_name"), day_file_date("file_name", spec).alias("_listed_date")
    ).distinct()
    joined = sales_feed.join(names, F.col("file_name") == F.col("_listed_name"), "left")
    date = F.when(F.col("_listed_name").isNotNull(), F.col("_listed_date")).otherwise(day_file_date("file_name", spec))
    return joined.withColumn("business_date", date).where(F.col("business_date").isNotNull()).drop(
        "_listed_name", "_listed_date"
    )


def typed_feed(sales_feed: DataFrame, spec: ReconSpec = DEFAULT_SPEC, listing: DataFrame | None = None) -> DataFrame:
    """Rows of day files typed for reconciliation.

    Keys and status stay exactly as written.  Measures become decimals when
    their trimmed text is a plain decimal, NULL otherwise; ``invalid`` is true exactly
    when a non-NULL measure text is not a plain decimal.
    """
    rows = day_file_rows(sales_feed, spec, listing)
    plain = {m.name: None for m in spec.measures}
    if rows.isStreaming:
        # A column of its own, so that each text is tested once for both its value and the flag.
        rows = rows.withColumns({f"_plain_{m.name}": is_plain_decimal(m.feed_column) for m in spec.measures})
        plain = {name: F.col(f"_plain_{name}") for name in plain}
    measure_cols = [parse_measure(m.feed_column, spec, plain[m.name]).alias(m.feed_column) for m in spec.measures]
    invalid = F.lit(False)
    for m in spec.measures:
        invalid = invalid | is_invalid_measure(m.feed_column, plain[m.name])
    return rows.select(
        "business_date",
        "file_name",
        "line_no",
        *spec.key_columns,
        spec.status_column,
        *measure_cols,
        invalid.alias("invalid"),
    )


def settled_rows(typed: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed rows whose status is exactly the settled value (case, spaces and tabs count;
    NULL is dropped), with NULL or unparseable measures filled with zero."""
    out = filter_status(typed, spec.status_column, spec.settled_value).drop(spec.status_column)
    return fill_measures(out, [m.feed_column for m in spec.measures])


def file_row_counts(sales_feed: DataFrame) -> DataFrame:
    """Rows held per landed file name."""
    return sales_feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))


def source_availability(
    feed_files: DataFrame,
    sales_feed: DataFrame,
    settled_data: DataFrame,
    spec: ReconSpec = DEFAULT_SPEC,
) -> DataFrame:
    """For every day in scope (listed day files plus settlement dates of the table),
    whether its file arrived: ``present``, ``header_only``, ``zero_bytes`` or ``missing``,
    and whether the day can be reconciled."""
    listed = listed_days(feed_files, spec)
    counts = file_row_counts(day_file_rows(sales_feed, spec, feed_files).select("file_name"))
    table_days = (
        settled_data.select(F.col(spec.table_date_column).alias("business_date"))
        .where(F.col("business_date").isNotNull())
        .distinct()
    )
    days = listed.select("business_date").unionByName(table_days).distinct()
    joined = days.join(listed, "business_date", "left").join(counts, "file_name", "left")
    state = (
        F.when(F.col("landed_at").isNull(), "missing")
        .when(F.col("header").isNull(), "zero_bytes")
        .when(F.coalesce(F.col("row_count"), F.lit(0)) == 0, "header_only")
        .otherwise("present")
    )
    token = F.date_format("business_date", spec.token_format)
    return joined.select(
        "business_date",
        F.concat(F.lit(spec.file_prefix), token, F.lit(spec.file_suffix)).alias("file_name"),
        state.alias("file_state"),
        state.isin("present", "header_only").alias("available"),
        "landed_at",
    )
