"""Reading real CSV drops from a landing folder.

Files of one feed do not share a header: columns come in other orders and some files
add ``memo`` or ``store_code``.  An explicit schema binds CSV columns by position, so
files are grouped by their header line, each group is scanned once with a schema in
that header's order, and the groups are combined by name.  Every column is read as
text; measures are typed afterwards by :func:`daytally.sources.feed.typed_feed`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daytally.functions.dates import day_token, parse_period
from daytally.spec import DEFAULT_SPEC, ReconSpec

class MissingColumnsError(ValueError):
    """A day file lacks a column the reconciliation needs."""


def files_with_broken_lines(spark: SparkSession, paths: list[str]) -> set[str]:
    """The names of those files in which a quoted field goes on in the next line, so that a line has
    an odd number of quotes.  One look at the lines in parallel; of the names, one for each day file
    at most, only those found reach the driver."""
    if not paths:
        return set()
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = spark.read.text(paths).where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("name")).distinct()
    return {row["name"] for row in found.collect()}


def read_daily_csv(
    spark: SparkSession,
    root: str,
    listing: DataFrame,
    dates: Iterable | None = None,
    spec: ReconSpec = DEFAULT_SPEC,
    set_aside: list | None = None,
) -> DataFrame:
    """Read the landed day files of ``root`` named in ``listing`` (``file_name, header``).

    Only day files with a header are read (zero-byte files hold no rows); with ``dates``
    only those days' files are read, so other days cost nothing.  A file lacking a
    required column stops the read with :class:`MissingColumnsError`, or, when a
    ``set_aside`` list is given, is left unread and its name appended to the list.
    Returns ``business_date, file_name`` and every column of any header, as text.
    """
    wanted = None if dates is None else {str(d) for d in dates}
    files = (
        listing.select(
            "file_name",
            "header",
            parse_period(day_token("file_name", spec), spec).alias("business_date"),
        )
        .where(F.col("business_date").isNotNull() & F.col("header").isNotNull())
    )
    if wanted is not None:
        files = files.where(F.col("business_date").cast("string").isin(sorted(wanted)))
    # One row per landed day file: bounded by the calendar, not by the data volume.
    groups: dict[str, list[str]] = defaultdict(list)
    for row in files.select("file_name", "header").collect():
        groups[row["header"]].append(f"{root.rstrip('/')}/{row['file_name']}")

    complete = {}
    for header, paths in groups.items():
        missing = [c for c in spec.required_columns if c not in header.split(",")]
        if not missing:
            complete[header] = paths
        elif set_aside is None:
            raise MissingColumnsError(f"{len(paths)} file(s) with header {header!r} lack {missing}")
        else:
            set_aside.extend(p.rsplit("/", 1)[-1] for p in paths)
    # A file with a line break inside a field is parsed as a whole by one task; all others are split.
    broken = files_with_broken_lines(spark, [p for paths in complete.values() for p in paths])
    frames = []
    for header, paths in complete.items():
        schema = StructType([StructField(n, StringType()) for n in header.split(",")])
        for multiline in (False, True):
            chosen = [p for p in paths if (p.rsplit("/", 1)[-1] in broken) == multiline]
            if chosen:
                reader = spark.read.option("header", True).option("multiLine", multiline).option("escape", '"').schema(schema)
                frames.append(reader.csv(chosen).withColumn("file_name", F.col("_metadata.file_name")))
    if not frames:
        schema = StructType(
            [StructField("file_name", StringType())]
            + [StructField(c, StringType()) for c in spec.required_columns]
        )
        frames.append(spark.createDataFrame([], schema))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.withColumn("business_date", parse_period(day_token("file_name", spec), spec))
