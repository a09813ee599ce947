"""Forecasts of each day's rows, to catch files that arrived short or empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.operators import totals as T
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec

WEEKS = 12


def usual_rows(days: DataFrame) -> DataFrame:
    """``days`` with ``usual``: the median count of the same weekday in the twelve weeks before, or
    the mean of all earlier days where none of those is there."""
    weeks = F.explode(F.sequence(F.lit(1), F.lit(WEEKS)))
    past = days.select("business_date", F.col("settled_rows").alias("past"), weeks.alias("week"))
    past = past.select(F.date_add("business_date", F.col("week") * 7).alias("business_date"), "past")
    medians = past.groupBy("business_date").agg(F.median("past").alias("median"))
    return days.join(medians, "business_date", "left").withColumn("usual", F.greatest(F.coalesce("median", "mean"), F.lit(0.5))).drop("median")


def weekday_from_month_end(day: Column) -> Column:
    """The weekday and how many of its kind follow in the month, as one number."""
    return F.dayofweek(day) * 10 + F.floor((F.dayofmonth(F.last_day(day)) - F.dayofmonth(day)) / 7)


def seasonal_lift(days: DataFrame) -> DataFrame:
    """``days`` with ``lift``: how far the same day of the year before stood out, 1 if it did not.

    Yearly events keep either their date or their place among the month's weekdays.  A day stands
    out with half as many rows again as usual, if that is far more than earlier days were off.
    """
    earlier = Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.col("settled_rows") - F.col("usual")
    off = days.withColumn("off", F.avg(F.abs(beyond)).over(earlier))
    peaks = off.where((F.col("known") >= 28) & (beyond >= F.col("usual") / 2) & (beyond >= 6 * F.col("off")))
    peaks = peaks.select(F.col("business_date").alias("peak"), (F.col("settled_rows") / F.col("usual")).alias("ratio"))
    by_date = peaks.select(F.add_months("peak", 12).alias("business_date"), "ratio")
    month = F.add_months(F.trunc("peak", "month"), 12)
    in_month = peaks.select(weekday_from_month_end(F.col("peak")).alias("place"), "ratio", F.explode(F.sequence(month, F.last_day(month))).alias("business_date"))
    by_place = in_month.where(weekday_from_month_end(F.col("business_date")) == F.col("place")).select("business_date", "ratio")
    lifts = by_date.unionByName(by_place).groupBy("business_date").agg(F.max("ratio").alias("lift"))
    return days.join(lifts, "business_date", "left").withColumn("lift", F.coalesce("lift", F.lit(1.0)))


def short_file_alerts(spark: SparkSession, root: str, least_days: int = 28, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each available day's settled rows, the number expected, and whether the file is ``suspect``:
    it has less than half of that.

    A file that arrived short reconciles if the table was loaded from it; only the days before tell.
    The forecast uses nothing but the calendar and counts of earlier days, and there is none until
    ``least_days`` of them are available.  The tables here have one row for each calendar day.
    """
    r = reconciliation(spark, root, spec)
    counts = T.source_day_sums(r.settled, spec).select("business_date", "src_rows")
    days = r.available_days.join(counts, "business_date", "left").select("business_date", F.coalesce("src_rows", F.lit(0)).cast("long").alias("settled_rows"))
    earlier = Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.count(F.lit(1)).over(earlier).alias("known"), F.avg("settled_rows").over(earlier).alias("mean"))
    days = seasonal_lift(usual_rows(days))
    expected = F.when(F.col("known") >= least_days, F.col("usual") * F.col("lift"))
    return days.select("business_date", "settled_rows", expected.alias("expected_rows"), F.coalesce(F.col("settled_rows") < expected / 2, F.lit(False)).alias("suspect"))
