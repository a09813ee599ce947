"""Verdict histories, forecasts of a day's rows, and causes of variances keep their laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daytally.plans import causes as CA
from daytally.plans import forecast as FC
from daytally.plans import history as H
from daytally.plans import reconcile as R
from tests.fixture_days import HEADER, file_name, write_tables
from tests.support import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_equals_sql_and_past_runs(spark, data_root, which):
    root = f"{data_root}/{which}"
    history = H.verdict_history(spark, root)
    assert_same_rows(history, H.VERDICT_HISTORY_SQL, root)
    rows = history.collect()
    for moment in (dt.datetime(2023, 5, 9, 4, 10), dt.datetime(2024, 3, 31, 23, 59, 59), dt.datetime(2026, 1, 1)):
        then = {r.business_date: r.status for r in R.reconcile_as_of(spark, root, moment).collect()}
        assert then == {r.business_date: r.status for r in rows if r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to)}


def test_history_of_one_day(spark, scratch_dir):
    day, at = dt.date(2024, 5, 27), lambda hour: dt.datetime(2024, 5, 28, hour)
    feed = [(file_name("2024-05-27"), 2, "1", "A", "settled", "3", "30", None)]
    table = [(day, str(k), "A", Decimal(1), Decimal(10), at(hour)) for k, hour in enumerate((1, 5, 5, 9))]
    root = write_tables(spark, scratch_dir + "/t", feed, [(file_name("2024-05-27"), at(3), HEADER)], table)
    got = [(r.version, r.status, r.valid_from, r.valid_to, r.revenue_variance) for r in H.verdict_history(spark, root).orderBy("version").collect()]
    assert got == [(1, "error", at(1), at(3), None), (2, "mismatch", at(3), at(5), 20), (3, "match", at(5), at(9), 0), (4, "mismatch", at(9), None, -10)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_causes_equal_sql_and_add_up(spark, data_root, which):
    root = f"{data_root}/{which}"
    causes = CA.variance_causes(spark, root)
    assert_same_rows(causes, CA.VARIANCE_CAUSES_SQL, root)
    sums = causes.groupBy("business_date").agg(F.sum("volume_variance").alias("v"), F.sum("revenue_variance").alias("r"))
    days = R.reconcile_all_days(spark, root).where("status != 'error'").join(sums, "business_date", "left")
    assert days.where("volume_variance != coalesce(v, 0) OR revenue_variance != coalesce(r, 0)").count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_week_before(spark, data_root, which):
    rows = {r.business_date: r for r in FC.short_file_alerts(spark, f"{data_root}/{which}").collect()}
    assert sum(r.expected_rows is None for r in rows.values()) == 28
    pairs = [(r, rows[d - dt.timedelta(7)]) for d, r in rows.items() if r.expected_rows and d - dt.timedelta(7) in rows]
    error = sum(abs(r.expected_rows - r.settled_rows) for r, _ in pairs)
    assert error <= 0.85 * sum(abs(past.settled_rows - r.settled_rows) for r, past in pairs)
    assert all(r.suspect == (r.expected_rows is not None and r.settled_rows < r.expected_rows / 2) for r in rows.values())


def test_later_days_never_change_a_forecast(spark, sf001, scratch_dir):
    cut = "Sales_Out_240301.csv"
    for name in ("sales_feed", "feed_files", "settled_data"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "sales_feed":
            table = table.where(F.col("file_name") < cut)
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    all_days = FC.short_file_alerts(spark, sf001).where("business_date <= '2024-03-01'").select("business_date", "expected_rows")
    assert all_days.exceptAll(FC.short_file_alerts(spark, scratch_dir).select("business_date", "expected_rows")).count() == 0
