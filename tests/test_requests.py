"""Finding the requested day in free text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytally.functions.requests import tool_args_date, with_request_date

ASKED = dt.datetime(2024, 6, 10, 12, 0)

# Made-up requests for the test, with the day and form the rules must find.
CASES = [
    ('{"target_date": "240527"}', "json", dt.date(2024, 5, 27)),
    ('{"target_date":"240528"}', "json", dt.date(2024, 5, 28)),
    ("240528", "token", dt.date(2024, 5, 28)),
    ("  240528  ", "token", dt.date(2024, 5, 28)),
    ("Run the check for May 27, 2024", "month_day_year", dt.date(2024, 5, 27)),
    ("january 4th,   2023 please", "month_day_year", dt.date(2023, 1, 4)),
    ("How did May 27th go?", "month_day", dt.date(2024, 5, 27)),
    ("DECEMBER 3rd numbers?", "month_day", dt.date(2024, 12, 3)),
    ("240231", "token", None),
    ("Run the check for February 30, 2023", "month_day_year", None),
    ('{"target_date": 240527}', None, None),
    ('{"target_date": null}', None, None),
    ("2405*", None, None),
    ("{}", None, None),
    ("hello", None, None),
    ("", None, None),
    (None, None, None),
    ("Context: a long note about dock and courier. Anyway, please check March 9, 2024.", "month_day_year", dt.date(2024, 3, 9)),
]


@pytest.fixture(scope="module")
def resolved(spark):
    rows = [(i, text, ASKED) for i, (text, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id long, request string, asked_at timestamp")
    return {r.request_id: r for r in with_request_date(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_form_and_date(resolved, i):
    _, form, date = CASES[i]
    assert resolved[i].form == form
    assert resolved[i].business_date == date


def test_month_day_takes_the_utc_year_of_the_request(spark):
    # 2023-12-31 23:30 in UTC is already 2024 in UTC+1; the UTC year must win.
    df = spark.createDataFrame([(1, "How did May 27th go?", dt.datetime(2023, 12, 31, 23, 30))],
                               "request_id long, request string, asked_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        row = with_request_date(df.withColumn("asked_at", F.to_utc_timestamp("asked_at", "Europe/Paris"))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.business_date == dt.date(2023, 5, 27)


def test_tool_args_date(spark):
    df = spark.createDataFrame(
        [('{"target_date": "240527"}',), ('{"target_date": "240231"}',), ('{"date": "240101"}',), ("not json",)], "a string"
    )
    assert [r.d for r in df.select(tool_args_date(F.col("a")).alias("d")).collect()] == [dt.date(2024, 5, 27), None, None, None]


def test_fast_day_file_date_agrees_with_token_parse(spark):
    from daytally.functions.dates import day_file_date, day_token, parse_period

    names = [f"Sales_Out_{y:02d}{m:02d}{d:02d}.csv" for y in range(100) for m in range(14) for d in (0, 1, 28, 29, 30, 31, 32)]
    # Made-up stray names: wrong case, suffixes, eight digits, spaces, signs, wide digits.
    names += ["sales_out_240527.csv", "Sales_Out_240527.CSV", "Sales_Out_240527.csv.tmp", "Sales_Out_20240527.csv",
              "Sales_Out_24052 .csv", "Sales_Out_+40527.csv", "Sales_Out_２４0527.csv", "Sales_Out_.csv", None]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    n = F.col("file_name")
    assert df.where(~F.equal_null(day_file_date(n), parse_period(day_token(n)))).count() == 0


def test_day_answers_read_the_tables_once(spark, scratch_dir):
    """Counts, lists and verdicts all come from stored rows, which equal those computed directly."""
    from daytally.operators.reconcile import Reconciliation
    from daytally.plans.requests import day_answers
    from daytally.sources.tables import SourceTables
    from tests.fixture_days import write_tables

    write_tables(spark, scratch_dir)
    t = SourceTables.from_folder(spark, scratch_dir)
    direct, kept = (Reconciliation(t.sales_feed, t.feed_files, t.settled_data) for _ in range(2))
    assert day_answers(kept).inputFiles() == []
    for name in ("summary", "details"):
        assert getattr(direct, name).inputFiles()
        assert sorted(map(str, getattr(kept, name).collect())) == sorted(map(str, getattr(direct, name).collect()))
