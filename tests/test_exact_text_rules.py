"""Hand-written rows for names, measures, tokens and dates at the edge of their rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytally.functions.dates import day_token, parse_period
from daytally.functions.measures import is_invalid_measure, parse_measure
from daytally.functions.requests import with_request_date
from daytally.sources.feed import day_file_names, typed_feed
from tests.fixture_days import FEED_SCHEMA


def test_day_file_names_end_with_the_suffix(spark):
    names = ["Sales_Out_240605.csv", "Sales_Out_240605.csv\n", "Sales_Out_240605.csv ", "xSales_Out_240605.csv"]
    got = spark.createDataFrame([(n,) for n in names], "file_name string").select(parse_period(day_token("file_name"))).collect()
    assert [r[0] for r in got] == [dt.date(2024, 6, 5), None, None, None]


def test_measures(spark):
    texts = ["12", " 12 ", "12\n", "123456789012345.5", "-0.25", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_measure("t").cast("string"), is_invalid_measure("t")).collect()
    assert [r[0] for r in got] == ["12.0000", "12.0000", None, "123456789012345.5000", "-0.2500", None, None]
    assert [r[1] for r in got] == [False, False, True, False, False, True, False]


def test_feed_rows_get_the_day_of_their_file(spark):
    # Made-up names of real and impossible days, and of stray files.
    names = [f"Sales_Out_{y:02d}{m:02d}{d:02d}.csv" for y in range(100) for m in range(14) for d in (0, 1, 15, 28, 29, 30, 31, 32)]
    names += ["Sales_Out_240605.csv", "Sales_Out_240605.csv", "Sales_Out_240605.CSV", "Sales_Out_240605.csv ", "Sales_Out_20240605.csv", None]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    want = df.select("file_name", parse_period(day_token("file_name")).alias("business_date")).where("business_date IS NOT NULL")
    assert sorted(map(tuple, df.join(day_file_names(spark), "file_name").select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_a_stream_tests_each_measure_text_once(spark, tmp_path):
    rows = typed_feed(spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path)))
    assert rows._jdf.queryExecution().analyzed().toString().count("RLIKE") == 2


@pytest.mark.parametrize(
    ("request_text", "form", "day"),
    [
        ("240527", "token", dt.date(2024, 5, 27)),
        ("240527\n", None, None),
        ("750101", "token", dt.date(2075, 1, 1)),
        ("In May 2024 sales dipped; check June 3rd", "month_day", dt.date(2023, 6, 3)),
        ("May 27, 2024", "month_day_year", dt.date(2024, 5, 27)),
        ("february 30", "month_day", None),
    ],
)
def test_requests(spark, request_text, form, day):
    asked = dt.datetime(2023, 7, 1, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(request_text, asked)], "request string, asked_at timestamp")
    got = with_request_date(df).select("form", F.col("business_date")).first()
    assert tuple(got) == (form, day)
