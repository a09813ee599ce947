"""Reading real CSV drops: header drift, quoted multi-line memos, missing columns."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from daytally.sources.csv import MissingColumnsError, read_daily_csv
from daytally.sources.feed import typed_feed


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture
def landing(spark, scratch_dir):
    _write(f"{scratch_dir}/Sales_Out_240527.csv",
           "order_id,product_id,transaction_status,quantity,revenue\n007,A-1,settled,2,10.50\n7,A-1,settled,1,$5\n")
    # Made-up memo text with a comma, quotes and a line break inside quotes.
    _write(f"{scratch_dir}/Sales_Out_240528.csv",
           'revenue,order_id,memo,transaction_status,product_id,quantity,store_code\n'
           '12.00,9,"said ""hi"", then\nleft",settled,B-2,3,S1\n')
    _write(f"{scratch_dir}/Sales_Out_240529.csv", "order_id,product_id,transaction_status,quantity,revenue\n")
    listing = spark.createDataFrame(
        [
            ("Sales_Out_240527.csv", "order_id,product_id,transaction_status,quantity,revenue"),
            ("Sales_Out_240528.csv", "revenue,order_id,memo,transaction_status,product_id,quantity,store_code"),
            ("Sales_Out_240529.csv", "order_id,product_id,transaction_status,quantity,revenue"),
            ("Sales_Out_240530.csv", None),
            ("sales_out_240531.csv", "order_id,product_id,transaction_status,quantity,revenue"),
        ],
        "file_name string, header string",
    )
    return scratch_dir, listing


def test_columns_bind_by_header_name(spark, landing):
    root, listing = landing
    rows = {(r.file_name, r.order_id): r for r in read_daily_csv(spark, root, listing).collect()}
    assert set(rows) == {("Sales_Out_240527.csv", "007"), ("Sales_Out_240527.csv", "7"), ("Sales_Out_240528.csv", "9")}
    moved = rows[("Sales_Out_240528.csv", "9")]
    assert (moved.product_id, moved.quantity, moved.revenue) == ("B-2", "3", "12.00")
    assert moved.memo == 'said "hi", then\nleft'
    assert moved.business_date == dt.date(2024, 5, 28)


def test_a_line_break_in_any_column_keeps_its_row(spark, scratch_dir):
    # Made-up product codes, one broken by a line end, in a file without free text.
    header = "order_id,product_id,transaction_status,quantity,revenue"
    _write(f"{scratch_dir}/Sales_Out_240601.csv", f'{header}\n1,"A\n1",settled,2,3\n2,"B ""2""",settled,4,5\n')
    _write(f"{scratch_dir}/Sales_Out_240602.csv", f'{header}\n3,"C, ""3""",settled,6,7\n')
    listing = spark.createDataFrame([(f"Sales_Out_24060{k}.csv", header) for k in (1, 2)], "file_name string, header string")
    rows = sorted((r.order_id, r.product_id, r.quantity) for r in read_daily_csv(spark, scratch_dir, listing).collect())
    assert rows == [("1", "A\n1", "2"), ("2", 'B "2"', "4"), ("3", 'C, "3"', "6")]


def test_typed_measures_and_invalid_flag(spark, landing):
    root, listing = landing
    typed = typed_feed(read_daily_csv(spark, root, listing).withColumn("line_no", F.lit(None).cast("long")))
    got = {r.order_id: (r.revenue, r.invalid) for r in typed.collect()}
    assert got["7"] == (None, True)
    assert str(got["007"][0]) == "10.5000" and got["007"][1] is False


def test_only_requested_days_are_read(spark, landing):
    root, listing = landing
    df = read_daily_csv(spark, root, listing, dates=[dt.date(2024, 5, 27)])
    assert {r.file_name for r in df.collect()} == {"Sales_Out_240527.csv"}


def test_missing_required_column_raises(spark, scratch_dir):
    _write(f"{scratch_dir}/Sales_Out_240601.csv", "order_id,product_id,quantity,revenue\n1,A,1,1\n")
    listing = spark.createDataFrame([("Sales_Out_240601.csv", "order_id,product_id,quantity,revenue")],
                                    "file_name string, header string")
    with pytest.raises(MissingColumnsError):
        read_daily_csv(spark, scratch_dir, listing)


def test_missing_column_file_can_be_set_aside(spark, scratch_dir):
    _write(f"{scratch_dir}/Sales_Out_240601.csv", "order_id,product_id,quantity,revenue\n1,A,1,1\n")
    _write(f"{scratch_dir}/Sales_Out_240602.csv", "order_id,product_id,transaction_status,quantity,revenue\n2,B,settled,1,1\n")
    listing = spark.createDataFrame(
        [("Sales_Out_240601.csv", "order_id,product_id,quantity,revenue"),
         ("Sales_Out_240602.csv", "order_id,product_id,transaction_status,quantity,revenue")],
        "file_name string, header string",
    )
    aside = []
    rows = read_daily_csv(spark, scratch_dir, listing, set_aside=aside).collect()
    assert aside == ["Sales_Out_240601.csv"]
    assert [r.order_id for r in rows] == ["2"]


def test_landing_listing_reads_metadata_only(spark, landing):
    from daytally.sources.landing import landing_listing

    root, _ = landing
    _write(f"{root}/Sales_Out_240530.csv", "")
    rows = {r.file_name: r for r in landing_listing(spark, root, "*.csv").collect()}
    # The zero-byte file is left out by Spark's file index.
    assert set(rows) == {"Sales_Out_240527.csv", "Sales_Out_240528.csv", "Sales_Out_240529.csv"}
    assert rows["Sales_Out_240529.csv"].size_bytes > 0 and rows["Sales_Out_240529.csv"].landed_at is not None
    plan = landing_listing(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def test_csv_drops_reconcile_like_the_feed_table(spark, scratch_dir):
    import csv
    import io

    from daytally.plans.reconcile import reconcile_all_days, reconcile_csv_drops
    from tests.fixture_days import HEADER, feed_rows, listing_rows, write_tables

    root = write_tables(spark, f"{scratch_dir}/tables")
    by_file = {}
    for name, _, o, p, st, q, r, _memo in feed_rows():
        by_file.setdefault(name, []).append((o, p, st, q, r))
    # One file per landed day; the column order of one file is changed on purpose.
    for name, _, header in listing_rows():
        cols = header.split(",")
        if name == "Sales_Out_240527.csv":
            cols = ["revenue", "transaction_status", "order_id", "quantity", "product_id"]
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(cols)
        for o, p, st, q, r in by_file.get(name, []):
            values = dict(zip(HEADER.split(","), (o, p, st, q, r)))
            w.writerow(["" if values[c] is None else values[c] for c in cols])
        _write(f"{scratch_dir}/{name}", buf.getvalue())
    listing = spark.read.parquet(f"{root}/feed_files.parquet")
    listing = listing.withColumn(
        "header", F.when(F.col("file_name") == "Sales_Out_240527.csv", "revenue,transaction_status,order_id,quantity,product_id")
        .otherwise(F.col("header"))
    )
    spark.read.parquet(f"{root}/settled_data.parquet").write.mode("overwrite").saveAsTable("csv_drop_settled")
    got = reconcile_csv_drops(spark, scratch_dir, listing, "csv_drop_settled").summary
    want = reconcile_all_days(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
