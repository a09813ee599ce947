"""Streaming jobs over inputs the test lands file by file, with a stop and restart."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from daytally.plans import reconcile as R
from daytally.sinks.results import ResultsTable
from daytally.streaming import start_feed_reconciliation, start_overdue_alarms, start_table_load_totals
from tests.fixture_days import FEED_SCHEMA, LISTING_SCHEMA, TABLE_SCHEMA, feed_rows, listing_rows, table_rows, write_tables


def _land(spark, rows, schema, folder, index):
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow() if rows else pa.Table.from_batches([], schema=None)
    path = f"{folder}/part-{index:04d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + index, 1_600_000_000 + index))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_table_loads_survive_a_restart(spark, scratch_dir):
    rows = table_rows()
    half = len(rows) // 2
    _land(spark, rows[:half], TABLE_SCHEMA, f"{scratch_dir}/in", 0)
    args = (f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    start_table_load_totals(_stream(spark, f"{scratch_dir}/in", TABLE_SCHEMA), *args, available_now=True).awaitTermination()
    # A late load for a day already reported, plus the rest, land after the stop.
    _land(spark, rows[half:], TABLE_SCHEMA, f"{scratch_dir}/in", 1)
    _land(spark, rows[:1], TABLE_SCHEMA, f"{scratch_dir}/in", 2)
    start_table_load_totals(_stream(spark, f"{scratch_dir}/in", TABLE_SCHEMA), *args, available_now=True).awaitTermination()
    got = {r.settlement_date: r for r in ResultsTable(spark, args[0], key="settlement_date").read().collect()}
    all_rows = spark.createDataFrame(rows + rows[:1], TABLE_SCHEMA)
    want = all_rows.groupBy("settlement_date").agg(F.count("*").alias("n"), F.sum("processed_quantity").alias("q")).collect()
    assert {r.settlement_date: r.n for r in want} == {d: r.row_count for d, r in got.items()}
    assert got[dt.date(2024, 5, 27)].row_count == 3
    assert str(got[dt.date(2024, 5, 27)].table_volume) == "150.00"


def test_feed_reconciliation_stream_equals_batch(spark, scratch_dir):
    batch_root = write_tables(spark, f"{scratch_dir}/batch")
    feed, listing, table = feed_rows(), listing_rows(), table_rows()
    folders = {k: f"{scratch_dir}/{k}" for k in ("listing", "feed", "table")}
    for i in range(3):
        _land(spark, listing[i::3], LISTING_SCHEMA, folders["listing"], i)
        _land(spark, feed[i::3], FEED_SCHEMA, folders["feed"], i)
        _land(spark, table[i::3], TABLE_SCHEMA, folders["table"], i)
    q = start_feed_reconciliation(
        _stream(spark, folders["listing"], LISTING_SCHEMA),
        _stream(spark, folders["feed"], FEED_SCHEMA),
        _stream(spark, folders["table"], TABLE_SCHEMA),
        f"{scratch_dir}/results",
        f"{scratch_dir}/ckpt",
        available_now=True,
    )
    q.awaitTermination()
    got = ResultsTable(spark, f"{scratch_dir}/results").read()
    want = R.reconcile_all_days(spark, batch_root)
    assert Counter(tuple(r) for r in got.select(*want.columns).collect()) == Counter(tuple(r) for r in want.collect())


def test_overdue_alarms_open_before_the_file_and_close_with_it(spark, scratch_dir):
    day = lambda n: dt.date(2024, 5, n)
    at = lambda n, hour: dt.datetime(2024, 5, n, hour)
    # Day 1 is in time to the hour, day 2 late, day 3 has an empty file and then a copy, day 4 is not due.
    batches = [
        [("Sales_Out_240501.csv", at(2, 6), "h"), ("notes.txt", at(3, 7), None)],
        [("Sales_Out_240502.csv", at(3, 9), "h"), ("Sales_Out_240503.csv", at(4, 1), None)],
        [("Sales_Out_240503 (1).csv", at(4, 6), "h")],
    ]
    states, folders = [], (f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    for k, rows in enumerate(batches):
        _land(spark, rows, LISTING_SCHEMA, f"{scratch_dir}/in", k)
        listing = _stream(spark, f"{scratch_dir}/in", LISTING_SCHEMA)
        start_overdue_alarms(listing, *folders, day(1), day(4), available_now=True).awaitTermination()
        states.append(sorted((r.business_date, r.due_at, r.closed_at) for r in ResultsTable(spark, folders[0]).read().collect()))
    late = (day(2), at(3, 6), at(3, 9))
    assert states == [[(day(2), at(3, 6), None)], [late], [late, (day(3), at(4, 6), None)]]
