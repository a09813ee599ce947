"""Stored tables and streams that stop, start again, or get the same rows twice."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daytally.operators.graph import connected_components
from daytally.operators.reconcile import Reconciliation
from daytally.operators.sketches import multiset_fingerprint
from daytally.plans import feed as FD
from daytally.plans import requests as Q
from daytally.sinks.results import ResultsTable
from daytally.streaming import read_answers, start_feed_reconciliation, start_request_answers
from tests.fixture_days import EXPECTED, FEED_SCHEMA, LISTING_SCHEMA, TABLE_SCHEMA, day, feed_rows, listing_rows, table_rows, write_tables
from tests.test_streaming import _land, _stream

REQUESTS = "request_id bigint, asked_at timestamp, request string"


def test_a_stopped_write_loses_no_day(spark, scratch_dir, monkeypatch):
    rows = "business_date date, status string"
    table = ResultsTable(spark, f"{scratch_dir}/results")
    table.upsert(spark.createDataFrame([(day("2024-05-01"), "match"), (day("2024-05-02"), "match")], rows))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # all files are written, but the write is never accepted
        patched.setattr(spark, "createDataFrame", stop)
        late = spark.range(1).select(F.lit(day("2024-05-02")).alias("business_date"), F.lit("mismatch").alias("status"))
        with pytest.raises(KeyboardInterrupt):
            table.upsert(late)
    assert {r.business_date: r.status for r in table.read().collect()} == {day("2024-05-01"): "match", day("2024-05-02"): "match"}
    table.upsert(late)
    assert {r.business_date: r.status for r in table.read().collect()} == {day("2024-05-01"): "match", day("2024-05-02"): "mismatch"}


def test_many_writes_are_brought_together(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ResultsTable, "MOST_RUNS", 2)
    table = ResultsTable(spark, f"{scratch_dir}/results")
    for k in range(4):
        table.upsert(spark.createDataFrame([(day("2024-05-01"), k), (day(f"2024-06-0{k + 1}"), k)], "business_date date, n int"))
    assert len(table.accepted()) <= 2
    assert {r.business_date: r.n for r in table.read().collect()} == {day("2024-05-01"): 3} | {day(f"2024-06-0{k + 1}"): k for k in range(4)}


def test_a_corrected_file_clears_its_quarantined_rows(spark, scratch_dir):
    name = "Sales_Out_240527.csv"
    bad = [(name, 2, "1", "A", "settled", "two", "1", None), (name, 3, "2", "A", "settled", "n/a", "1", None)]
    mended = [(name, 2, "1", "A", "settled", "2", "1", None)]
    for k, (feed, left) in enumerate(((bad, 2), (bad[1:] + mended, 1), (mended, 0))):
        root = write_tables(spark, f"{scratch_dir}/{k}", feed=feed)
        assert FD.quarantine_invalid_rows(spark, root, f"{scratch_dir}/quarantine").count() == left


def test_requests_are_answered_once_however_late(spark, scratch_dir):
    """The requests are made up for the test."""
    answers = spark.createDataFrame([(day("2024-05-27"), "match", None, None, "all fine")], "business_date date, status string, volume_variance decimal(38,2), revenue_variance decimal(38,2), report string")

    def asked(number, when, text="240527"):
        return (number, dt.datetime.fromisoformat(when), text)

    def run():
        stream = _stream(spark, f"{scratch_dir}/in", spark.createDataFrame([], REQUESTS).schema)
        start_request_answers(stream, lambda: answers, f"{scratch_dir}/out", f"{scratch_dir}/state", available_now=True).awaitTermination()
        return sorted((r.request_id, r.status) for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    first, second = asked(1, "2024-06-01"), asked(2, "2024-09-01", "no day here")
    _land(spark, [first, second, first], REQUESTS, f"{scratch_dir}/in", 0)
    assert run() == [(1, "match"), (2, "error")]
    _land(spark, [asked(3, "2024-06-02"), first], REQUESTS, f"{scratch_dir}/in", 1)  # months late, after a stop
    _land(spark, [second, asked(4, "2024-09-02", "750101")], REQUESTS, f"{scratch_dir}/in", 2)
    assert run() == [(1, "match"), (2, "error"), (3, "match"), (4, "error")]


def test_a_long_report_is_stored_once_for_all_its_requests(spark, scratch_dir):
    """The requests and reports are made up for the test; the reports can't be compressed much."""
    days = [day(f"2024-05-{k:02}") for k in range(1, 31)]
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda n: F.sha2(F.concat_ws(" ", "business_date", n), 256)), "")
    known = spark.createDataFrame([(d,) for d in days], "business_date date")
    null = F.lit(None).cast("decimal(38,2)")
    answers = known.select("business_date", F.lit("mismatch").alias("status"), null.alias("volume_variance"), null.alias("revenue_variance"), text.alias("report"))
    log = [(k, dt.datetime(2024, 6, 1), f"2405{k % 31 + 1:02}") for k in range(1500)]
    _land(spark, log, REQUESTS, f"{scratch_dir}/in", 0)
    stream = _stream(spark, f"{scratch_dir}/in", spark.createDataFrame([], REQUESTS).schema)
    start_request_answers(stream, lambda: answers, f"{scratch_dir}/out", f"{scratch_dir}/state", available_now=True).awaitTermination()
    reports = {r.business_date: r.report for r in answers.collect()}
    got = {r.request_id: r for r in read_answers(spark, f"{scratch_dir}/out").collect()}
    assert len(got) == len(log)
    for k, r in got.items():
        if k % 31 < 30:
            assert (r.status, r.report) == ("mismatch", reports[days[k % 31]])
        else:  # the last day of the month is not in scope
            assert r.status == "error" and "has not arrived" in r.report
    stored = sum(f.stat().st_size for f in Path(scratch_dir).glob("out*/**/*.parquet"))
    assert stored < 2 * sum(map(len, reports.values()))


def test_feed_stream_goes_on_after_a_stop(spark, scratch_dir):
    parts = {"listing": (listing_rows(), LISTING_SCHEMA), "feed": (feed_rows(), FEED_SCHEMA), "table": (table_rows(), TABLE_SCHEMA)}
    for half in range(2):
        for name, (rows, schema) in parts.items():
            _land(spark, rows[half::2], schema, f"{scratch_dir}/{name}", half)
        streams = [_stream(spark, f"{scratch_dir}/{name}", schema) for name, (_, schema) in parts.items()]
        start_feed_reconciliation(*streams, f"{scratch_dir}/out", f"{scratch_dir}/state", available_now=True).awaitTermination()
    assert {str(r.business_date): r.status for r in ResultsTable(spark, f"{scratch_dir}/out").read().collect()} == {d: e[0] for d, e in EXPECTED.items()}


def test_answers_to_a_hand_written_log(spark, scratch_dir):
    """The requests are made up for the test."""
    root = write_tables(spark, scratch_dir)
    at = dt.datetime(2024, 6, 10)
    log = [(1, at, "240527"), (1, at, "240527"), (2, at, "How did May 28th go?"), (3, at, "thanks!"), (4, at, None), (5, at, "June 4, 2024"), (6, at, "230101")]
    spark.createDataFrame(log, REQUESTS).write.parquet(f"{root}/recon_requests.parquet")
    found = {r.request_id: r for r in Q.answer_requests(spark, root).collect()}
    assert {k: (r.business_date, r.status) for k, r in found.items()} == {
        1: (day("2024-05-27"), "mismatch"),
        2: (day("2024-05-28"), "match"),
        3: (None, "error"),
        4: (None, "error"),
        5: (day("2024-06-04"), "error"),
        6: (day("2023-01-01"), "error"),
    }
    assert [str(found[1][c]) for c in ("volume_variance", "revenue_variance")] == ["5.00", "500.00"]
    assert all(text in found[1].report for text in ("1045", "A-101", "500.00", "5.00"))
    assert found[3].volume_variance is None


def test_a_long_log_does_not_shuffle_the_feed_by_file(spark, scratch_dir):
    root = write_tables(spark, scratch_dir)
    log = spark.range(20_000).select(F.col("id").alias("request_id"), F.lit(dt.datetime(2024, 6, 10)).alias("asked_at"), F.lit("240527").alias("request"))
    log.write.parquet(f"{root}/recon_requests.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        text = Q.answer_requests(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(file_name" not in text


def test_long_chains_settle(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_fingerprint_is_the_sum_of_hashes(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("part"), F.col("id").alias("x"))
    found = {r.part: r.f for r in multiset_fingerprint(rows, ["part"], ["x"], "f").collect()}
    hashes = rows.select("part", F.xxhash64(F.col("x").isNull(), "x").alias("h")).collect()
    assert {k: v % 2**64 for k, v in found.items()} == {k: sum(r.h for r in hashes if r.part == k) % 2**64 for k in range(2)}
