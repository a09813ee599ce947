"""Structured Streaming jobs: per-day table totals maintained from the load stream,
reconciliation as files land, alarms for overdue files, and answers to requests as they are logged.

Each job is a stateful aggregation or de-duplication whose state lives in the
query's checkpoint, with a ``foreachBatch`` sink that is idempotent per batch, so a
restart after a stop neither loses nor repeats input.
"""

from daytally.streaming.alarms import start_overdue_alarms
from daytally.streaming.feed import day_events, start_feed_reconciliation, streaming_day_results
from daytally.streaming.loads import start_table_load_totals, table_load_totals
from daytally.streaming.requests import answer_batch, read_answers, start_request_answers

__all__ = [
    "start_overdue_alarms",
    "day_events",
    "streaming_day_results",
    "start_feed_reconciliation",
    "table_load_totals",
    "start_table_load_totals",
    "answer_batch",
    "read_answers",
    "start_request_answers",
]
