"""Questions in free wording name the right days and get an answer for each."""

import datetime as dt

import pytest

from daytally.functions.questions import named_days
from daytally.plans.questions import answer_free_questions
from daytally.plans.reconcile import reconcile_all_days
from daytally.sinks.results import StoredRuns

ASKED = dt.date(2024, 6, 5)  # a Wednesday


def days(*texts):
    return [dt.date.fromisoformat(t) for t in texts]


def span(first, last):
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [a + dt.timedelta(n) for n in range((b - a).days + 1)]


@pytest.mark.parametrize(("question", "want"), [
    ("Check 2024-05-27 and 240528!", days("2024-05-27", "2024-05-28")),
    ("27 May 2024, MAY 28TH, 2024 or may 29 2024", days("2024-05-27", "2024-05-28", "2024-05-29")),
    ("May 27 and 3rd Jul", days("2023-07-03", "2024-05-27")),
    ("today, yesterday, 3 days ago", days("2024-06-02", "2024-06-04", "2024-06-05")),
    ("last Monday? last Wednesday?", days("2024-05-29", "2024-06-03")),
    ("How was last week", span("2024-05-27", "2024-06-02")),
    ("last month", span("2024-05-01", "2024-05-31")),
    ("all of Feb 2024", span("2024-02-01", "2024-02-29")),
    ("May 3 to May 7, 2024", span("2024-05-03", "2024-05-07")),
    ("Dec 30 to Jan 2", span("2023-12-30", "2024-01-02")),
    ("June 30 to July 2, 2023 and July 2, 2023", span("2023-06-30", "2023-07-02")),
    ("2024-05-07 to 2024-05-05", days("2024-05-05", "2024-05-07")),
    ("February 29", days("2024-02-29")),
    ("30 February 2024, 240231, 2024-13-01, May 45", []),
    ("order 1240527, K-240527, 2024-05-27-1, May27, may I", []),
    ("same day 240527, May 27 and 2024-05-27", days("2024-05-27")),
    ("x" * 50_000 + " 240527", days("2024-05-27")),
    ("", []), (None, []), ("今日は 240527日", []),
])
def test_named_days(question, want):
    assert named_days(question, ASKED) == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_answers_cover_each_day_once(spark, data_root, scratch_dir, which):
    root = f"{data_root}/{which}"
    rows = answer_free_questions(spark, root, scratch_dir).collect()
    asked = {r.question_id: r for r in spark.read.parquet(f"{root}/chat_questions.parquet").collect()}
    want = {(k, d) for k, r in asked.items() for d in named_days(r.question, r.asked_at.date()) or [None]}
    assert len(rows) == len(want) and {(r.question_id, r.business_date) for r in rows} == want
    results = {r.business_date: (r.status, r.volume_variance, r.revenue_variance) for r in reconcile_all_days(spark, root).collect()}
    assert all((r.status, r.volume_variance, r.revenue_variance) == results.get(r.business_date, ("error", None, None)) for r in rows)
    written = {r.question_id: r.answer for r in StoredRuns(spark, scratch_dir).read().collect()}
    assert set(written) == set(asked)
    assert all(r.business_date is None or str(r.business_date) in written[r.question_id] for r in rows)
