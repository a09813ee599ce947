"""Learned request models: held-out quality on the request log and text-only input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytally.operators.learn import fit_tool_call_classifier
from daytally.plans import requests as Q


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tool_call_classifier_accuracy(spark, data_root, which):
    root = f"{data_root}/{which}"
    log = spark.read.parquet(f"{root}/recon_requests.parquet").distinct()
    scored = Q.tool_call_classifier(spark, root).join(log, "request_id")
    assert scored.count() == log.where(F.col("request_id") % 5 == 0).select("request_id").distinct().count()
    hit = (F.col("p_tool_call") >= 0.5) == F.col("tool_args").isNotNull()
    assert scored.select(F.avg(hit.cast("double"))).first()[0] >= 0.9


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_date_extractor_accuracy(spark, data_root, which):
    root = f"{data_root}/{which}"
    log = spark.read.parquet(f"{root}/recon_requests.parquet").distinct().where(F.col("tool_args").isNotNull())
    predicted = Q.request_date_extractor(spark, root).join(log, "request_id")
    assert predicted.count() == log.where(F.col("request_id") % 5 == 0).select("request_id").distinct().count()
    hit = F.coalesce(F.col("predicted_token") == F.get_json_object("tool_args", "$.target_date"), F.lit(False))
    assert predicted.select(F.avg(hit.cast("double"))).first()[0] >= 0.85


def test_classifier_uses_text_only(spark):
    # Made-up requests for the test; label 1 when a day is named.
    rows = [(i, text, dt.datetime(2023, 3, 1), float(label)) for i, (text, label) in enumerate(
        [("How did May 27th go?", 1), ("check February 29th", 1), ("hello there", 0), ("what can you do", 0),
         ("240527", 1), ("Run the check for May 3, 2024", 1), ("thanks", 0), ("", 0)] * 4)]
    train = spark.createDataFrame(rows, "request_id long, request string, asked_at timestamp, label double")
    model = fit_tool_call_classifier(train)
    probe = spark.createDataFrame(
        [(1, "check February 29th", dt.datetime(2023, 1, 1)), (2, "check February 29th", dt.datetime(2024, 1, 1))],
        "request_id long, request string, asked_at timestamp",
    )
    p = {r.request_id: r.p_tool_call for r in model.predict(probe).collect()}
    assert p[1] == pytest.approx(p[2])
