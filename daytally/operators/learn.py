"""Models learned from the request log, standing in for the hosted language model.

* :func:`fit_tool_call_classifier`: will the assistant call the reconciliation tool
  for this text?  Logistic regression over hashed words of the request plus
  indicator tokens for the date form the fixed rules find.
* :func:`fit_date_extractor`: which ``yyMMdd`` token will it pass?  A decision table
  learned per request form: the rule date, or the request day minus the number of days
  that occurred most often in training.  Training is a distributed count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import utc_date
from daytally.functions.requests import tool_args_date, with_request_date

FEATURE_BITS = 18


# Year-less dates are checked against a leap year, so features depend on the text alone.
_TEXT_ONLY_YEAR = "2000-06-15 00:00:00"


def request_features(requests: DataFrame) -> DataFrame:
    """Adds the word and marker columns: lower-cased words of the request plus
    indicator tokens for the date form found by the rules, an impossible date, and
    empty or NULL text.  They depend on the request text only."""
    text_only = requests.withColumn("_asked_at", F.to_timestamp(F.lit(_TEXT_ONLY_YEAR)))
    resolved = with_request_date(text_only, asked_at="_asked_at").drop("_asked_at")
    text = F.coalesce(F.col("request"), F.lit(""))
    markers = F.array_compact(
        F.array(
            F.concat(F.lit("__form_"), F.coalesce(F.col("form"), F.lit("none"))),
            F.when(F.col("form").isNotNull() & F.col("business_date").isNull(), F.lit("__impossible_date")),
            F.when(F.col("request").isNull(), F.lit("__null_text")),
            F.when(F.trim(text) == "", F.lit("__empty_text")),
            F.when(text.rlike("[0-9]"), F.lit("__has_digits")),
        )
    )
    return resolved.withColumn("_text", text).withColumn("_markers", markers)


@dataclass
class ToolCallClassifier:
    model: PipelineModel

    def predict(self, requests: DataFrame) -> DataFrame:
        """``request_id, p_tool_call`` for each request."""
        scored = self.model.transform(request_features(requests))
        return scored.select("request_id", vector_to_array("probability")[1].alias("p_tool_call"))


def fit_tool_call_classifier(training: DataFrame, label: str = "label") -> ToolCallClassifier:
    """Fit on requests with a 0/1 ``label`` (the assistant called the tool)."""
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="\\W+", toLowercase=True, minTokenLength=1)
    merged = SQLTransformer(statement="SELECT *, concat(_words, _markers) AS _tokens FROM __THIS__")
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=1 << FEATURE_BITS, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    model = Pipeline(stages=[words, merged, tf, lr]).fit(request_features(training))
    return ToolCallClassifier(model)


def _form_key() -> F.Column:
    return F.concat(
        F.coalesce(F.col("form"), F.lit("none")), F.when(F.col("business_date").isNull(), F.lit(":no_date")).otherwise("")
    )


@dataclass
class DateExtractor:
    """``table``: for each form key how often the rule date was right in training
    (``rule_hits``), the commonest ``lag`` in days from the argument to the request, and how
    often it occurred (``lag_hits``)."""

    table: DataFrame

    def predict(self, requests: DataFrame) -> DataFrame:
        """``request_id, predicted_token`` for each request.  A form that training never
        showed takes the rule date."""
        resolved = with_request_date(requests).withColumn("form_key", _form_key())
        by_lag = F.coalesce(F.col("lag_hits") > F.col("rule_hits"), F.lit(False))
        day = F.when(by_lag, F.date_sub(utc_date("asked_at"), F.col("lag"))).otherwise(F.col("business_date"))
        return resolved.join(self.table, "form_key", "left").select("request_id", F.date_format(day, "yyMMdd").alias("predicted_token"))


def fit_date_extractor(training: DataFrame) -> DateExtractor:
    """Learn, per form, whether the tool argument is the rule date or lies a fixed number of
    days from the request."""
    cases = with_request_date(training).select(
        _form_key().alias("form_key"),
        F.coalesce(F.col("business_date") == tool_args_date(F.col("tool_args")), F.lit(False)).cast("int").alias("ruled"),
        F.datediff(utc_date("asked_at"), tool_args_date(F.col("tool_args"))).alias("lag"),
    )
    by_lag = cases.groupBy("form_key", "lag").agg(F.sum("ruled").alias("ruled"), F.count("lag").alias("hits"))
    order = F.struct("hits", -F.abs("lag"), "lag")
    return DateExtractor(
        by_lag.groupBy("form_key").agg(
            F.sum("ruled").alias("rule_hits"), F.max_by("lag", order).alias("lag"), F.max("hits").alias("lag_hits")
        )
    )
