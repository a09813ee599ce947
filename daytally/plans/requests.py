"""Jobs over the request log: resolving requested days and answering every request
with a reconciliation, all inside one Spark plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.render import markdown_report, not_arrived_report
from daytally.functions.requests import tool_args_date, with_request_date
from daytally.operators.learn import fit_date_extractor, fit_tool_call_classifier
from daytally.operators.lineage import materialize
from daytally.operators.nest import nest_details
from daytally.operators.reconcile import Reconciliation
from daytally.sources.tables import SourceTables
from daytally.spec import DEFAULT_SPEC, ReconSpec


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The log is written at least once: repeated rows of a request are identical, so
    a plain ``distinct`` keeps one row per ``request_id`` (a hash aggregation on the
    row, with partial de-duplication before the shuffle)."""
    return requests.distinct()


def resolve_dates(requests: DataFrame) -> DataFrame:
    """``request_id, request, asked_at, form, business_date`` for each distinct request."""
    reqs = distinct_requests(requests.select("request_id", "request", "asked_at"))
    return with_request_date(reqs)


def requested_days(requests: DataFrame) -> DataFrame:
    """``request_id, asked_at, business_date`` per distinct request.  Copies of a
    request are identical rows, so each copy is resolved where it lies and only the
    small resolved columns are shuffled to drop the copies."""
    resolved = with_request_date(requests.select("request_id", "request", "asked_at"))
    return resolved.select("request_id", "asked_at", "business_date").distinct()


def resolve_request_dates(spark: SparkSession, root: str) -> DataFrame:
    """The day each logged request asks about, and the form it was found in."""
    return resolve_dates(SourceTables.from_folder(spark, root).recon_requests).drop("asked_at")


def day_answers(reconciliation: Reconciliation, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day in scope: verdict, variances and Markdown report."""
    r = reconciliation.stored()
    nested = nest_details(r.details, r.mismatch_days, spec)
    return r.summary_via_keys.join(nested, "business_date", "left").select(
        "business_date", "status", "volume_variance", "revenue_variance", markdown_report(spec).alias("report")
    )


def join_answers(resolved: DataFrame, answers: DataFrame) -> DataFrame:
    """Attach each request's day answer; a NULL day or a day not in scope is an error
    with NULL variances and a not-arrived report."""
    dated, undated = (resolved.where(F.col("business_date").isNotNull()), resolved.where(F.col("business_date").isNull()))
    # Requests without a day have nothing to join, and as one NULL key would meet in one task.
    nothing = [F.lit(None).cast(answers.schema[c].dataType).alias(c) for c in answers.columns if c != "business_date"]
    j = dated.join(answers, "business_date", "left").unionByName(undated.select("*", *nothing))
    return j.select(
        "request_id",
        "asked_at",
        "business_date",
        F.coalesce(F.col("status"), F.lit("error")).alias("status"),
        "volume_variance",
        "revenue_variance",
        F.coalesce(F.col("report"), not_arrived_report()).alias("report"),
    )


def answer(requests: DataFrame, sales_feed: DataFrame, feed_files: DataFrame, settled_data: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Answer every distinct request: its day's verdict, variances and Markdown report.

    The resolved requests and their distinct days are stored once.  The days, which the
    calendar bounds however long the log is, drive the reconciliation, which reads only those days' files and
    table rows, and each day is reconciled once before the answers are joined back.
    """
    resolved = materialize(requested_days(requests), "requests")
    days = materialize(resolved.select("business_date").where(F.col("business_date").isNotNull()).distinct(), "days")
    r = Reconciliation(sales_feed, feed_files, settled_data, spec, days=days)
    return join_answers(resolved, day_answers(r, spec))


def answer_requests(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Every logged request answered with its day's verdict, variances and report."""
    t = SourceTables.from_folder(spark, root)
    return answer(t.recon_requests, t.sales_feed, t.feed_files, t.settled_data, spec)


def request_date_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The day the assistant's model passed to the tool against the day the fixed rules
    find in the request text."""
    t = SourceTables.from_folder(spark, root)
    reqs = distinct_requests(t.recon_requests.select("request_id", "request", "asked_at", "tool_args")).where(
        F.col("tool_args").isNotNull()
    )
    out = with_request_date(reqs).select(
        "request_id",
        F.col("business_date").alias("rule_date"),
        tool_args_date(F.col("tool_args")).alias("tool_date"),
    )
    return out.withColumn("agree", F.coalesce(F.col("rule_date") == F.col("tool_date"), F.lit(False)))


def _split(requests: DataFrame, holdout_modulus: int) -> tuple[DataFrame, DataFrame]:
    """Training and held-out distinct requests: ids divisible by ``holdout_modulus`` are held out."""
    reqs = distinct_requests(requests.select("request_id", "request", "asked_at", "tool_args"))
    held = (F.col("request_id") % holdout_modulus) == 0
    return reqs.where(~held), reqs.where(held)


def tool_call_classifier(spark: SparkSession, root: str, holdout_modulus: int = 5) -> DataFrame:
    """Probability that the assistant calls the reconciliation tool, for held-out requests."""
    train, held = _split(SourceTables.from_folder(spark, root).recon_requests, holdout_modulus)
    model = fit_tool_call_classifier(train.withColumn("label", F.col("tool_args").isNotNull().cast("double")))
    return model.predict(held)


def request_date_extractor(spark: SparkSession, root: str, holdout_modulus: int = 5) -> DataFrame:
    """The yyMMdd token the assistant would pass to the tool, for held-out requests
    that got a tool call."""
    train, held = _split(SourceTables.from_folder(spark, root).recon_requests, holdout_modulus)
    model = fit_date_extractor(train.where(F.col("tool_args").isNotNull()))
    return model.predict(held.where(F.col("tool_args").isNotNull()))


# Equivalent SQL (DuckDB) restating the request jobs over a view of the log.
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"

RESOLVED_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, request, asked_at, tool_args FROM recon_requests),
p AS (
  SELECT *,
         CASE WHEN json_type(TRY_CAST(request AS JSON)) = 'OBJECT'
               AND json_type(TRY_CAST(request AS JSON), '$.target_date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(TRY_CAST(request AS JSON), '$.target_date'), '[0-9]{6}')
              THEN json_extract_string(TRY_CAST(request AS JSON), '$.target_date') END AS jt,
         CASE WHEN regexp_full_match(trim(request), '[0-9]{6}') THEN trim(request) END AS tk,
         regexp_extract(request, '(?i)(?:^|[^\p{L}\p{N}_])(__MONTHS__) ([0-9]{1,2})(?:(?:st|nd|rd|th)(?:, +([0-9]{4}))?|, +([0-9]{4})|[^0-9]|$)', ['m', 'd', 'y1', 'y2']) AS md0
  FROM r
), q AS (
  SELECT *, struct_pack(m := md0.m, d := md0.d, y := coalesce(nullif(md0.y1, ''), md0.y2)) AS md FROM p
), f AS (
  SELECT *,
         CASE WHEN jt IS NOT NULL THEN 'json'
              WHEN tk IS NOT NULL THEN 'token'
              WHEN coalesce(md.m, '') <> '' AND md.y <> '' THEN 'month_day_year'
              WHEN coalesce(md.m, '') <> '' THEN 'month_day' END AS form
  FROM q
), resolved AS (
  SELECT request_id, request, asked_at, tool_args, form,
         CASE form
           WHEN 'json' THEN try_strptime('20' || jt, '%Y%m%d')::DATE
           WHEN 'token' THEN try_strptime('20' || tk, '%Y%m%d')::DATE
           ELSE CASE WHEN length(md.d) <= 2 THEN try_strptime(
                  CASE WHEN md.y <> '' THEN md.y ELSE CAST(year(asked_at AT TIME ZONE 'UTC') AS VARCHAR) END
                  || '-' || lpad(CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july',
                      'august', 'september', 'october', 'november', 'december'], lower(md.m)) AS VARCHAR), 2, '0')
                  || '-' || lpad(md.d, 2, '0'), '%Y-%m-%d')::DATE END
         END AS business_date
  FROM f
)
""".replace("__MONTHS__", _MONTHS)

RESOLVE_REQUEST_DATES_SQL = RESOLVED_REQUESTS_SQL + "SELECT request_id, request, form, business_date FROM resolved"

REQUEST_DATE_AGREEMENT_SQL = RESOLVED_REQUESTS_SQL + r"""
, tools AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(tool_args AS JSON)) = 'OBJECT'
                  AND json_type(TRY_CAST(tool_args AS JSON), '$.target_date') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(TRY_CAST(tool_args AS JSON), '$.target_date'), '[0-9]{6}')
                 THEN try_strptime('20' || json_extract_string(TRY_CAST(tool_args AS JSON), '$.target_date'), '%Y%m%d')::DATE
            END AS tool_date
  FROM resolved WHERE tool_args IS NOT NULL
)
SELECT request_id, business_date AS rule_date, tool_date, coalesce(business_date = tool_date, false) AS agree
FROM tools
"""
