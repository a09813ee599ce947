"""Finding the day a free-text reconciliation request asks about.

Accepted forms, tried in order:

* ``json``: a JSON object whose string field ``target_date`` is a six-digit yyMMdd token;
* ``token``: the text, trimmed of spaces, is exactly six digits (yyMMdd);
* ``month_day_year``: the first full English month name (any case) followed by a
  space, a day number with an optional st/nd/rd/th, a comma, spaces and a four-digit
  year (``May 27, 2024``);
* ``month_day``: the same without the year (``May 27th``), which takes the year in
  which the request was made (UTC).

Tokens read as years 2000-2099; an impossible date gives NULL while keeping its form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.dates import parse_period, utc_date

# The twelve full English month names, in calendar order.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# A month name counts when no letter, digit or underscore (in any script) precedes it and a
# day of one or two digits follows; "May 2024" names no day.
MONTH_DAY_REGEX = (
    r"(?i)(?:^|[^\p{L}\p{N}_])(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2})(?![0-9])(?:st|nd|rd|th)?(?:, +([0-9]{4}))?"
)


def json_target_token(text: Column) -> Column:
    """``target_date`` of a JSON object when it is a string holding six digits."""
    v = F.try_parse_json(text)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    field = F.try_variant_get(v, "$.target_date", "string")
    is_string = F.schema_of_variant(F.try_variant_get(v, "$.target_date", "variant")) == "STRING"
    return F.when(is_object & is_string & field.rlike(r"^[0-9]{6}\z"), field)


def month_index(name: Column) -> Column:
    """1-12 for a month name in any case, NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def with_request_date(df, text: str = "request", asked_at: str = "asked_at"):
    """Add ``form`` and ``business_date`` to ``df`` in stages, so each parse (JSON,
    trimmed token, month-day match) is computed once per row instead of being inlined
    into every branch that uses it."""
    t = F.col(text)
    staged = (
        df.withColumn("_json_token", json_target_token(t))
        .withColumn("_token", F.when(F.trim(t).rlike(r"^[0-9]{6}\z"), F.trim(t)))
        # regexp_extract reads groups of the first match, so all three come from one match.
        .withColumn("_month", F.regexp_extract(t, MONTH_DAY_REGEX, 1))
        .withColumn("_day", F.regexp_extract(t, MONTH_DAY_REGEX, 2))
        .withColumn("_year", F.regexp_extract(t, MONTH_DAY_REGEX, 3))
    )
    form = (
        F.when(F.col("_json_token").isNotNull(), "json")
        .when(F.col("_token").isNotNull(), "token")
        .when(F.coalesce(F.col("_month"), F.lit("")) != "", F.when(F.col("_year") != "", "month_day_year").otherwise("month_day"))
    )
    year = F.when(F.col("_year") != "", F.col("_year")).otherwise(F.year(utc_date(F.col(asked_at))).cast("string"))
    month = month_index(F.col("_month"))
    day = F.col("_day")
    spelled = F.try_to_date(
        F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")),
        "yyyy-MM-dd",
    )
    date = (
        F.when(F.col("form") == "json", parse_period(F.col("_json_token")))
        .when(F.col("form") == "token", parse_period(F.col("_token")))
        .when(F.col("form").isin("month_day_year", "month_day"), spelled)
    )
    return (
        staged.withColumn("form", form)
        .withColumn("business_date", date)
        .drop("_json_token", "_token", "_month", "_day", "_year")
    )


def tool_args_date(tool_args: Column) -> Column:
    """The date a model passed to the tool: string ``target_date`` of the JSON
    arguments read as yyMMdd, NULL when absent or not a real date."""
    return parse_period(json_target_token(tool_args))
