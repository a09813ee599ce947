"""The request-date rules against a plain Python implementation on generated text."""

import datetime as dt
import json
import re

import regex

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daytally.functions.requests import MONTH_NAMES, with_request_date

MONTH_DAY = regex.compile(
    r"(?:^|[^\p{L}\p{N}_])(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2})(?![0-9])(?:st|nd|rd|th)?(?:, +([0-9]{4}))?", regex.I
)


def token_date(tok):
    if tok is None or not re.fullmatch(r"[0-9]{6}", tok, re.A):
        return None
    try:
        return dt.datetime.strptime("20" + tok, "%Y%m%d").date()
    except ValueError:
        return None


def expected(text, asked_at):
    if text is None:
        return None, None
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if isinstance(obj, dict) and isinstance(obj.get("target_date"), str) and re.fullmatch(r"[0-9]{6}", obj["target_date"], re.A):
        return "json", token_date(obj["target_date"])
    if re.fullmatch(r"[0-9]{6}", text.strip(" "), re.A):
        return "token", token_date(text.strip(" "))
    m = MONTH_DAY.search(text)
    if not m:
        return None, None
    month = MONTH_NAMES.index(m.group(1).lower()) + 1
    year = int(m.group(3)) if m.group(3) else asked_at.year
    form = "month_day_year" if m.group(3) else "month_day"
    try:
        return form, dt.date(year, month, int(m.group(2)))
    except ValueError:
        return form, None


# Made-up request texts for the test, built from pieces of the accepted forms and noise.
month = st.sampled_from(MONTH_NAMES).flatmap(lambda m: st.sampled_from([m, m.upper(), m.capitalize()]))
day = st.integers(min_value=0, max_value=40).map(str) | st.sampled_from(["007", "123"])
suffix = st.sampled_from(["", "st", "nd", "rd", "th"])
year = st.sampled_from(["", ", 2024", ", 2023", ",  2000", ",2024", ", 99"])
spelled = st.builds(lambda a, m, d, s, y, b: f"{a}{m} {d}{s}{y}{b}", st.sampled_from(["", "check ", "xmay ", "é", "Run the check for "]),
                    month, day, suffix, year, st.sampled_from(["", "?", " please", "9"]))
token = st.builds(lambda pad, t: pad + t + pad, st.sampled_from(["", " ", "  "]),
                  st.integers(min_value=0, max_value=999999).map(lambda n: f"{n:06d}"))
as_json = st.builds(lambda t: json.dumps({"target_date": t}), st.sampled_from(["240527", "240231", "2405", 240527, None]))
noise = st.text(alphabet="abc ,.{}:\"0123456789", max_size=20)
texts = st.lists(st.one_of(spelled, token, as_json, noise, st.none()), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_rules_match_plain_python(spark, batch):
    asked = dt.datetime(2023, 7, 1, 12)
    df = spark.createDataFrame([(i, t, asked) for i, t in enumerate(batch)], "request_id long, request string, asked_at timestamp")
    got = {r.request_id: (r.form, r.business_date) for r in with_request_date(df).collect()}
    for i, t in enumerate(batch):
        assert got[i] == expected(t, asked), t
