"""Column functions: every one returns a Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation."""

from daytally.functions.dates import (
    day_token,
    format_period,
    parse_period,
    utc_date,
)
from daytally.functions.measures import (
    is_plain_decimal,
    parse_measure,
    round_measure,
    variance,
    zero_if_empty,
)

__all__ = [
    "day_token",
    "format_period",
    "parse_period",
    "utc_date",
    "is_plain_decimal",
    "parse_measure",
    "round_measure",
    "variance",
    "zero_if_empty",
]
