"""Readers for the landing listing, the landed feed rows, real CSV drops and the
processed table."""

from daytally.sources.tables import SourceTables, read_table
from daytally.sources.feed import (
    day_file_listing,
    listed_days,
    source_availability,
    typed_feed,
)
from daytally.sources.csv import read_daily_csv
from daytally.sources.landing import landing_listing

__all__ = [
    "SourceTables",
    "read_table",
    "day_file_listing",
    "listed_days",
    "source_availability",
    "typed_feed",
    "read_daily_csv",
    "landing_listing",
]
