"""Row filters of the reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_status(feed: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose status is exactly ``value``: case, spaces and tabs count, NULL is dropped."""
    return feed.where(F.col(column) == F.lit(value))


def fill_measures(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL (blank or unparseable) measures count as zero.  Only the feed is filled;
    the table side keeps its NULLs so an all-NULL group stays NULL."""
    return feed.fillna(0, subset=list(columns))
