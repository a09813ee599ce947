"""Stored tables in which whole days can be replaced, and logs of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.sinks.results import StoredRuns


class DayTable(StoredRuns):
    """A table whose column ``day`` says to which day a row belongs.

    Replacing days writes their new rows alone.  A read takes each day from the last write that
    replaced it, and these lists of days, which the calendar bounds, reach the scans as filters.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        super().__init__(spark, path)
        self.day = day

    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Make ``rows`` all there is of ``days``."""
        self.write(rows, False, days=days)

    def read(self) -> DataFrame:
        """The content, with ``reloaded`` true for rows of replaced days."""
        parts, later, day = [], set(), F.to_date(self.day)
        for run in reversed(self.accepted()):
            rows = self.rows_of(run).withColumn("reloaded", F.lit(not run["whole"]))
            if run["whole"]:
                parts.append(rows.where(day.isNull() | ~day.isin(sorted(later))) if later else rows)
            else:
                parts.append(rows.where(day.isin(sorted(set(run["days"]) - later))))
                later |= set(run["days"])
        content = parts.pop()
        for rows in parts:
            content = content.unionByName(rows, allowMissingColumns=True)
        return content


class RowLog(StoredRuns):
    """A table that only grows."""

    def read(self) -> DataFrame | None:
        """All rows ever added; None before the first."""
        content = None
        for run in self.accepted():
            rows = self.rows_of(run)
            content = rows if content is None else content.unionByName(rows)
        return content
