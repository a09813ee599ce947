"""Daily reconciliation as one lazy plan over any number of days."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators import diff as D
from daytally.operators import totals as T
from daytally.operators.lineage import materialize
from daytally.sources.feed import listed_days, settled_rows, typed_feed
from daytally.spec import DEFAULT_SPEC, ReconSpec


class Reconciliation:
    """Feed against table for every day in scope, or only for ``days``.

    Inputs are the landed feed rows (text), the landing listing and the processed
    table.  ``days`` may be a list of dates, which prunes the feed scan to those days'
    file names and the table scan to those settlement dates, or a DataFrame with
    ``business_date`` (pruned by semi-joins).

    Outputs are DataFrames; nothing is collected:

    * ``summary``: verdict, rounded totals, signed variances and invalid rows per day;
    * ``details``: keys on both sides of a mismatch day whose rounded totals differ;
    * ``line_items``: every key of every available day, classified.
    """

    def __init__(
        self,
        sales_feed: DataFrame,
        feed_files: DataFrame,
        settled_data: DataFrame,
        spec: ReconSpec = DEFAULT_SPEC,
        days: Iterable[_dt.date] | DataFrame | None = None,
    ):
        self.spec = spec
        self._listing_all = feed_files
        if days is None:
            self._feed_in, self._listing_in, self._table_in = sales_feed, feed_files, settled_data
        elif isinstance(days, DataFrame):
            keys = days.select(F.col("business_date").alias("__day")).where(F.col("__day").isNotNull()).distinct()
            names = keys.select(
                F.concat(F.lit(spec.file_prefix), F.date_format("__day", spec.token_format), F.lit(spec.file_suffix)).alias(
                    "__file"
                )
            )
            self._feed_in = sales_feed.join(names, F.col("file_name") == F.col("__file"), "left_semi")
            self._listing_in = feed_files.join(names, F.col("file_name") == F.col("__file"), "left_semi")
            self._table_in = T.filter_period(settled_data, days, spec)
        else:
            dates = sorted(set(days))
            names = [spec.day_file_name(d.strftime("%y%m%d")) for d in dates]
            self._feed_in = sales_feed.where(F.col("file_name").isin(names))
            self._listing_in = feed_files.where(F.col("file_name").isin(names))
            self._table_in = T.filter_period(settled_data, dates, spec)

    # -- inputs -----------------------------------------------------------------
    @cached_property
    def listed(self) -> DataFrame:
        return listed_days(self._listing_in, self.spec)

    @cached_property
    def available_days(self) -> DataFrame:
        return self.listed.where("available").select("business_date")

    @cached_property
    def feed(self) -> DataFrame:
        return typed_feed(self._feed_in, self.spec, self._listing_all)

    @cached_property
    def settled(self) -> DataFrame:
        return settled_rows(self.feed, self.spec)

    @property
    def table(self) -> DataFrame:
        return self._table_in

    # -- day level ----------------------------------------------------------------
    @cached_property
    def table_day_sums(self) -> DataFrame:
        return T.table_day_sums(self.table, self.spec)

    @cached_property
    def scope(self) -> DataFrame:
        return T.day_scope(self.listed, self.table_day_sums)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per day in scope, from day-level aggregates (only partial sums shuffle)."""
        return T.summarize(self.scope, T.source_day_sums(self.settled, self.spec), self.table_day_sums, self.spec)

    @property
    def summary_via_keys(self) -> DataFrame:
        """Verdicts for plans that also read line items.

        They come from the day-level aggregate, whose shuffle carries only per-task partial
        sums.  It runs beside the key-level aggregation, which covers every day in the plan.
        """
        return self.summary

    # -- key level ----------------------------------------------------------------
    @cached_property
    def source_sums(self) -> DataFrame:
        return T.source_key_sums(self.settled, self.spec)

    @cached_property
    def table_sums(self) -> DataFrame:
        return T.table_key_sums(self.table, self.spec)

    @cached_property
    def source_totals(self) -> DataFrame:
        return D.source_key_totals(self.source_sums, self.spec)

    @cached_property
    def table_totals(self) -> DataFrame:
        return D.table_key_totals(self.table_sums, self.spec)

    def _on_available(self, df: DataFrame) -> DataFrame:
        return df.join(self.available_days, "business_date", "left_semi")

    @cached_property
    def available_source_totals(self) -> DataFrame:
        return self._on_available(self.source_totals)

    @cached_property
    def available_table_totals(self) -> DataFrame:
        return self._on_available(self.table_totals)

    @cached_property
    def paired(self) -> DataFrame:
        """Keys present on both sides of the same day (any verdict)."""
        return D.pair_keys(self.source_totals, self.table_totals, self.spec)

    @cached_property
    def key_mismatches(self) -> DataFrame:
        """Paired keys whose totals differ, on every day whatever its verdict."""
        return D.project_details(D.filter_mismatches(self.paired, self.spec), self.spec)

    @cached_property
    def mismatch_days(self) -> DataFrame:
        return self.summary_via_keys.where(F.col("status") == "mismatch").select("business_date")

    @cached_property
    def details(self) -> DataFrame:
        """Detail rows of mismatch days only; keys on one side are not listed.

        The day verdicts join the key pairs after both are aggregated (an inner join
        with the one-row-per-day statuses), so the key-level and day-level
        aggregations run side by side instead of one waiting for the other.
        """
        statuses = self.summary_via_keys.select("business_date", F.col("status").alias("_day_status"))
        joined = self.key_mismatches.join(statuses, "business_date", "inner")
        return joined.where(F.col("_day_status") == "mismatch").drop("_day_status")

    def stored(self) -> Reconciliation:
        """This reconciliation with ``summary`` and ``details`` computed once and stored, for plans
        that read them several times.

        The verdicts come first, so that only the keys of mismatch days are moved and paired.  The
        calendar bounds these days, so every task can have them.
        """
        self.summary = materialize(self.summary, "verdicts")
        days = F.broadcast(self.mismatch_days)
        source = T.source_key_sums(self.settled.join(days, "business_date", "left_semi"), self.spec)
        table = T.table_key_sums(T.table_rows(self.table, self.spec).join(days, "business_date", "left_semi"), self.spec)
        pairs = D.pair_keys(D.source_key_totals(source, self.spec), D.table_key_totals(table, self.spec), self.spec)
        self.details = materialize(D.project_details(D.filter_mismatches(pairs, self.spec), self.spec), "details")
        return self

    @cached_property
    def line_items(self) -> DataFrame:
        """Every key of every available day with its diff class."""
        return D.diff_keys(self.available_source_totals, self.available_table_totals, self.spec)

    @cached_property
    def source_only(self) -> DataFrame:
        return D.source_only_keys(self.available_source_totals, self.table_totals, self.spec)

    @cached_property
    def table_only(self) -> DataFrame:
        return D.table_only_keys(self.source_totals, self.available_table_totals, self.spec)


def reconcile(
    sales_feed: DataFrame,
    feed_files: DataFrame,
    settled_data: DataFrame,
    dates: Iterable[_dt.date] | DataFrame | None = None,
    spec: ReconSpec = DEFAULT_SPEC,
) -> Reconciliation:
    """Daily reconciliation of the feed against the table for ``dates`` (all days in
    scope when omitted); ``.summary`` and ``.details`` are lazy DataFrames."""
    return Reconciliation(sales_feed, feed_files, settled_data, spec, dates)
