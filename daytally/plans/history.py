"""How each day's verdict changed as files landed and table rows loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.measures import round_measure, variance, zero_if_empty
from daytally.operators import totals as T
from daytally.operators.lineage import materialize
from daytally.operators.reconcile import Reconciliation
from daytally.plans.base_sql import reconciliation_sql
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec


def running_totals(r: Reconciliation, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """``business_date, at`` and the table's exact sums just before (``old_*``) and after (``new_*``) each
    moment at which the day's file landed or table rows were loaded; ``first`` is the day's first.

    A busy day's loads are too many for one ordered window, so they are added up by minutes first:
    one window runs over a day's minutes, which the calendar bounds, another within each minute.
    """
    sums = [f"tbl_{m.name}" for m in spec.measures]
    measures = [F.col(m.table_column).alias(c) for m, c in zip(spec.measures, sums, strict=True)]
    loads = T.table_rows(r.table, spec).select("business_date", F.col(spec.table_loaded_column).alias("at"), *measures)
    files = r.listed.select("business_date", F.col("landed_at").alias("at"), *[F.lit(None).cast(loads.schema[c].dataType).alias(c) for c in sums])
    moments = loads.unionByName(files).groupBy("business_date", "at").agg(*[F.sum(c).alias(c) for c in sums])
    moments = materialize(moments.withColumn("minute", F.floor(F.unix_micros("at") / 60_000_000)))

    days = Window.partitionBy("business_date")
    earlier = days.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("business_date", "minute").agg(F.min("at").alias("start"), *[F.sum(c).alias(c) for c in sums])
    minutes = minutes.select("business_date", "minute", F.min("start").over(days).alias("first"), *[F.sum(c).over(earlier).alias(f"{c}_minutes") for c in sums])
    within = Window.partitionBy("business_date", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = moments.select("*", *[F.sum(c).over(within).alias(f"{c}_within") for c in sums]).join(minutes, ["business_date", "minute"])
    zero = F.lit(0)
    before = {c: F.coalesce(f"{c}_minutes", zero) + F.coalesce(f"{c}_within", zero) for c in sums}
    return rows.select(
        "business_date",
        "at",
        (F.col("at") == F.col("first")).alias("first"),
        *[before[f"tbl_{m.name}"].alias(f"old_{m.name}") for m in spec.measures],
        *[(before[f"tbl_{m.name}"] + F.coalesce(f"tbl_{m.name}", zero)).alias(f"new_{m.name}") for m in spec.measures],
    )


def verdict_history(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each day's verdicts with the time in which they held: ``version`` counts a day's stretches of
    one status, from ``valid_from`` until before ``valid_to`` (NULL for the last), with the variances
    at the end of the stretch.

    Both the status before and after a moment follow from running totals, so only moments at which
    the status changes are put in order.
    """
    r = reconciliation(spark, root, spec)
    days = r.listed.select("business_date", F.when(F.col("available"), F.col("landed_at")).alias("landed_at"))
    days = days.join(T.source_day_sums(r.settled, spec), "business_date", "left").drop("src_rows", "src_invalid")
    moments = materialize(running_totals(r, spec).join(days, "business_date", "left"))

    def judged(prefix: str, available: Column) -> tuple[Column, list[Column]]:
        known = F.coalesce(available, F.lit(False))
        source = [round_measure(zero_if_empty(f"src_{m.name}", spec), spec) for m in spec.measures]
        table = [round_measure(F.col(f"{prefix}_{m.name}"), spec) for m in spec.measures]
        return T.verdict(known, source, table), [F.when(known, variance(s, t, spec)) for s, t in zip(source, table, strict=True)]

    before, old = judged("old", F.col("landed_at") < F.col("at"))
    after, new = judged("new", F.col("landed_at") <= F.col("at"))
    names = [f"{m.name}_variance" for m in spec.measures]
    changes = moments.where(F.col("first") | (before != after)).select(
        "business_date", "at", after.alias("status"), *[c.alias(f"old_{n}") for c, n in zip(old, names, strict=True)]
    )
    last = Window.partitionBy("business_date")
    final = moments.groupBy("business_date").agg(F.max_by(F.struct(*[c.alias(n) for c, n in zip(new, names, strict=True)]), "at").alias("final"))
    order = last.orderBy("at")
    following = F.lead("at").over(order)
    rows = changes.join(final, "business_date").select(
        "business_date",
        F.row_number().over(order).cast("int").alias("version"),
        "status",
        F.col("at").alias("valid_from"),
        following.alias("valid_to"),
        *[F.when(following.isNull(), F.col(f"final.{n}")).otherwise(F.lead(f"old_{n}").over(order)).alias(n) for n in names],
    )
    return rows


# Equivalent SQL (DuckDB) over views of the input tables.
VERDICT_HISTORY_SQL = reconciliation_sql(
    """
, moments AS (
  SELECT business_date, loaded_at AS moment, processed_quantity AS q, processed_revenue AS v FROM tbl
  UNION ALL SELECT business_date, landed_at, NULL, NULL FROM day_files
), sums AS (
  SELECT business_date, moment, coalesce(sum(q), 0) AS q, coalesce(sum(v), 0) AS v FROM moments GROUP BY business_date, moment
), running AS (
  SELECT business_date, moment, sum(q) OVER w AS q, sum(v) OVER w AS v FROM sums
  WINDOW w AS (PARTITION BY business_date ORDER BY moment)
), judged AS (
  SELECT r.business_date, r.moment,
         CASE WHEN f.landed_at <= r.moment THEN CAST(round(coalesce(s.sv, 0), 2) - round(r.q, 2) AS DECIMAL(38,2)) END AS volume_variance,
         CASE WHEN f.landed_at <= r.moment THEN CAST(round(coalesce(s.sr, 0), 2) - round(r.v, 2) AS DECIMAL(38,2)) END AS revenue_variance
  FROM running r LEFT JOIN (SELECT * FROM day_files WHERE available) f USING (business_date)
  LEFT JOIN src_day s USING (business_date)
), named AS (
  SELECT *, CASE WHEN volume_variance IS NULL THEN 'error' WHEN volume_variance = 0 AND revenue_variance = 0 THEN 'match'
                 ELSE 'mismatch' END AS status
  FROM judged
), marked AS (
  SELECT *, CASE WHEN status = lag(status) OVER (PARTITION BY business_date ORDER BY moment) THEN 0 ELSE 1 END AS begins FROM named
), stretches AS (
  SELECT *, CAST(sum(begins) OVER (PARTITION BY business_date ORDER BY moment) AS INTEGER) AS version FROM marked
), ends AS (
  SELECT business_date, version, any_value(status) AS status, min(moment) AS valid_from,
         arg_max(struct_pack(v := volume_variance, r := revenue_variance), moment) AS final
  FROM stretches GROUP BY business_date, version
)
SELECT business_date, version, status, valid_from,
       lead(valid_from) OVER (PARTITION BY business_date ORDER BY version) AS valid_to,
       final.v AS volume_variance, final.r AS revenue_variance
FROM ends
"""
)
