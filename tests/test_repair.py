"""Repaired tables reconcile, keep all else, and survive a stop."""

import pytest
from pyspark.sql import functions as F

from daytally.operators.reconcile import Reconciliation
from daytally.plans import reconcile as R
from daytally.plans import repair as RP
from daytally.sinks.days import DayTable, RowLog
from daytally.sources.tables import SourceTables


def verdicts(rows):
    return {r.business_date: tuple(r) for r in rows.collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repaired_days_match_and_others_stay(spark, data_root, scratch_dir, which):
    root = f"{data_root}/{which}"
    t = SourceTables.from_folder(spark, root)
    before = verdicts(R.reconcile_all_days(spark, root))
    repaired = RP.repair_mismatch_days(spark, root, scratch_dir)
    after = verdicts(Reconciliation(t.sales_feed, t.feed_files, repaired).summary)
    bad = {d for d, r in before.items() if r[1] == "mismatch"}
    assert bad and all(after[d][1] == "match" for d in bad if d in after)
    assert {d: r for d, r in after.items() if d not in bad} == {d: r for d, r in before.items() if d not in bad}

    day = F.col("settlement_date")
    kept = t.settled_data.where(day.isNull() | ~day.isin(sorted(bad)))
    assert kept.exceptAll(repaired.where("NOT reloaded").drop("reloaded")).isEmpty()
    replaced = RowLog(spark, f"{scratch_dir}/replaced").read()
    assert replaced.count() == t.settled_data.where(day.isin(sorted(bad))).count()

    again = DayTable(spark, f"{scratch_dir}/table", "settlement_date")
    assert RP.repair_days(again, RowLog(spark, f"{scratch_dir}/replaced"), t.sales_feed, t.feed_files) == []


def test_a_stopped_repair_keeps_replaced_rows_once(spark, sf0001, scratch_dir, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(DayTable, "replace_days", stop)
        with pytest.raises(KeyboardInterrupt):
            RP.repair_mismatch_days(spark, sf0001, scratch_dir)
    count = RowLog(spark, f"{scratch_dir}/replaced").read().count()
    assert DayTable(spark, f"{scratch_dir}/table", "settlement_date").read().where("reloaded").isEmpty()
    assert not RP.repair_mismatch_days(spark, sf0001, scratch_dir).where("reloaded").isEmpty()
    assert RowLog(spark, f"{scratch_dir}/replaced").read().count() == count > 0
