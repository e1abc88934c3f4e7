"""Linked groups are joined without sending rows through the driver. All rows are made up."""

from __future__ import annotations

from quarterdeck.plans.bookings import linked_deal_groups


def test_no_join_broadcasts_rows(spark, monkeypatch):
    rows = [(1, "a", "Deal", "Ann"), (2, "b", "CHURN - deal", "Ann"), (3, "b", None, "Bo"), (4, "c", "Deal", "Bo")]
    bookings = spark.createDataFrame(rows, "row_index bigint, opp_id string, opp_name string, reporting_manager string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plans, checkpoint = [], type(bookings).checkpoint

    def noted(df, *args, **kwargs):
        plans.append(plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(bookings), "checkpoint", noted)
    groups = linked_deal_groups(bookings)
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    assert len(plans) > 1 and not any("Broadcast" in p for p in [*plans, plan(groups)])
