"""Lifecycle jobs and distinct counts on small invented extracts."""

from __future__ import annotations

import datetime as dt

from quarterdeck.operators import cleaning
from quarterdeck.operators.asof import last_known
from quarterdeck.plans import distinct_counts
from tests import builders


def _at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_last_known_sees_only_earlier_rows(spark):
    left = spark.createDataFrame([("a", _at(5), 1), ("a", _at(9), 2), ("b", _at(5), 3), (None, _at(5), 4), ("a", _at(5), 1)], "k string, at timestamp, n int")
    right = spark.createDataFrame([("a", _at(5), 9), ("a", _at(5, 8), 2), ("a", _at(1), 5), (None, _at(1), 7), ("c", _at(1), 1)], "k string, at timestamp, v int")
    found = last_known(left, right, "k", "at", ["v"], ["at"]).collect()
    assert sorted((r.n, r.known and (r.known.v, r.known.at.day)) for r in found) == [(1, (5, 1)), (1, (5, 1)), (2, (9, 5)), (3, None), (4, None)]
    assert last_known(left.limit(0), right, "k", "at", ["v"], ["at"]).count() == 0


def test_distinct_counts_merge_days_and_tables(spark):
    days = [{"opp_id": f"o{i % 700}", "loaded_at": _at(1 + i % 9), "reporting_region": "AMER" if i % 2 else "EMEA"} for i in range(3000)]
    booked = cleaning.clean_bookings(builders.bookings(spark, days))
    opened = cleaning.clean_pipeline(builders.pipeline(spark, [{"opp_id": f"o{i}", "loaded_at": _at(2), "reporting_region": None} for i in range(30)]))
    stored = distinct_counts.daily_summaries(booked, opened)
    found = {(r.region, r.period_kind): r.opps for r in distinct_counts.distinct_by_period(stored).collect()}
    assert found == {(region, kind): n for region, n in (("AMER", 350), ("EMEA", 350), (None, 30)) for kind in distinct_counts.PERIOD_KINDS}
    some = {r.region: r.opps for r in distinct_counts.distinct_between(stored, dt.date(2025, 3, 2), dt.date(2025, 3, 3)).collect()}
    exact = {g: len({d["opp_id"] for d in days if d["reporting_region"] == g and d["loaded_at"].day in (2, 3)}) for g in ("AMER", "EMEA")}
    assert some == exact | {None: 30}


def test_large_counts_are_close(spark):
    rows = spark.range(60_000).selectExpr("'AMER' reporting_region", "timestamp'2025-03-05 00:00:00' + make_interval(0,0,0,cast(id % 5 as int)) loaded_at", "cast(id % 40000 as string) opp_id")
    stored = distinct_counts.daily_summaries(rows, rows)
    assert max(len(r.opps) for r in stored.collect()) < 70_000 * 2
    (year,) = distinct_counts.distinct_by_period(stored).where("period_kind = 'year'").collect()
    assert abs(year.opps - 40_000) < 0.05 * 40_000
