"""The weighted forecast on invented opportunities whose close dates tell how they end."""

from __future__ import annotations

import datetime as dt

from quarterdeck.operators import cleaning
from quarterdeck.plans import weighted_forecast as wf
from tests import builders

START = dt.date(2025, 4, 1)


def _at(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 9, tzinfo=dt.timezone.utc)


def _history(spark):
    """Opportunities seen twice before each quarter; those whose close date slipped are lost."""
    seen, ended = [], []
    for quarter in [START, *wf.quarters_before(START, 4)]:
        for i in range(20):
            name, slips = f"{quarter}-{i}", i % 2 == 1
            due = quarter + dt.timedelta(days=30)
            for weeks, close in ((6, due - dt.timedelta(days=25) if slips else due), (1, due)):
                week = quarter - dt.timedelta(days=7 * weeks)
                seen.append({"opp_id": name, "week_start": str(week), "close_date": str(close), "loaded_at": _at(week),
                             "reporting_region": "EMEA" if slips else "AMER" if i % 4 else None})
            if quarter < START:
                ended += [(name, "Lost" if slips else " won", _at(due))] * (1 + i % 3)
    # Neither counts: one ended before the quarter began, one arrived on its first day.
    seen += [{"opp_id": "over", "loaded_at": _at(dt.date(2025, 3, 30))}, {"opp_id": "late", "loaded_at": _at(START)}]
    ended.append(("over", "Won", _at(dt.date(2025, 3, 31))))
    return cleaning.clean_pipeline(builders.pipeline(spark, seen)), spark.createDataFrame(ended, "opp_id string, result string, loaded_at timestamp")


def test_chances_follow_history(spark):
    snapshots, results = _history(spark)
    bookings = cleaning.clean_bookings(builders.bookings(spark, [{"deal_type": "Direct"}, {"deal_type": "Channel"}]))
    plan = spark.createDataFrame([("EMEA", "Core", "Direct", 7, 8)], "region string, product string, channel_type string, forecast int, target int")
    found = {(r["quarter_start"], r["region"], r["channel_type"]): r for r in wf.weighted_forecast(snapshots, results, bookings, plan, START).collect()}
    back = dt.date(2025, 1, 1)
    assert set(found) == {(q, r, c) for q in (START, back) for r in ("AMER", "EMEA", None) for c in ("Direct", "Channel")}
    for (quarter, region, channel), row in found.items():
        assert row["open_acv"] == (500 if region is None or region == "AMER" else 1000)
        share = row["weighted_acv"] / row["open_acv"]
        assert share < 0.1 if region == "EMEA" else 0.9 < share <= 1
        assert row["won_acv"] == (None if quarter == START else 0 if region == "EMEA" else row["open_acv"])
        assert row["forecast"] == (7 if (quarter, region, channel) == (START, "EMEA", "Direct") else None)


def test_no_history_gives_even_chances(spark):
    snapshots, results = _history(spark)
    bookings = cleaning.clean_bookings(builders.bookings(spark, []))
    plan = spark.createDataFrame([], "region string, product string, channel_type string, forecast int, target int")
    rows = wf.weighted_forecast(snapshots.where("opp_id like '2025-04%'"), results, bookings, plan, START).collect()
    assert rows and all(r["channel_type"] == "UNKNOWN" and 2 * r["weighted_acv"] == r["open_acv"] for r in rows)
