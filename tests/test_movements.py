"""Bridges and spellings on small invented extracts."""

from __future__ import annotations

import datetime as dt

from quarterdeck.model import DEFAULT_PERIOD
from quarterdeck.operators import cleaning
from quarterdeck.plans import movements, spellings
from tests import builders

Q1, Q2 = dt.date(2025, 1, 1), dt.date(2025, 4, 1)


def _loaded(*day: int) -> dt.datetime:
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


def _amounts(df, key):
    rows = [r.asDict() for r in df.collect()]
    return {tuple(r.pop(k) for k in key): {c: int(v) for c, v in r.items() if v} for r in rows}


def test_restatement_names_each_cause(spark):
    first, exact_end = _loaded(2025, 2, 1), _loaded(2025, 4, 1)
    rows = [
        {"opp_id": "changed", "net_new_acv_usd": "100", "close_date": "2025-02-01", "loaded_at": first},
        {"opp_id": "changed", "net_new_acv_usd": "130", "close_date": "2025-02-01", "loaded_at": exact_end},
        {"opp_id": "late", "net_new_acv_usd": "7", "close_date": "2025-03-31", "loaded_at": exact_end},
        {"opp_id": "slipped", "net_new_acv_usd": "50", "close_date": "2025-03-01", "loaded_at": first},
        {"opp_id": "slipped", "net_new_acv_usd": "60", "close_date": "2025-04-02", "loaded_at": _loaded(2025, 7, 5)},
        {"opp_id": "moved", "net_new_acv_usd": "20", "close_date": "2025-03-01", "loaded_at": first},
        {"opp_id": "moved", "net_new_acv_usd": "20", "close_date": "2025-03-01", "reporting_region": "EMEA", "loaded_at": exact_end},
        {"opp_id": "undated", "close_date": None},
    ]
    found = _amounts(movements.restated_quarters(cleaning.clean_bookings(builders.bookings(spark, rows))), ["quarter_start", "region"])
    assert found == {
        (Q1, "AMER"): {"reported": 170, "late": 7, "revised": 30, "moved_out": 70, "current": 137},
        (Q1, "EMEA"): {"moved_in": 20, "current": 20},
        (Q2, "AMER"): {"moved_in": 60, "current": 60},
    }


def test_open_value_bridge_names_each_cause(spark):
    w1, w2 = "2025-03-03", "2025-03-10"
    rows = [
        {"opp_id": "grew", "net_new_acv_usd": "10", "week_start": w1}, {"opp_id": "grew", "net_new_acv_usd": "15", "week_start": w2},
        {"opp_id": "won", "net_new_acv_usd": "20", "week_start": w1}, {"opp_id": "lost", "net_new_acv_usd": "40", "week_start": w1},
        {"opp_id": "slipped", "net_new_acv_usd": "80", "week_start": w1},
        {"opp_id": "slipped", "net_new_acv_usd": "80", "week_start": w2, "close_date": "2025-08-01"},
        {"opp_id": "new", "net_new_acv_usd": "160", "week_start": w2}, {"opp_id": "undated", "week_start": None},
    ]
    pipeline = cleaning.clean_pipeline(builders.pipeline(spark, rows))
    booked = builders.bookings(spark, [{"opp_id": "won"}, {"opp_id": "won"}])
    found = _amounts(movements.open_value_bridge(pipeline, booked, DEFAULT_PERIOD), ["week_start", "region"])
    assert found == {
        (dt.date(2025, 3, 3), "AMER"): {"entered": 150, "closing": 150},
        (dt.date(2025, 3, 10), "AMER"): {"opening": 150, "entered": 160, "revalued": 5, "moved_out": 80, "booked": 20, "dropped": 40, "closing": 175},
    }


def test_spellings_conform_to_codes_and_to_the_most_frequent(spark):
    extracts = {
        "bookings": builders.bookings(spark, [
            {"reporting_region": "amer", "crm_region": "amer", "reporting_manager": m}
            for m in ("Ann\u00a0 Example ", "ann example", "ann example", "\u3000", "NA", None)]),
        "pipeline": builders.pipeline(spark, [{"reporting_region": "AMER", "reporting_manager": "Bo"}]),
        "forecast": builders.forecast(spark, [{"manager": "BO"}]),
        "targets": builders.targets(spark, [{"type": "Total"}]),
    }
    found = {(r.dimension, r.raw_value): (r.conformed, r.cells) for r in spellings.conform_dimensions(extracts).collect()}
    assert found["region", "amer"] == ("AMER", 12)
    assert found["manager", "Ann\u00a0 Example "] == ("ann example", 1)
    assert found["manager", "Bo"] == ("BO", 1)
    assert found["channel", "Total"] == ("Total", 1)
    assert {k for d, k in found if d == "manager"} == {"Ann\u00a0 Example ", "ann example", "Bo", "BO"}
