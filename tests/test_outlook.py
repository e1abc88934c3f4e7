"""The outlook on made-up histories whose rhythm and level are known."""

from __future__ import annotations

import datetime as dt

import numpy as np

from quarterdeck.operators import cleaning
from quarterdeck.plans import outlook
from tests import builders

START, EARLIER, HISTORY = dt.date(2025, 12, 29), dt.date(2025, 9, 29), dt.date(2024, 1, 1)


def test_a_rhythm_shows_and_noise_does_not():
    rng = np.random.default_rng(1)
    rhythm = np.ones(13)
    rhythm[-1] = 4
    weeks = np.tile(rhythm * 1000, 7) * rng.normal(1, 0.1, 91)
    middle, low, high = outlook.forecast_weeks(weeks, np.ones(13))
    assert 3 < middle[-1] / middle[:-1].mean() < 5 and (low <= middle).all() and (middle <= high).all()
    flat, _, _ = outlook.forecast_weeks(rng.normal(1000, 200, 91), np.ones(13))
    assert flat.std() < 60


def test_one_strong_quarter_does_not_lift_the_level():
    rng = np.random.default_rng(2)
    weeks = rng.normal(1000, 100, 91)
    weeks[65:78] *= 4
    middle, low, high = outlook.forecast_weeks(weeks, np.ones(13))
    assert 850 < middle.mean() < 1150 and high.max() < 2000


def test_back_test_knows_only_what_had_arrived(spark):
    rows = []
    for week in range(104):
        day = HISTORY + dt.timedelta(days=7 * week + 2)
        for region in ("AMER", "EMEA"):
            rows.append({"opp_id": f"{region}{week}", "reporting_region": region, "close_date": str(day), "net_new_acv_usd": "100",
                         "loaded_at": dt.datetime(day.year, day.month, day.day, 9, tzinfo=dt.timezone.utc)})
    late = {"opp_id": "late", "product_flag": "Sign", "close_date": "2025-09-01", "loaded_at": dt.datetime(2025, 9, 29, tzinfo=dt.timezone.utc)}
    rows += [late, {"reporting_region": "LATAM", "crm_region": None}, {"product_flag": None}]
    found = outlook.bookings_outlook(cleaning.clean_bookings(builders.bookings(spark, rows)), START, HISTORY, [EARLIER]).collect()
    assert len(found) == 13 * (3 + 3 + 2)
    by_key = {(r.origin, r.region, r["product"], r.week_start): r for r in found}
    tested = by_key[EARLIER, "GLOBAL", "Core", EARLIER]
    assert (round(tested.forecast), int(tested.actual)) == (200, 200)
    assert (EARLIER, "AMER", "Sign", EARLIER) not in by_key
    assert by_key[START, "AMER", "Sign", START].actual is None
