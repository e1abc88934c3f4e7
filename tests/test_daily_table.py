"""Refreshing stored daily bookings touches only what an extract changes. All rows are made up."""

from __future__ import annotations

import datetime as dt

from quarterdeck.operators import cleaning
from quarterdeck.plans import daily_table
from tests import builders


def _rows(spark, loaded_day, *deals):
    loaded = dt.datetime(2025, 7, loaded_day, tzinfo=dt.timezone.utc)
    return cleaning.clean_bookings(builders.bookings(
        spark, [{"opp_id": o, "close_date": day, "net_new_acv_usd": acv, "loaded_at": loaded} for o, day, acv in deals]))


def _files(folder):
    return {p.parent.name: p.name for p in (folder / "daily").rglob("*.parquet")}


def test_only_changed_months_are_rewritten(spark, tmp_path):
    stored = _rows(spark, 1, ("a", "2025-01-05", "10"), ("b", "2025-02-05", "20"), ("c", "2025-03-05", "30"), ("d", "2025-04-05", "NA"), ("e", "2025-05-05", "5"))
    daily_table.store_daily(stored, str(tmp_path))
    before = _files(tmp_path)
    # a moves and empties its month, b is revised, d and e repeat unchanged, f is new, x has no date.
    increment = _rows(spark, 2, ("a", "2025-03-05", "10"), ("b", "2025-02-05", "21"), ("d", "2025-04-05", "NA"), ("f", "2025-06-01", "1"), ("x", None, "1"))
    found = {r["day"].month: (r["acv"] and int(r["acv"]), r["deals"], r["action"]) for r in daily_table.refresh_daily(increment, str(tmp_path)).collect()}
    assert found == {2: (21, 1, "changed"), 3: (40, 2, "changed"), 4: (None, 1, "kept"), 5: (5, 1, "kept"), 6: (1, 1, "added")}
    after = _files(tmp_path)
    assert {m for m in before if before[m] == after[m]} == {"month=202504", "month=202505"}

    again = {r["day"].month: (r["acv"] and int(r["acv"]), r["deals"]) for r in daily_table.refresh_daily(increment, str(tmp_path)).collect()}
    assert again == {month: row[:2] for month, row in found.items()} and _files(tmp_path) == after
    assert daily_table.refresh_daily(increment.where("false"), str(tmp_path)).count() == 5
