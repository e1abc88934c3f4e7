"""Many opportunities share a group of state, and each still gets its own answer. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from quarterdeck.streaming import followups
from tests import builders

OPPS = 600
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", ["followup", "silence", "corrections"])
def test_state_is_held_for_groups_of_opportunities(spark, tmp_path, name):
    """Every third opportunity is booked after five days, first for $100 and then for $150."""
    at = lambda days: START + dt.timedelta(days=days)
    booked = [{"opp_id": f"o{i}", "loaded_at": at(5 + again), "row_index": again * OPPS + i, "net_new_acv_usd": f"${100 + 50 * again}"}
              for again in (0, 1) for i in range(0, OPPS, 3)]
    opened, later = [{"opp_id": f"o{i}", "loaded_at": at(0)} for i in range(OPPS)], [{"opp_id": None, "loaded_at": at(200)}]

    def run():
        pipeline, bookings = (spark.readStream.schema(spark.read.parquet(f"{tmp_path}/{t}").schema).parquet(f"{tmp_path}/{t}") for t in ("open", "booked"))
        if name == "corrections":
            query = followups.start_corrections(bookings, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        else:
            start = followups.start_booking_followup if name == "followup" else followups.start_silence_alerts
            query = start(pipeline, bookings, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])

    _land(builders.pipeline(spark, opened), f"{tmp_path}/open")
    _land(builders.bookings(spark, booked[:1]), f"{tmp_path}/booked")
    held = [run()]
    _land(builders.bookings(spark, booked[1:]), f"{tmp_path}/booked")
    _land(builders.bookings(spark, later), f"{tmp_path}/booked")
    _land(builders.pipeline(spark, later), f"{tmp_path}/open")
    held.append(run())
    assert max(held) <= 512

    if name == "followup":
        found = {r.opp_id: r.status for r in followups.read_booking_followup(spark, f"{tmp_path}/out").collect()}
        assert found == {f"o{i}": "expired" if i % 3 else "booked" for i in range(OPPS)}
    elif name == "silence":
        found = [r.opp_id for r in followups.read_silence_alerts(spark, f"{tmp_path}/out").collect()]
        assert sorted(found) == sorted(f"o{i}" for i in range(OPPS) if i % 3)
    else:
        found = [r.acv_change for r in spark.read.parquet(f"{tmp_path}/out").collect() if r.manager is not None]
        assert found == [50] * (OPPS // 3)


class _Held:
    """A group's state as Spark hands it over, without Spark."""

    exists = hasTimedOut = False

    def __init__(self):
        self.now = 0

    def getCurrentWatermarkMs(self):
        return self.now

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutTimestamp(self, at):
        self.wake = at


class _Arrivals:
    def groupBy(self, *_):
        return self

    def applyInPandasWithState(self, run, *_):
        return run


@pytest.mark.parametrize("name", ["silence", "corrections"])
def test_time_alone_reads_no_settled_opportunities(monkeypatch, name):
    """A thousand booked opportunities wait for nothing; only the other one is read when its time has come."""
    step = followups._corrections if name == "corrections" else followups._await_silence(10_000)
    run = followups._follow(_Arrivals(), step, "opp_id string, manager string, at bigint, acv string, earlier string")
    rows = [(f"o{i}", 1000 if i else 9000, i, i > 0, "Ann", "5.00", None) for i in range(1001)]
    held, read = _Held(), []
    held.now = 2
    list(run((), iter([pd.DataFrame(rows, columns=["opp_id", "at", "row_index", "booked", *followups.DETAILS])]), held))
    unpack = followups._unpack
    monkeypatch.setattr(followups, "_unpack", lambda packed: read.append(unpack(packed)) or read[-1])
    held.now, held.hasTimedOut = held.wake, True
    found = [opp for chunk in run((), iter([]), held) for opp in chunk["opp_id"]]
    assert found == ([] if name == "corrections" else ["o0"])
    assert sum(map(len, read)) == 1
    assert {opp for part in held.get[1] for opp, _ in unpack(part)} >= {f"o{i}" for i in range(1, 1001)}
