"""Follow-ups decide alike however rows are split into batches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarterdeck.streaming import followups
from tests import builders

DELAY = 3


def _play(step, rows, rng):
    """Hand the rows of one opportunity to ``step`` in random batches, as a stream would."""
    state, wake, latest, out = None, None, 0, []
    rows = sorted(rows, key=lambda r: r[0] + rng.randint(0, DELAY - 1))
    end = max(r[0] for r in rows) + 10_000
    while rows or latest < end:
        now = max(latest - DELAY, 0)
        cut = rng.randint(0, 4)
        batch, rows = rows[:cut], rows[cut:]
        if not rows and not batch:
            latest = end
            now = end - DELAY
        if batch or (wake is not None and now > wake):
            state, found, wake = step(state, batch, now)
            out += found
        latest = max([latest, *(r[0] for r in batch)])
    return sorted(out, key=str)


def _rows(rng):
    return [(rng.randint(1, 60), i, rng.random() < 0.3, "Ann", str(rng.randint(1, 3)), "2025-01-01") for i in range(rng.randint(1, 9))]


@pytest.mark.parametrize("seed", range(300))
def test_every_split_gives_the_plain_answer(seed):
    rng = random.Random(seed)
    rows = _rows(rng)
    seen, booked = sorted(r for r in rows if not r[2]), sorted(r for r in rows if r[2])

    first = seen[0] if seen else None
    due = next((b for b in booked if first and first[0] <= b[0] <= first[0] + 20), None)
    expected = [(first[0], first[4], due and due[0], due and due[4])] if first else []
    assert _play(followups._await_booking(20), rows, rng) == expected

    last_at = {r[0]: r for r in seen}
    silent = [(t, r[3], r[4]) for t, r in last_at.items()
              if not any(t < o <= t + 10 for o in last_at) and not any(b[0] <= t + 10 for b in booked)]
    assert _play(followups._await_silence(10), rows, rng) == sorted(silent, key=str)

    ordered = sorted(rows)
    changes = [("Ann", b[0], b[4], a[4]) for a, b in zip(ordered, ordered[1:]) if a[4] != b[4]]
    assert _play(followups._corrections, rows, rng) == sorted(changes, key=str)


@pytest.mark.parametrize("seed", range(50))
def test_silence_is_the_same_in_any_order_of_arrival(seed):
    """A large batch comes in chunks, and a later chunk may hold earlier snapshots."""
    rng = random.Random(seed)
    days = [0, 10, 20, 40, 52]
    rng.shuffle(days)
    step, state = followups._await_silence(14), None
    for day in days:
        state, found, _ = step(state, [(day, day, False, "Ann", "1", None)], -1)
        assert not found
    assert sorted(step(state, [], 1000)[1]) == [(20, "Ann", "1"), (52, "Ann", "1")]


def test_state_has_no_more_partitions_than_the_cores_need(spark, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    opened, booked = builders.pipeline(spark, [{"opp_id": "a"}]), builders.bookings(spark, [{"opp_id": "b"}])
    opened.write.parquet(f"{tmp_path}/open")
    booked.write.parquet(f"{tmp_path}/booked")
    sources = [spark.readStream.schema(df.schema).parquet(f"{tmp_path}/{name}") for name, df in (("open", opened), ("booked", booked))]
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = followups.start_silence_alerts(*sources, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    held = query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"]
    assert held == min(60, followups.TASKS_A_CORE * spark.sparkContext.defaultParallelism)


def test_a_pause_of_exactly_the_gap_joins_a_spell(spark, tmp_path):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    hours = {"Ann": (0, 72, 144), "Bo": (0, 73), None: (0, 2000)}
    rows = [(m, start + dt.timedelta(hours=h), h) for m, hs in hours.items() for h in hs]
    spark.createDataFrame(rows, "manager string, corrected_at timestamp, acv_change int").selectExpr(
        "manager", "corrected_at", "cast(acv_change as decimal(18,2)) acv_change").write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(followups.CORRECTIONS).parquet(f"{tmp_path}/in")
    followups.start_correction_spells(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = followups.read_correction_spells(spark, f"{tmp_path}/out").collect()
    assert sorted((r.manager, r.corrections, int(r.acv_change)) for r in found) == [("Ann", 3, 216), ("Bo", 1, 0), ("Bo", 1, 73)]
