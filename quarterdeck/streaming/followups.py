"""Following opportunities through time: bookings awaited, silences and correction spells.

All three jobs decide something only once time has passed it, so batches may split the rows in
any way. Time is the arrival time (``loaded_at``) up to which every stream has come, less
``delay``, how far rows may arrive out of order. Each opportunity's open questions are its state;
a timer wakes it when the next answer is due, also without a new row of that opportunity. A row
without an opportunity id belongs to no opportunity and only moves time on. Opportunities are
dealt to ``groups``, whose number must stay the same for a checkpoint.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarterdeck.functions.money import money
from quarterdeck.model import MONEY_SQL
from quarterdeck.operators import cleaning
from quarterdeck.streaming.sinks import batch_writer, read_appended

DAY = 86_400_000_000  # microseconds
GROUPS = 512  # that opportunities are dealt to by a hash of their ids; more for many millions of open ones
TASKS_A_CORE = 4  # partitions of a new query's state
DETAILS = ("reporting_manager", "net_new_acv_usd", "close_date")
CORRECTIONS = f"manager string, corrected_at timestamp, acv_change {MONEY_SQL}"


def _arrivals(cleaned: DataFrame, booked: bool, delay: str, groups: int, details: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one stream: opportunity, arrival time in microseconds, row_index, booked, and
    those of manager, ACV and close date that are named in ``details`` (null otherwise)."""
    def detail(name: str) -> Column:
        return (F.col(name) if name in details else F.lit(None)).cast("string").alias(name)

    return cleaned.withWatermark("loaded_at", delay).select(
        F.pmod(F.xxhash64("opp_id"), F.lit(groups)).alias("dealt_to"), "loaded_at", "opp_id", F.unix_micros("loaded_at").alias("at"),
        "row_index", F.lit(booked).alias("booked"), *map(detail, DETAILS))


def _values(column: pd.Series) -> list:
    """A column's values with null as None; whole numbers beside nulls arrive as floats."""
    return [None if x != x else int(x) for x in column] if column.dtype.kind == "f" else column.tolist()


def _pack(entries: list) -> bytes:
    return zlib.compress(json.dumps(entries).encode(), 1)


def _unpack(packed: bytes) -> list:
    return json.loads(zlib.decompress(packed))


def _follow(arrivals: DataFrame, step: Callable, output: str) -> DataFrame:
    """Run ``step(state, rows, now)`` for every opportunity with new rows or a due timer.

    It returns the new state (None to forget the opportunity), output rows and when to wake it
    next (None for never). ``rows`` come in chunks, so an opportunity with very many is fine.
    Rows without an id are handed on as ``step(state, None, now)``. Handing a group's state to
    Python takes Spark far longer than a step, so a group holds many opportunities. Those that
    wait for no time are kept apart and only read when rows arrive.
    """
    names = [f.split()[0] for f in output.split(", ")]

    def run(_: tuple, chunks: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        now = held.getCurrentWatermarkMs() * 1000
        due, parts = held.get if held.exists else (_pack([]), [])
        waiting, settled = {opp: (state, wake) for opp, state, wake in _unpack(due)}, {}
        if not held.hasTimedOut:
            for part in parts:
                settled.update(_unpack(part))
            parts = []
        found = []

        def advance(opp: str | None, rows: list[tuple]) -> None:
            state = waiting.pop(opp)[0] if opp in waiting else settled.pop(opp, None)
            state, out, wake = step(state, None if opp is None else rows, now)
            found.extend((opp, *r) for r in out)
            if state is not None and wake is None:
                settled[opp] = state
            elif state is not None:
                waiting[opp] = (state, wake)

        for chunk in [] if held.hasTimedOut else chunks:
            arrived = defaultdict(list)
            opps, *cells = (_values(chunk[c]) for c in ("opp_id", "at", "row_index", "booked", *DETAILS))
            for opp, row in zip(opps, zip(*cells)):
                arrived[opp].append(row)
            for opp, rows in arrived.items():
                advance(opp, rows)
        for opp in [o for o, (_, wake) in waiting.items() if wake <= now]:
            advance(opp, [])
        if settled:
            parts = [*parts, _pack(list(settled.items()))]
        if waiting or parts:
            held.update((_pack([(opp, *kept) for opp, kept in waiting.items()]), parts))
            if waiting:
                held.setTimeoutTimestamp(max(-(-min(w for _, w in waiting.values()) // 1000), now // 1000 + 1))
        elif held.exists:
            held.remove()
        if found:
            yield pd.DataFrame([r + (None,) * (len(names) - len(r)) for r in found], columns=names, dtype=object)

    return arrivals.groupBy("dealt_to").applyInPandasWithState(run, output, "waiting binary, settled array<binary>", "append", GroupStateTimeout.EventTimeTimeout)


def _await_booking(wait: int) -> Callable:
    """The state holds the first snapshot and the bookings that may be its booking."""
    def step(state: dict | None, rows: list[tuple] | None, now: int):
        if rows is None:
            return None, [], None
        state = state or {"first": None, "booked": []}
        if state.get("done"):
            return state, [], None
        for at, row_index, booked, _, acv, _ in rows:
            if booked:
                state["booked"].append([at, row_index, acv])
            elif state["first"] is None or [at, row_index] < state["first"][:2]:
                state["first"] = [at, row_index, acv]
        first = state["first"]
        if first is None:
            # A snapshot still to come is later than these bookings.
            state["booked"] = [b for b in state["booked"] if b[0] > now]
            return (state, [], max(b[0] for b in state["booked"])) if state["booked"] else (None, [], None)
        end = first[0] + wait
        due = min((b for b in state["booked"] if first[0] <= b[0] <= end), default=None)
        # An earlier first snapshot may still come, and with it an earlier booking counts.
        state["booked"] = [b for b in state["booked"] if now < b[0] < first[0]] + ([due] if due else [])
        answer = due[0] if due else end
        if answer > now:
            return state, [], answer
        return {"done": True}, [(first[0], first[2], due and due[0], due and due[2])], None
    return step


def _joined(runs: list[list], patience: int) -> list[list]:
    """Runs of snapshots without a silence between them, made of runs in any order."""
    runs.sort(key=lambda r: r[0])
    out = runs[:1]
    for run in runs[1:]:
        last = out[-1]
        if run[0] > last[1] + patience:
            out.append(run)
        elif run[1:3] > last[1:3]:
            last[1:] = run[1:]
    return out


def _await_silence(patience: int) -> Callable:
    """The state holds the time of the first booking and runs of snapshots: the time of the first
    one, and time, row_index, manager and ACV of the last one, after which silence may fall."""
    def step(state: list | None, rows: list[tuple] | None, now: int):
        if rows is None:
            return None, [], None
        booked, runs = state or (None, [])
        for at, row_index, is_booked, manager, acv, _ in rows:
            if not is_booked:
                runs.append([at, at, row_index, manager, acv])
            elif booked is None or at < booked:
                booked = at
        if len(runs) > 1:
            runs = _joined(runs, patience)
        alerts, kept, wake = [], [], None
        for run in runs:
            end = run[1] + patience
            if booked is not None and booked <= end:
                # It raises no alert, but a snapshot still to come may lie before it and is not silent then.
                end = run[0]
            elif end <= now:
                alerts.append((run[1], run[3], run[4]))
            if end > now:
                kept.append(run)
                wake = end if wake is None else min(wake, end)
        return ([booked, kept] if kept or booked is not None else None), alerts, wake
    return step


def _corrections(state: dict | None, rows: list[tuple] | None, now: int):
    """The state holds the latest decided version of the deal and the rows not yet in order."""
    if rows is None:
        # Once time has moved on, say how far.
        return ({}, [], now + 1) if state is None else (None, [(None, now)], None)
    state = state or {"last": None, "waiting": []}
    waiting = sorted([*state["waiting"], *([at, row, manager, acv, close] for at, row, _, manager, acv, close in rows)], key=lambda r: r[:2])
    found = []
    for at, row, manager, acv, close in (r for r in waiting if r[0] <= now):
        last = state["last"]
        if last and [acv, close] != last and manager is not None:
            found.append((manager, at, acv, last[0]))
        state["last"] = [acv, close]
    state["waiting"] = [r for r in waiting if r[0] > now]
    return state, found, state["waiting"][0][0] if state["waiting"] else None


def _append(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that appends to ``folder``.

    Each partition of state costs a batch some 0.3 s of a core whatever it holds, so there are
    ``TASKS_A_CORE`` for each core, and no more than ``spark.sql.shuffle.partitions``. A query takes
    over that setting when it first starts, and its checkpoint keeps it.
    """
    writer = df.writeStream.outputMode("append").foreachBatch(batch_writer({folder: lambda b: b})).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    spark, name = df.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), TASKS_A_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, usual)


def start_booking_followup(raw_pipeline: DataFrame, raw_bookings: DataFrame, folder: str, checkpoint: str, wait_days: int = 90,
                           delay: str = "1 day", trigger: dict | None = None, groups: int = GROUPS) -> StreamingQuery:
    """Report each opportunity once: when its first booking within ``wait_days`` of its first
    snapshot is certain (status booked), or when the wait ends without one (expired).

    Of a reported opportunity only a mark is kept, so that later snapshots don't start a new wait.
    """
    arrivals = _arrivals(cleaning.clean_pipeline(raw_pipeline), False, delay, groups, ("net_new_acv_usd",)).unionByName(
        _arrivals(cleaning.clean_bookings(raw_bookings), True, delay, groups, ("net_new_acv_usd",)))
    found = _follow(arrivals, _await_booking(wait_days * DAY), "opp_id string, first_at bigint, expected string, booked_at bigint, booked string")
    return _append(found, folder, checkpoint, trigger)


def read_booking_followup(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder).select(
        "opp_id", F.timestamp_micros("first_at").alias("first_seen"), money("expected").alias("expected_acv"),
        F.timestamp_micros("booked_at").alias("booked_at"), money("booked").alias("booked_acv"),
        F.when(F.col("booked_at").isNull(), "expired").otherwise("booked").alias("status"))


def start_silence_alerts(raw_pipeline: DataFrame, raw_bookings: DataFrame, folder: str, checkpoint: str, patience_days: int = 14,
                         delay: str = "1 day", trigger: dict | None = None, groups: int = GROUPS) -> StreamingQuery:
    """Alert when ``patience_days`` have passed since an opportunity's last row and it isn't booked.

    Of a booked opportunity only the time of its booking is kept.
    """
    arrivals = _arrivals(cleaning.clean_pipeline(raw_pipeline), False, delay, groups, ("reporting_manager", "net_new_acv_usd")).unionByName(
        _arrivals(cleaning.clean_bookings(raw_bookings), True, delay, groups))
    found = _follow(arrivals, _await_silence(patience_days * DAY), "opp_id string, last_at bigint, manager string, acv string")
    alerts = found.withColumn("alert_at", F.col("last_at") + patience_days * DAY)
    return _append(alerts, folder, checkpoint, trigger)


def read_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder).select(
        "opp_id", F.timestamp_micros("last_at").alias("last_seen"), F.timestamp_micros("alert_at").alias("alert_at"), "manager",
        money("acv").alias("expected_acv"))


def start_corrections(raw_bookings: DataFrame, folder: str, checkpoint: str, delay: str = "1 day", trigger: dict | None = None,
                      groups: int = GROUPS) -> StreamingQuery:
    """Append every correction of a booked deal's value or close date, with its own manager.

    The folder is written exactly once per row, so it can be read as a stream (``CORRECTIONS``).
    Rows without a manager carry only the time up to which all corrections are out.
    """
    arrivals = _arrivals(cleaning.clean_bookings(raw_bookings), True, delay, groups, DETAILS)
    found = _follow(arrivals, _corrections, "opp_id string, manager string, corrected_at bigint, acv string, earlier string")
    change = F.coalesce(money("acv"), F.lit(0)) - F.coalesce(money("earlier"), F.lit(0))
    rows = found.select("manager", F.timestamp_micros("corrected_at").alias("corrected_at"), money(change).alias("acv_change"))
    return rows.writeStream.outputMode("append").format("parquet").option("path", folder).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_correction_spells(corrections: DataFrame, folder: str, checkpoint: str, gap: str = "72 hours", delay: str = "1 day",
                            trigger: dict | None = None) -> StreamingQuery:
    """Join a manager's corrections into spells without a pause longer than ``gap``, and report
    each spell once no further correction can join it."""
    spells = corrections.withWatermark("corrected_at", delay).groupBy("manager", F.session_window("corrected_at", gap)).agg(
        F.min("corrected_at").alias("first_at"), F.max("corrected_at").alias("last_at"),
        F.count(F.lit(1)).alias("corrections"), money(F.sum("acv_change")).alias("acv_change"))
    return _append(spells.drop("session_window"), folder, checkpoint, trigger)


def read_correction_spells(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder).where(F.col("manager").isNotNull())
