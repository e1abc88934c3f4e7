"""Bridges between two states of the same figure: what moved it, and by how much.

Both reports first reduce the extract to one row per opportunity and quarter or week, with
aggregates that Spark combines map-side. The windows per opportunity run over those rows
alone, so an opportunity id on a large share of the rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import in_period, quarter_start, utc_date
from quarterdeck.functions.money import money
from quarterdeck.model import Period
from quarterdeck.operators.versions import latest_by, latest_per_week


def _total(amount: str | Column, condition: Column | None = None) -> Column:
    """Sum of the amounts that meet the condition; an empty sum is 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return money(F.coalesce(F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)))


def restated_quarters(bookings: DataFrame) -> DataFrame:
    """Bookings of each quarter and region as known when the quarter ended and as known now.

    The difference splits into deals that arrived late, deals that moved into or out of the
    quarter or region, and changed amounts:
    ``current = reported + late + moved_in + revised - moved_out``.
    """
    # Only the last version loaded in a quarter can be the one known at a quarter's end.
    rows = bookings.withColumn("_loaded", quarter_start(utc_date("loaded_at")))
    versions = latest_by(rows, ["opp_id", "_loaded"], ["loaded_at", "row_index"],
                         keep=["reporting_region", "net_new_acv_usd", "close_date"])
    deal = Window.partitionBy("opp_id")
    quarter, following = F.col("quarter_start"), F.col("_next")
    known = versions.select(
        "opp_id", "_loaded", quarter_start(F.col("close_date")).alias("quarter_start"),
        F.col("reporting_region").alias("region"), F.col("net_new_acv_usd").alias("acv"),
        F.lead("_loaded").over(deal.orderBy("_loaded")).alias("_next"), F.min("_loaded").over(deal).alias("_first"),
    ).where(quarter.isNotNull() & F.col("acv").isNotNull())
    at_end = (F.col("_loaded") <= quarter) & (following.isNull() | (following > quarter))
    deals = known.groupBy("opp_id", "quarter_start", "region").agg(
        F.sum(F.when(at_end, F.col("acv"))).alias("then"), F.sum(F.when(following.isNull(), F.col("acv"))).alias("now"),
        F.min("_first").alias("_first"),
    )
    then, now = F.col("then"), F.col("now")
    new = then.isNull() & now.isNotNull()
    unseen = F.col("_first") > quarter
    return deals.where(then.isNotNull() | now.isNotNull()).groupBy("quarter_start", "region").agg(
        _total("then").alias("reported"), _total("now", new & unseen).alias("late"),
        _total("now", new & ~unseen).alias("moved_in"), _total(now - then).alias("revised"),
        _total("then", now.isNull()).alias("moved_out"), _total("now").alias("current"),
    )


def open_value_bridge(pipeline: DataFrame, raw_bookings: DataFrame, period: Period) -> DataFrame:
    """Open value expected to close in the period, from each weekly snapshot to the next.

    Per week and region: ``closing = opening + entered + moved_in + revalued - moved_out -
    booked - dropped``. Opportunities that vanish count as booked if the bookings hold their
    id, else as dropped.
    """
    weekly = latest_per_week(pipeline, keep=["reporting_region", "net_new_acv_usd", "close_date"])
    counted = (F.col("net_new_acv_usd") > 0) & in_period(F.col("close_date"), period)
    rows = weekly.select(
        "opp_id", F.col("week_start").alias("week"), F.col("reporting_region").alias("region"),
        F.when(counted, F.col("net_new_acv_usd")).alias("acv"),
    )
    history = Window.partitionBy("opp_id").orderBy("week")
    state = F.struct("week", "region", "acv")
    rows = rows.withColumns({"_before": F.lag(state).over(history), "_after": F.lead(state).over(history)})
    booked = raw_bookings.select(F.col("opp_id").alias("_booked")).distinct()
    rows = rows.where(F.col("acv").isNotNull()).join(booked, F.col("opp_id") == F.col("_booked"), "left")

    acv, before, after = F.col("acv"), F.col("_before"), F.col("_after")
    was_there = F.coalesce(before["week"] == F.date_sub("week", 7), F.lit(False))
    still_there = F.coalesce(after["week"] == F.date_add("week", 7), F.lit(False))
    stayed = was_there & before["acv"].isNotNull() & before["region"].eqNullSafe(F.col("region"))
    stays = still_there & after["acv"].isNotNull() & after["region"].eqNullSafe(F.col("region"))
    arrival = F.when(stayed, "revalued").when(was_there, "moved_in").otherwise("entered")
    leaving = F.when(stays, "stayed").when(still_there, "moved_out").when(F.col("_booked").isNotNull(), "booked").otherwise("dropped")
    # Each counted row closes its own week and opens the next one.
    sides = F.array(
        F.struct(F.col("week").alias("week_start"), F.lit(True).alias("closes"), arrival.alias("cause"),
                 F.when(stayed, acv - before["acv"]).otherwise(acv).alias("change")),
        F.struct(F.date_add("week", 7).alias("week_start"), F.lit(False).alias("closes"), leaving.alias("cause"), acv.alias("change")),
    )
    moves = rows.select("region", "acv", F.explode(sides).alias("_side")).select("region", "acv", "_side.*")

    def caused(name: str) -> Column:
        return _total("change", F.col("cause") == name).alias(name)

    bridge = moves.groupBy("week_start", "region").agg(
        _total("acv", ~F.col("closes")).alias("opening"), *map(caused, ("entered", "moved_in", "revalued", "moved_out", "booked", "dropped")),
        _total("acv", F.col("closes")).alias("closing"),
    )
    # The week after the last snapshot, or after a gap, has no snapshot to compare with.
    weeks = pipeline.select(F.col("week_start")).distinct()
    return bridge.join(weeks, "week_start", "left_semi")
