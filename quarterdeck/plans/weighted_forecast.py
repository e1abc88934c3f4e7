"""A quarter's bookings forecast from open opportunities, each weighted by its chance of being won.

The chance is learned from how opportunities that were open at the start of earlier quarters
ended: amounts that shrink and close dates that slip make a win less likely. For each quarter,
only rows that had arrived before it began are used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import utc_date
from quarterdeck.functions.money import money
from quarterdeck.operators.lookups import attach_channel, manager_channels
from quarterdeck.sources.sinks import ensure_checkpoint_dir

# Earlier quarters a model learns from.
HISTORY = 6
NUMERIC = ["acv_log", "acv_trend", "slipped", "slip_days", "weeks_open", "days_to_close"]


def quarters_before(start: dt.date, count: int = HISTORY) -> list[dt.date]:
    """First days of the ``count`` quarters before the one that begins on ``start``."""
    months = [start.year * 12 + start.month - 1 - 3 * i for i in range(1, count + 1)]
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def open_at_start(snapshots: DataFrame, results: DataFrame, quarters: list[dt.date]) -> DataFrame:
    """Opportunities open at the start of each quarter and expected to close in it, with what their
    snapshots told by then and whether they were won in the quarter (``won``, 0 or 1)."""
    starts = F.array(*[F.lit(q) for q in quarters])
    known = snapshots.where(F.col("week_start").isNotNull()).withColumn("arrived", utc_date("loaded_at"))
    known = known.withColumn("quarter_start", F.explode(F.filter(starts, lambda q: q > F.col("arrived"))))
    order = F.struct("week_start", "loaded_at", "row_index")
    latest = F.struct("reporting_region", "product_flag", "reporting_manager", "net_new_acv_usd", "close_date", "week_start")
    states = known.groupBy("quarter_start", "opp_id").agg(
        F.max_by(latest, order).alias("last"),
        F.min("week_start").alias("first_week"),
        F.min_by("net_new_acv_usd", F.when(F.col("net_new_acv_usd") > 0, order)).alias("first_acv"),
        F.min_by("close_date", F.when(F.col("close_date").isNotNull(), order)).alias("first_close"),
    ).select("quarter_start", "opp_id", "last.*", "first_week", "first_acv", "first_close")
    due = (F.col("close_date") >= F.col("quarter_start")) & (F.col("close_date") < F.add_months("quarter_start", 3))
    states = states.where((F.col("net_new_acv_usd") > 0) & due)

    arrived = utc_date("loaded_at")
    ends = results.groupBy(F.col("opp_id").alias("_ended")).agg(
        F.min(arrived).alias("_first_end"), F.min(F.when(F.lower(F.trim("result")) == "won", arrived)).alias("_first_win"))
    joined = states.join(ends, states["opp_id"] == ends["_ended"], "left")
    still_open = F.coalesce(F.col("_first_end") >= F.col("quarter_start"), F.lit(True))
    won = F.coalesce(F.col("_first_win") < F.add_months("quarter_start", 3), F.lit(False))
    acv, slip = F.col("net_new_acv_usd").cast("double"), F.datediff("close_date", "first_close")
    return joined.where(still_open).select(
        "quarter_start", "opp_id", F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"),
        "reporting_manager", F.col("net_new_acv_usd").alias("acv"), won.cast("double").alias("won"),
        F.log(acv).alias("acv_log"),
        F.log(acv / F.col("first_acv").cast("double")).alias("acv_trend"),
        (slip > 0).cast("double").alias("slipped"),
        F.sqrt(F.greatest(slip, F.lit(0)).cast("double")).alias("slip_days"),
        F.datediff("week_start", "first_week").cast("double").alias("weeks_open"),
        F.datediff("close_date", "quarter_start").cast("double").alias("days_to_close"),
    )


def with_chances(opportunities: DataFrame, start: dt.date) -> DataFrame:
    """Opportunities open on ``start`` with their chance of being won in the quarter (``chance``),
    learned from the quarters before it. Without any earlier quarter the chance is one half."""
    past = opportunities.where(F.col("quarter_start").isin(quarters_before(start)))
    current = opportunities.where(F.col("quarter_start") == F.lit(start))
    if past.isEmpty():
        return current.withColumn("chance", F.lit(0.5))
    model = Pipeline(stages=[
        StringIndexer(inputCols=["region", "product"], outputCols=["_region", "_product"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_region", "_product"], outputCols=["_regions", "_products"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "_regions", "_products"], outputCol="features"),
        LogisticRegression(labelCol="won", regParam=0.003, maxIter=50),
    ]).fit(past)
    scored = model.transform(current)
    return scored.select(*opportunities.columns, vector_to_array("probability").getItem(1).alias("chance"))


def weighted_forecast(snapshots: DataFrame, results: DataFrame, bookings: DataFrame, plan: DataFrame,
                      start: dt.date, back_tests: int = 1) -> DataFrame:
    """Open, weighted and won ACV per series for the quarter that begins on ``start`` and for
    ``back_tests`` quarters before it, whose outcome is known.

    ``plan`` holds the submitted ``forecast`` and ``target`` of the quarter by region, product and
    channel. An opportunity counts once for each channel of its manager. ``won_acv`` is null for
    the quarter itself, as forecast and target are for the back-tests.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    tested = quarters_before(start, back_tests)
    states = open_at_start(snapshots, results, [start, *quarters_before(start, back_tests + HISTORY)]).checkpoint()
    scored = with_chances(states, start)
    for quarter in tested:
        scored = scored.unionByName(with_chances(states, quarter))
    acv = F.col("acv").cast("double")
    sums = scored.groupBy("quarter_start", "region", "product", "reporting_manager").agg(
        F.sum("acv").alias("open"), F.sum(acv * F.col("chance")).alias("weighted"), F.sum(F.when(F.col("won") == 1, F.col("acv"))).alias("won"))
    series = attach_channel(sums, manager_channels(bookings), "reporting_manager", "UNKNOWN").groupBy(
        "quarter_start", "region", "product", "channel_type").agg(
        money(F.sum("open")).alias("open_acv"), money(F.sum("weighted")).alias("weighted_acv"),
        money(F.coalesce(F.sum("won"), F.lit(0))).alias("won_acv"))
    is_current = F.col("quarter_start") == F.lit(start)
    plans = plan.select(F.lit(start).alias("_start"), *[F.col(c).alias(f"_{c}") for c in ("region", "product", "channel_type")], "forecast", "target")
    same = [series[c] == plans[f"_{c}"] for c in ("region", "product", "channel_type")]
    return series.join(plans, [series["quarter_start"] == plans["_start"], *same], "left").select(
        "quarter_start", "region", "product", "channel_type", "open_acv", F.least("weighted_acv", "open_acv").alias("weighted_acv"),
        F.when(~is_current, F.col("won_acv")).alias("won_acv"), "forecast", "target")
