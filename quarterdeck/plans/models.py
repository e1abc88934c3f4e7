"""Learned views of the pipeline: which open opportunities are likely to be booked, and
where each series is likely to land at quarter end.

Features are built with DataFrame aggregates over the snapshot and booking history;
models are fitted with Spark ML, whose estimators aggregate over partitions, so no
training data passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import quarter_start, utc_date
from quarterdeck.functions.money import money
from quarterdeck.model import Period
from quarterdeck.operators import pacing
from quarterdeck.operators.lookups import attach_channel, manager_channels
from quarterdeck.operators.versions import latest_by, latest_per_week

NUMERIC = ["weeks_seen", "last_acv", "acv_change", "slip_days", "age_days", "days_to_close", "invalid"]


def opportunity_features(pipeline: DataFrame) -> DataFrame:
    """One row per opportunity summarising its snapshot history."""
    weekly = latest_per_week(pipeline, keep=[
        "net_new_acv_usd", "close_date", "created_date", "reporting_region", "product_flag", "dq_check"])
    per = weekly.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("weeks_seen"),
        F.max("week_start").alias("last_week"),
        F.max_by("net_new_acv_usd", "week_start").alias("_last_acv"),
        F.min_by("net_new_acv_usd", "week_start").alias("_first_acv"),
        F.min_by("close_date", "week_start").alias("first_close"),
        F.max_by("close_date", "week_start").alias("last_close"),
        F.max_by("created_date", "week_start").alias("_created"),
        F.max_by("reporting_region", "week_start").alias("region"),
        F.max_by("product_flag", "week_start").alias("product"),
        F.max_by(F.col("dq_check") == "Failed", "week_start").alias("_invalid"),
    )
    return per.select(
        "opp_id", "region", "product", "last_week", "last_close",
        F.col("weeks_seen").cast("double"),
        F.coalesce(F.col("_last_acv").cast("double"), F.lit(0.0)).alias("last_acv"),
        F.coalesce((F.col("_last_acv") - F.col("_first_acv")).cast("double"), F.lit(0.0)).alias("acv_change"),
        F.coalesce(F.datediff("last_close", "first_close").cast("double"), F.lit(0.0)).alias("slip_days"),
        F.coalesce(F.datediff("last_week", "_created").cast("double"), F.lit(0.0)).alias("age_days"),
        F.coalesce(F.datediff("last_close", "last_week").cast("double"), F.lit(0.0)).alias("days_to_close"),
        F.coalesce(F.col("_invalid").cast("double"), F.lit(0.0)).alias("invalid"),
    )


def _classifier() -> Pipeline:
    stages = [
        StringIndexer(inputCols=["region", "product"], outputCols=["_ri", "_pi"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ri", "_pi"], outputCols=["_rv", "_pv"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "_rv", "_pv"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="won", maxIter=25, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def labelled_opportunities(pipeline: DataFrame, raw_bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of every opportunity and whether it was booked, as known before ``as_of``."""
    booked = raw_bookings.where(utc_date("loaded_at") < F.lit(as_of)).select(F.col("opp_id").alias("_bid")).distinct()
    feats = opportunity_features(pipeline.where((F.col("week_start") < F.lit(as_of)) & (utc_date("loaded_at") < F.lit(as_of))))
    return feats.join(booked, feats["opp_id"] == booked["_bid"], "left").withColumn(
        "won", F.col("_bid").isNotNull().cast("double")
    ).drop("_bid")


def opp_win_model(pipeline: DataFrame, raw_bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Fit on opportunities whose expected close passed before ``as_of`` (their outcome
    is known) and score those still expected to close on or after it. Nothing that arrived
    since is used, and opportunities booked by then are not scored."""
    data = labelled_opportunities(pipeline, raw_bookings, as_of)
    known = F.coalesce(F.col("last_close") < F.lit(as_of), F.lit(False))
    train = data.where(known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _classifier().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(data.where(~known & (F.col("won") == 0)))
    p = vector_to_array("probability").getItem(1)
    return scored.select(
        "opp_id", "region", "product", "last_week", "last_close", money(F.col("last_acv")).alias("acv"),
        p.alias("win_probability"), money(F.col("last_acv") * p).alias("expected_acv"),
    )


def _open_value(pipeline: DataFrame, bookings: DataFrame, day_of_quarter: int) -> DataFrame:
    """Per calendar quarter and series: value of the opportunities that were open on the given
    day of the quarter and expected to close in its rest."""
    rows = pipeline.where(F.col("close_date").isNotNull()).withColumn("quarter_start", quarter_start(F.col("close_date")))
    day = F.date_add("quarter_start", day_of_quarter - 1)
    rows = rows.where((F.col("week_start") <= day) & (utc_date("loaded_at") <= day))
    latest = latest_by(rows, ["opp_id", "quarter_start"], ["week_start", "loaded_at", "row_index"],
                       keep=["reporting_region", "product_flag", "reporting_manager", "net_new_acv_usd", "close_date"])
    late = latest.where((F.col("net_new_acv_usd") > 0) & (F.col("close_date") > F.date_add("quarter_start", day_of_quarter - 1)))
    sums = late.groupBy("quarter_start", F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"), "reporting_manager").agg(
        F.sum("net_new_acv_usd").cast("double").alias("open_value"))
    channels = attach_channel(sums, manager_channels(bookings), "reporting_manager", "UNKNOWN")
    return channels.groupBy("quarter_start", *pacing.SERIES).agg(F.sum("open_value").alias("open_value"))


def _to_date_features(bookings: DataFrame, day_of_quarter: int) -> DataFrame:
    """Per calendar quarter and series: bookings and deals in the first days, and the
    quarter's final net bookings."""
    rows = pacing.conform_bookings(bookings).where(F.col("calendar_day").isNotNull()).withColumn(
        "quarter_start", quarter_start(F.col("calendar_day"))
    )
    early = F.datediff("calendar_day", "quarter_start") < day_of_quarter
    return rows.groupBy("quarter_start", *pacing.SERIES).agg(
        F.coalesce(F.sum(F.when(early, F.col("acv"))), F.lit(0)).cast("double").alias("booked_to_date"),
        F.count(F.when(early, 1)).cast("double").alias("deals_to_date"),
        F.coalesce(F.sum("acv"), F.lit(0)).cast("double").alias("quarter_total"),
    ).where(F.col("region").isNotNull() & F.col("product").isNotNull() & F.col("channel_type").isNotNull())


def bookings_forecast_model(bookings: DataFrame, pipeline: DataFrame, forecast_by_dims: DataFrame, period: Period,
                            as_of: dt.date) -> DataFrame:
    """Regress quarter-end bookings on bookings to the same day of earlier quarters and on the
    value open on that day, then project the period's series from their bookings up to ``as_of``."""
    day = (as_of - period.start).days + 1
    history = _to_date_features(bookings, day).join(
        _open_value(pipeline, bookings, day), ["quarter_start", *pacing.SERIES], "left").fillna({"open_value": 0.0})
    assembler = VectorAssembler(inputCols=["booked_to_date", "deals_to_date", "open_value"], outputCol="features")
    train = assembler.transform(history.where(F.col("quarter_start") < F.lit(period.start)))
    model = LinearRegression(featuresCol="features", labelCol="quarter_total", regParam=0.1).fit(train)
    current = assembler.transform(history.where(F.col("quarter_start") == F.lit(period.start)))
    predicted = model.transform(current).select(
        *pacing.SERIES, money(F.col("booked_to_date")).alias("booked_to_date"),
        money(F.col("prediction")).alias("predicted_bookings"),
    )
    submitted = forecast_by_dims.where(F.col("level") == "region").select(*pacing.SERIES, "forecast")
    return predicted.join(submitted, list(pacing.SERIES), "left").withColumn(
        "model_minus_forecast", money(F.col("predicted_bookings") - F.col("forecast"))
    )
