"""Analyses over the weekly open-opportunity snapshots, alone and against bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import in_period, month_start, utc_date
from quarterdeck.functions.money import money, safe_ratio, share
from quarterdeck.model import Period
from quarterdeck.operators import pacing
from quarterdeck.operators.lookups import attach_channel, manager_channels
from quarterdeck.operators.versions import current_open_opps, latest_deal_versions, latest_per_week

TRACKED = ["net_new_acv_usd", "close_date", "reporting_region", "reporting_manager", "product_flag"]


def _positive_sum(col: str = "net_new_acv_usd") -> F.Column:
    return money(F.sum(F.when(F.col(col) > 0, F.col(col))))


def close_date_slippage(pipeline: DataFrame, period: Period) -> DataFrame:
    """First and last snapshot close dates per opportunity and how far they moved."""
    rows = latest_per_week(pipeline.where(F.col("close_date").isNotNull()), keep=["close_date"])
    per = rows.groupBy("opp_id").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.min_by("close_date", "week_start").alias("first_close"),
        F.max_by("close_date", "week_start").alias("last_close"),
    )
    left = in_period(F.col("first_close"), period) & (F.col("last_close") > F.lit(period.end))
    return per.select(
        "opp_id", "first_week", "last_week", "first_close", "last_close",
        F.datediff("last_close", "first_close").cast("int").alias("slip_days"), left.alias("left_period"),
    )


def opp_change_history(pipeline: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of weeks with unchanged tracked values."""
    weekly = latest_per_week(pipeline, keep=TRACKED)
    by_opp = Window.partitionBy("opp_id").orderBy("week_start")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_opp))
    starts = weekly.withColumn("_first", F.row_number().over(by_opp) == 1).withColumn("_changed", changed).where(
        F.col("_first") | F.col("_changed")
    )
    versions = starts.withColumn("valid_to", F.lead("week_start").over(by_opp))
    return versions.select(
        "opp_id", F.col("week_start").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *TRACKED,
    )


def opp_conversion(pipeline: DataFrame, bookings: DataFrame, raw_bookings: DataFrame, period: Period) -> DataFrame:
    opps = current_open_opps(pipeline, keep=["reporting_region", "product_flag", "net_new_acv_usd", "close_date"]).where(
        in_period(F.col("close_date"), period)
    )
    booked_ids = raw_bookings.select(F.col("opp_id").alias("_bid")).distinct()
    won_acv = latest_deal_versions(bookings, keep=["net_new_acv_usd"]).select(F.col("opp_id").alias("_wid"), F.col("net_new_acv_usd").alias("_wacv"))
    rows = opps.join(booked_ids, opps["opp_id"] == booked_ids["_bid"], "left").join(
        won_acv, opps["opp_id"] == won_acv["_wid"], "left"
    )
    won = F.col("_bid").isNotNull()
    per = rows.groupBy(F.col("reporting_region").alias("region"), F.col("product_flag").alias("product")).agg(
        F.count(F.lit(1)).alias("opps"), F.count(F.when(won, 1)).alias("won_opps"),
        money(F.sum("net_new_acv_usd")).alias("open_acv"), money(F.sum(F.when(won, F.col("_wacv")))).alias("won_acv"),
    )
    return per.select("region", "product", "opps", "won_opps",
                      safe_ratio(F.col("won_opps"), F.col("opps"), 4, "decimal(10,4)").alias("win_rate"),
                      "open_acv", "won_acv")


def open_opps_weekly_trend(pipeline: DataFrame) -> DataFrame:
    rows = latest_per_week(pipeline, keep=["reporting_region", "product_flag", "net_new_acv_usd", "dq_check"])
    return rows.groupBy("week_start", F.col("reporting_region").alias("region"), F.col("product_flag").alias("product")).agg(
        F.count(F.lit(1)).alias("opps"), _positive_sum().alias("open_acv"),
        F.count(F.when(F.col("dq_check") == "Failed", 1)).alias("invalid_rows"),
    )


def open_opp_aging(pipeline: DataFrame, week: dt.date) -> DataFrame:
    rows = latest_per_week(pipeline.where(F.col("week_start") == F.lit(week)), keep=["reporting_region", "created_date", "net_new_acv_usd"])
    age = F.datediff("week_start", "created_date")
    band = (
        F.when(F.col("created_date").isNull(), "unknown").when(age < 0, "negative").when(age <= 30, "0-30")
        .when(age <= 90, "31-90").when(age <= 180, "91-180").when(age <= 365, "181-365").otherwise("over 365")
    )
    return rows.groupBy(F.col("reporting_region").alias("region"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("opps"), _positive_sum().alias("open_acv")
    )


def opp_creation_by_month(pipeline: DataFrame) -> DataFrame:
    rows = current_open_opps(pipeline, keep=["created_date", "reporting_region", "product_flag", "net_new_acv_usd"]).where(
        F.col("created_date").isNotNull()
    )
    return rows.groupBy(
        month_start(F.col("created_date")).alias("month"), F.col("reporting_region").alias("region"),
        F.col("product_flag").alias("product"),
    ).agg(F.count(F.lit(1)).alias("created_opps"), _positive_sum().alias("created_acv"))


def snapshot_completeness(pipeline: DataFrame) -> DataFrame:
    rows = pipeline.where(F.col("week_start").isNotNull())
    late = utc_date("loaded_at") > F.date_add("week_start", 7)
    per = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("opp_id").alias("opps"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    pairs = rows.select("week_start", "opp_id").distinct()
    prev_pairs = pairs.select(F.date_add("week_start", 7).alias("_w"), F.col("opp_id").alias("_o"))
    carried = pairs.join(prev_pairs, (pairs["week_start"] == prev_pairs["_w"]) & (pairs["opp_id"] == prev_pairs["_o"])).groupBy(
        "week_start"
    ).agg(F.count(F.lit(1)).alias("_carried"))
    prev = per.select(F.date_add("week_start", 7).alias("_pw"), F.col("opps").alias("prev_opps"))
    out = per.join(prev, per["week_start"] == prev["_pw"], "left").join(carried, "week_start", "left")
    return out.select(
        "week_start", "rows", "opps", (F.col("rows") - F.col("opps")).alias("repeated_rows"), "late_rows", "prev_opps",
        F.when(F.col("prev_opps").isNotNull(), F.coalesce("_carried", F.lit(0))).cast("bigint").alias("carried_opps"),
    )


def coverage_by_manager(pipeline: DataFrame, bookings: DataFrame, period: Period) -> DataFrame:
    opps = current_open_opps(pipeline, keep=["reporting_manager", "net_new_acv_usd", "close_date"]).where(
        in_period(F.col("close_date"), period) & F.col("reporting_manager").isNotNull()
    )
    open_side = opps.groupBy(F.col("reporting_manager").alias("manager")).agg(
        _positive_sum().alias("open_acv"), F.count(F.lit(1)).alias("_opps")
    )
    booked_side = bookings.where(in_period(F.col("close_date"), period) & F.col("reporting_manager").isNotNull()).groupBy(
        F.col("reporting_manager").alias("manager")
    ).agg(money(F.sum("net_new_acv_usd")).alias("booked"), F.lit(True).alias("_has_booked"))
    known = bookings.where(F.col("reporting_manager").isNotNull()).select(F.col("reporting_manager").alias("manager")).distinct().withColumn("_known", F.lit(True))
    out = open_side.join(booked_side, "manager", "full").join(known, "manager", "left")
    return out.select(
        "manager", "open_acv", F.coalesce("_opps", F.lit(0)).alias("open_opps"), "booked",
        F.coalesce("_known", F.lit(False)).alias("known_in_bookings"),
    )


def bookings_without_opp_history(bookings: DataFrame, raw_pipeline: DataFrame, period: Period) -> DataFrame:
    deals = latest_deal_versions(
        bookings, keep=["reporting_region", "product_flag", "deal_type", "net_new_acv_usd", "close_date"]
    ).where(in_period(F.col("close_date"), period))
    seen = raw_pipeline.select(F.col("opp_id").alias("_seen")).distinct()
    rows = deals.join(seen, deals["opp_id"] == seen["_seen"], "left")
    untracked = F.col("_seen").isNull()
    per = rows.groupBy(
        F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"), F.col("deal_type").alias("channel_type")
    ).agg(
        F.count(F.lit(1)).alias("deals"), F.count(F.when(untracked, 1)).alias("untracked_deals"),
        money(F.sum(F.when(untracked, F.col("net_new_acv_usd")))).alias("untracked_acv"),
    )
    return per.withColumn("untracked_share", share(F.col("untracked_deals"), F.col("deals")))


def quarter_landing_projection(bookings: DataFrame, pipeline: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """Straight-line landing from bookings to date beside the open value still to close."""
    series = pacing.active_series(bookings, period).where(
        F.col("region").isNotNull() & F.col("product").isNotNull() & F.col("channel_type").isNotNull()
    )
    elapsed_days = (as_of - period.start).days + 1
    to_date = pacing.in_period_bookings(bookings, Period(period.start, as_of)).groupBy(*pacing.SERIES).agg(
        money(F.sum("acv")).alias("_booked")
    )
    remaining = current_open_opps(
        pipeline, keep=["reporting_region", "product_flag", "reporting_manager", "net_new_acv_usd", "close_date"]
    ).where(
        (F.col("net_new_acv_usd") > 0) & (F.col("close_date") > F.lit(as_of)) & (F.col("close_date") <= F.lit(period.end))
    )
    by_manager = remaining.groupBy(
        F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"), "reporting_manager"
    ).agg(F.sum("net_new_acv_usd").alias("_acv"))
    remaining = attach_channel(by_manager, manager_channels(bookings), "reporting_manager", "UNKNOWN").groupBy(
        *pacing.SERIES).agg(money(F.sum("_acv")).alias("open_remaining"))
    out = series.join(to_date, list(pacing.SERIES), "left").join(remaining, list(pacing.SERIES), "left")
    booked = money(F.coalesce(F.col("_booked"), F.lit(0)))
    landing = F.round(booked * F.lit(period.days) / F.lit(elapsed_days), 2).cast("decimal(18,2)")
    return out.select(*pacing.SERIES, booked.alias("booked_to_date"), landing.alias("linear_landing"), "open_remaining")
