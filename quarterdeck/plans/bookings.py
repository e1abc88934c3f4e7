"""Analyses over cleaned bookings: channels, series, trends, rankings, churn, sizes,
arrival lags, outliers, copies and linked deals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import (
    in_period, monday_of, month_start, quarter_end, quarter_start, utc_date,
)
from quarterdeck.functions.money import money, parse_money, safe_ratio, share
from quarterdeck.model import MSG_CHURN_NAME, MSG_REGION_REPAIRED, MSG_RENEWAL, VALID_REGIONS, Period
from quarterdeck.functions.text import null_if_token
from quarterdeck.operators import pacing
from quarterdeck.operators.components import connected_components
from quarterdeck.sources.sinks import ensure_checkpoint_dir
from quarterdeck.operators.lookups import manager_channels
from quarterdeck.operators.rollups import all_subtotals
from quarterdeck.operators.stats import approx_quantiles, exact_median
from quarterdeck.operators.topk import top_k
from quarterdeck.operators.versions import latest_deal_versions

DIMS = ["region", "product", "channel_type"]


def _dims() -> list:
    """Booking columns under their report dimension names."""
    return [
        F.col("reporting_region").alias("region"),
        F.col("product_flag").alias("product"),
        F.col("deal_type").alias("channel_type"),
    ]


def _fired(issue: str) -> F.Column:
    return F.coalesce(F.array_contains(F.col("_dq_issues.issue"), issue), F.lit(False))


def manager_channel_conflicts(bookings: DataFrame) -> DataFrame:
    """Managers selling through two or more channels, with their share of all rows."""
    per_manager = bookings.groupBy("reporting_manager").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count("deal_type").alias("booking_rows"),
        F.array_sort(F.collect_set("deal_type")).alias("channels"),
    )
    total = per_manager.agg(F.sum("_all")).scalar()
    return per_manager.withColumn("_total", total).where(
        F.col("reporting_manager").isNotNull() & (F.size("channels") >= 2)
    ).select(
        F.col("reporting_manager").alias("manager"), "channels", "booking_rows",
        (F.col("booking_rows") / F.col("_total")).alias("share_of_rows"),
    )


def active_series(bookings: DataFrame, period: Period) -> DataFrame:
    return pacing.active_series(bookings, period, with_rows=True)


def last_active_day(bookings: DataFrame, period: Period) -> DataFrame:
    """Latest in-period day with positive net ACV per fully known series."""
    sums = pacing.daily_sums(bookings, period).where(
        F.col("region").isNotNull() & F.col("product").isNotNull() & F.col("channel_type").isNotNull()
    )
    return sums.where(F.col("_day_acv") > 0).groupBy(*DIMS).agg(F.max("calendar_day").alias("last_close_date"))


def weekly_bookings(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("close_date").isNotNull())
    return rows.groupBy(monday_of(F.col("close_date")).alias("week"), *_dims()).agg(
        money(F.sum("net_new_acv_usd")).alias("acv"), F.count(F.lit(1)).alias("deals"),
        F.count(F.when(F.col("net_new_acv_usd") < 0, 1)).alias("churn_deals"),
    )


def bookings_subtotals(bookings: DataFrame, period: Period) -> DataFrame:
    rows = pacing.in_period_bookings(bookings, period)
    return all_subtotals(rows, DIMS, {"acv": F.col("acv"), "deals": F.lit(1)})


def top_deals_by_region(bookings: DataFrame, period: Period, k: int = 10) -> DataFrame:
    deals = latest_deal_versions(
        bookings, keep=["reporting_region", "opp_name", "net_new_acv_usd", "close_date", "reporting_manager"]
    ).where(in_period(F.col("close_date"), period) & F.col("net_new_acv_usd").isNotNull())
    ranked = top_k(deals, ["reporting_region"], [F.desc("net_new_acv_usd"), F.asc("opp_id")], k, "opp_id")
    return ranked.select(
        F.col("reporting_region").alias("region"), "rank", "opp_id", "opp_name",
        F.col("net_new_acv_usd").alias("acv"), "close_date", "reporting_manager",
    )


def manager_rankings(bookings: DataFrame, period: Period) -> DataFrame:
    rows = bookings.where(
        in_period(F.col("close_date"), period) & F.col("reporting_manager").isNotNull()
        & F.col("net_new_acv_usd").isNotNull()
    )
    per = rows.groupBy(F.col("reporting_region").alias("region"), F.col("reporting_manager").alias("manager")).agg(
        money(F.sum("net_new_acv_usd")).alias("acv"), F.count(F.lit(1)).alias("deals")
    )
    region = Window.partitionBy("region")
    return per.select(
        "region", "manager", "acv", "deals",
        F.rank().over(region.orderBy(F.desc("acv"))).cast("int").alias("rank"),
        share(F.col("acv"), F.sum("acv").over(region)).alias("share"),
    )


def quarterly_bookings_trend(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("close_date").isNotNull())
    q = rows.groupBy(quarter_start(F.col("close_date")).alias("quarter_start"), *_dims()).agg(
        money(F.sum("net_new_acv_usd")).alias("acv")
    )
    prev = q.select(
        F.add_months("quarter_start", 3).alias("_q"), *[F.col(c).alias(f"_p_{c}") for c in DIMS],
        F.col("acv").alias("prev_acv"),
    )
    cond = [q["quarter_start"] == prev["_q"]] + [q[c].eqNullSafe(prev[f"_p_{c}"]) for c in DIMS]
    joined = q.join(prev, cond, "left")
    return joined.select(
        "quarter_start", *DIMS, "acv", "prev_acv",
        safe_ratio(F.col("acv") - F.col("prev_acv"), F.col("prev_acv"), 4).alias("growth"),
    )


def rolling_bookings_30d(bookings: DataFrame, period: Period, window_days: int = 30) -> DataFrame:
    """Trailing-window net bookings per region on every day of the period."""
    lead_in = Period(period.start - dt.timedelta(days=window_days - 1), period.end)
    conformed = pacing.conform_bookings(bookings)
    regions = conformed.where(in_period(F.col("calendar_day"), period) & F.col("region").isNotNull()).select("region").distinct()
    daily = conformed.where(in_period(F.col("calendar_day"), lead_in) & F.col("region").isNotNull()).groupBy(
        "region", "calendar_day"
    ).agg(money(F.sum("acv")).alias("_acv"), F.count(F.lit(1)).alias("_n"))
    grid = regions.select("region", F.explode(F.sequence(F.lit(lead_in.start), F.lit(lead_in.end))).alias("day"))
    filled = grid.join(daily, (grid["region"] == daily["region"]) & (grid["day"] == daily["calendar_day"]), "left").select(
        grid["region"], "day", F.coalesce("_acv", F.lit(0)).alias("_acv"), F.coalesce("_n", F.lit(0)).alias("_n")
    )
    trailing = Window.partitionBy("region").orderBy("day").rowsBetween(-(window_days - 1), Window.currentRow)
    out = filled.select(
        "day", "region", money(F.sum("_acv").over(trailing)).alias("acv_30d"),
        F.sum("_n").over(trailing).cast("bigint").alias("deals_30d"),
    )
    return out.where(in_period(F.col("day"), period))


def churn_by_dims(audited: DataFrame) -> DataFrame:
    """Monthly churn per dims; ``audited`` must carry original_opp_type and the issues."""
    rows = audited.where((F.col("outcome") == "Churn") & F.col("close_date").isNotNull())
    untyped = ~F.coalesce(F.lower(F.col("original_opp_type")).contains("churn"), F.lit(False))
    return rows.groupBy(month_start(F.col("close_date")).alias("month"), *_dims()).agg(
        F.count(F.lit(1)).alias("churn_deals"), money(F.sum("net_new_acv_usd")).alias("churn_acv"),
        F.count(F.when(_fired(MSG_CHURN_NAME), 1)).alias("renamed"),
        F.count(F.when(untyped, 1)).alias("untyped"),
    )


def region_mismatch_matrix(raw: DataFrame) -> DataFrame:
    """Exported reporting region against CRM region, before the repair rule."""
    rr, crm = null_if_token("reporting_region"), null_if_token("crm_region")
    rows = raw.select(rr.alias("reporting_region"), crm.alias("crm_region"),
                      parse_money("net_new_acv_usd").alias("acv"))
    repaired = ~F.coalesce(F.col("reporting_region").isin(*VALID_REGIONS), F.lit(False))
    return rows.groupBy("reporting_region", "crm_region").agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("acv")).alias("acv")
    ).select(
        "reporting_region", "crm_region", "rows", "acv", repaired.alias("repaired"),
        F.when(repaired, F.col("crm_region")).otherwise(F.col("reporting_region")).alias("result_region"),
    )


def outcome_mix_by_month(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("close_date").isNotNull())
    per = rows.groupBy(month_start(F.col("close_date")).alias("month"), "outcome").agg(
        F.count(F.lit(1)).alias("deals"), money(F.sum("net_new_acv_usd")).alias("acv")
    )
    return per.withColumn("share_of_month", share(F.col("deals"), F.sum("deals").over(Window.partitionBy("month"))))


def acv_outliers(bookings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Deals whose amount lies more than ``threshold`` median absolute deviations from
    their product's median."""
    ensure_checkpoint_dir(bookings.sparkSession)
    # The deals feed two medians and two joins; a reliable checkpoint computes them once.
    deals = latest_deal_versions(bookings, keep=["product_flag", "net_new_acv_usd"]).where(F.col("net_new_acv_usd") > 0).select(
        "opp_id", F.col("product_flag").alias("product"), F.col("net_new_acv_usd").alias("acv")
    ).checkpoint()
    med = exact_median(deals, ["product"], "acv", "median_acv").withColumnRenamed("product", "_mp")
    dev = deals.join(med, deals["product"].eqNullSafe(med["_mp"])).select(
        "opp_id", "product", "acv", "median_acv",
        F.abs(F.col("acv").cast("double") - F.col("median_acv")).alias("_dev"),
    )
    mad = exact_median(dev, ["product"], "_dev", "mad").withColumnRenamed("product", "_dp")
    scored = dev.join(mad, dev["product"].eqNullSafe(mad["_dp"])).select(
        "opp_id", "product", "acv", "median_acv", "mad",
        F.when(F.col("mad") != 0, F.col("_dev") / F.col("mad")).alias("score"),
    )
    return scored.where(F.col("score") > threshold)


def channel_mix(bookings: DataFrame, period: Period) -> DataFrame:
    rows = bookings.where(in_period(F.col("close_date"), period) & (F.col("net_new_acv_usd") > 0))
    per = rows.groupBy(*_dims()).agg(money(F.sum("net_new_acv_usd")).alias("acv"), F.count(F.lit(1)).alias("deals"))
    return per.withColumn("acv_share", share(F.col("acv"), F.sum("acv").over(Window.partitionBy("region", "product"))))


def deal_size_bands(bookings: DataFrame, period: Period) -> DataFrame:
    deals = latest_deal_versions(bookings, keep=["product_flag", "net_new_acv_usd", "close_date"]).where(
        in_period(F.col("close_date"), period) & F.col("net_new_acv_usd").isNotNull()
    )
    acv = F.col("net_new_acv_usd")
    band = (
        F.when(acv < 0, "negative").when(acv < 10000, "0-9999.99").when(acv < 50000, "10000-49999.99")
        .when(acv < 250000, "50000-249999.99").otherwise("250000 and over")
    )
    return deals.groupBy(F.col("product_flag").alias("product"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("deals"), money(F.sum(acv)).alias("acv")
    )


def late_booking_arrivals(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("close_date").isNotNull()).select(
        quarter_start(F.col("close_date")).alias("quarter_start"),
        quarter_end(F.col("close_date")).alias("_qend"),
        utc_date("loaded_at").alias("_loaded"), F.col("net_new_acv_usd").alias("acv"),
    )
    late = F.col("_loaded") > F.col("_qend")
    per = rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        money(F.sum("acv")).alias("acv"), money(F.sum(F.when(late, F.col("acv")))).alias("late_acv"),
        F.max(F.when(late, F.datediff("_loaded", "_qend"))).cast("int").alias("max_days_late"),
    )
    return per.select("quarter_start", "rows", "late_rows", "acv", "late_acv",
                      share(F.col("late_rows"), F.col("rows")).alias("late_share"), "max_days_late")


def manager_dq_issues(audited: DataFrame) -> DataFrame:
    per = audited.groupBy(F.col("reporting_manager").alias("manager")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dq_check") == "Failed", 1)).alias("failed_rows"),
        F.count(F.when(_fired(MSG_REGION_REPAIRED), 1)).alias("region_repairs"),
        F.count(F.when(_fired(MSG_CHURN_NAME), 1)).alias("name_repairs"),
        F.count(F.when(_fired(MSG_RENEWAL), 1)).alias("churn_rows"),
    )
    return per.withColumn("failed_share", share(F.col("failed_rows"), F.col("rows")))


def sales_cycle_stats(bookings: DataFrame) -> DataFrame:
    deals = latest_deal_versions(
        bookings, keep=["product_flag", "deal_type", "net_new_acv_usd", "created_date", "close_date"]
    ).where(
        (F.col("net_new_acv_usd") > 0) & F.col("created_date").isNotNull() & F.col("close_date").isNotNull()
        & (F.col("close_date") >= F.col("created_date"))
    ).select(
        F.col("product_flag").alias("product"), F.col("deal_type").alias("channel_type"),
        F.datediff("close_date", "created_date").alias("days"),
    )
    stats = deals.groupBy("product", "channel_type").agg(
        F.count(F.lit(1)).alias("deals"), F.avg("days").alias("mean_days"), F.median("days").alias("median_days"), F.max("days").cast("int").alias("max_days")
    )
    return stats.select("product", "channel_type", "deals", "median_days", "mean_days", "max_days")


def acv_quantiles(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("net_new_acv_usd") > 0).select(F.col("product_flag").alias("product"), "net_new_acv_usd")
    q = approx_quantiles(rows, ["product"], "net_new_acv_usd", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("product", F.col("_n").alias("deals"), *[money(c).alias(c) for c in ("p50", "p90", "p99")])


def load_lag_quantiles(bookings: DataFrame) -> DataFrame:
    rows = bookings.where(F.col("close_date").isNotNull()).select(
        F.col("reporting_region").alias("region"), F.datediff(utc_date("loaded_at"), F.col("close_date")).alias("lag")
    )
    q = approx_quantiles(rows, ["region"], "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, also={"max_lag": F.max("lag")})
    return q.select(
        "region", F.col("_n").alias("rows"), *[F.col(c).cast("int").alias(c) for c in ("p50", "p95", "p99")],
        F.col("max_lag").cast("int"),
    )


def heavy_hitter_managers(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Managers owning at least ``min_share`` of all rows; counts are combined map-side,
    so the dominant manager costs one partial count per task."""
    per = raw.groupBy(F.col("reporting_manager").alias("manager")).agg(F.count(F.lit(1)).alias("est_rows"))
    with_total = per.withColumn("_n", per.agg(F.sum("est_rows")).scalar())
    return with_total.where(
        F.col("manager").isNotNull() & (F.col("est_rows") >= F.lit(min_share) * F.col("_n"))
    ).select("manager", "est_rows", (F.col("est_rows") / F.col("_n")).alias("share"))


def distinct_opps(booked: DataFrame, opened: DataFrame) -> DataFrame:
    """Distinct booked, open and total opportunities per manager. Rows are first reduced to one
    for each manager and opportunity, which spreads a dominant manager over all tasks."""
    rows = booked.select(F.col("reporting_manager").alias("manager"), "opp_id", F.lit(1).alias("_b"), F.lit(0).alias("_o")).unionByName(
        opened.select(F.col("reporting_manager").alias("manager"), "opp_id", F.lit(0).alias("_b"), F.lit(1).alias("_o"))
    ).where(F.col("manager").isNotNull())
    pairs = rows.groupBy("manager", "opp_id").agg(F.max("_b").alias("_b"), F.max("_o").alias("_o"))
    return pairs.groupBy("manager").agg(
        *[F.coalesce(F.sum(F.when(F.col("opp_id").isNotNull(), F.col(c))), F.lit(0)).alias(n) for c, n in (("_b", "booked_opps"), ("_o", "open_opps"))],
        F.count("opp_id").alias("total_opps"))


def linked_deal_groups(bookings: DataFrame) -> DataFrame:
    """Rows linked by equal opp_id or by equal normalized name of the same manager,
    grouped transitively; group_id is the smallest row_index in the group."""
    name = F.lower(F.trim(F.regexp_replace(F.col("opp_name"), r"(?i)^CHURN - ", "")))
    name_key = F.when(name.isNotNull() & F.col("reporting_manager").isNotNull(),
                      F.concat(F.lit("n\u0001"), F.col("reporting_manager"), F.lit("\u0001"), name))
    edges = bookings.select(
        "row_index", F.explode(F.array(F.concat(F.lit("o\u0001"), F.col("opp_id")), name_key)).alias("key")
    )
    comps = connected_components(edges, "row_index", "key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_rows"))
    return comps.join(sizes.hint("merge"), "component").select("row_index", F.col("component").alias("group_id"), "group_rows")
