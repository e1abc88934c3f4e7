"""Runnable jobs: each takes a SparkSession and the folder holding the raw extract tables
and returns the result DataFrame (lazily, except for jobs that must write first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import os
import secrets

from quarterdeck.model import DEFAULT_PERIOD, GLOBAL, Period
from quarterdeck.operators import cleaning, lookups, pacing, versions
from quarterdeck.plans import (
    audit, bookings, distinct_counts, drift, export_files, lifecycle, loading, models, movements, outlook, pipeline, planning,
    publishing, reports, spellings, weighted_forecast, yardsticks,
)
from quarterdeck.sources import csv_lines, sinks
from quarterdeck.sources.tables import EXTRACTS, read_extract, read_extracts, read_table

# Namespaces the load jobs publish into.
LOAD_NAMESPACE = "sales_audit"
QUARTER_NAMESPACE = "sales_quarter"
REPORT_NAMESPACE = "sales_reports"
FILES_NAMESPACE = "sales_files"
# Snapshot week profiled by the aging report and the as-of day of the landing projection.
AGING_WEEK = dt.date(2025, 3, 31)
LANDING_AS_OF = dt.date(2025, 5, 15)
# Last day covered by the followed opportunities' snapshots.
FOLLOWED_UNTIL = dt.date(2025, 3, 31)
# First week forecast by the outlook, the one its back-test begins with, and the first week it learns from.
OUTLOOK_START, OUTLOOK_BACK_TEST, OUTLOOK_HISTORY = dt.date(2025, 12, 29), dt.date(2025, 9, 29), dt.date(2024, 1, 1)
# Bookings that manager quotas are weighed by, and the past weeks that set the coverage yardstick.
QUOTA_YEAR = Period.of("2024-04-01", "2025-03-31")
YARDSTICK_WEEKS = Period.of("2023-10-01", "2025-03-31")
# Key of published codes when none is given: new in every process, so codes can't be traced later.
_PASSING_KEY = secrets.token_bytes(32)
# Seed of the data-quality review sample.
REVIEW_SEED = 20250401


def _audited(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: audit.AUDITORS[n](read_extract(spark, root, n)) for n in names}


def _clean(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: df.drop("_dq_issues") for n, df in _audited(spark, root, *names).items()}


def clean_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, "bookings")["bookings"]


def clean_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, "forecast")["forecast"]


def clean_open_opps(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, "pipeline")["pipeline"]


def clean_targets(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, "targets")["targets"]


def dq_issue_log(spark: SparkSession, root: str) -> DataFrame:
    return audit.dq_issue_log(_audited(spark, root, "bookings", "forecast", "pipeline", "targets"))


def dq_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return audit.dq_scorecard(_audited(spark, root, "bookings", "forecast", "pipeline", "targets"))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    return audit.parse_amounts(read_extracts(spark, root))


def amount_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.amount_format_profile(read_extracts(spark, root))


def parse_extract_dates(spark: SparkSession, root: str) -> DataFrame:
    return audit.parse_extract_dates(read_extracts(spark, root))


def conform_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return spellings.conform_dimensions(read_extracts(spark, root))


def extract_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.extract_drift(read_extracts(spark, root))


def extract_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.extract_null_profile(read_extracts(spark, root), EXTRACTS)


def forecast_attainment(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "forecast", "targets", "bookings")
    report = reports.forecast_attainment(c["forecast"], c["targets"], c["bookings"])
    return sinks.publish_view(report, "forecast_attainment")


def opportunity_coverage(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "pipeline", "bookings", "targets")
    report = reports.opportunity_coverage(c["pipeline"], c["bookings"], c["targets"], DEFAULT_PERIOD)
    return sinks.publish_view(report, "opportunity_coverage")


def daily_pacing(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "bookings", "forecast", "targets")
    report = reports.daily_pacing(c["bookings"], c["forecast"], c["targets"], DEFAULT_PERIOD)
    sinks.ensure_namespace(spark, REPORT_NAMESPACE)
    return sinks.write_table(report, f"{REPORT_NAMESPACE}.daily_pacing")


def pacing_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.pacing_rollup(clean_bookings(spark, root), DEFAULT_PERIOD)


def pacing_gap(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "bookings", "forecast", "targets")
    return reports.pacing_gap(c["bookings"], c["forecast"], c["targets"], DEFAULT_PERIOD)


def period_bookings_by_dims(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_bookings_by_dims(clean_bookings(spark, root), DEFAULT_PERIOD)


def period_open_opps_by_dims(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "pipeline", "bookings")
    return reports.period_open_opps_by_dims(c["pipeline"], c["bookings"], DEFAULT_PERIOD)


# ---- lookups, series and run rates -------------------------------------------------

def manager_channels(spark: SparkSession, root: str) -> DataFrame:
    return lookups.manager_channels(clean_bookings(spark, root))


def manager_channel_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bookings.manager_channel_conflicts(clean_bookings(spark, root))


def active_series(spark: SparkSession, root: str) -> DataFrame:
    return bookings.active_series(clean_bookings(spark, root), DEFAULT_PERIOD)


def last_active_day(spark: SparkSession, root: str) -> DataFrame:
    return bookings.last_active_day(clean_bookings(spark, root), DEFAULT_PERIOD)


def forecast_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return pacing.forecast_run_rate(clean_forecast(spark, root), DEFAULT_PERIOD)


def target_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return pacing.target_run_rate(clean_targets(spark, root), DEFAULT_PERIOD)


# ---- bookings ------------------------------------------------------------------------

def latest_deal_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_deal_versions(clean_bookings(spark, root))


def weekly_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.weekly_bookings(clean_bookings(spark, root))


def bookings_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return bookings.bookings_subtotals(clean_bookings(spark, root), DEFAULT_PERIOD)


def top_deals_by_region(spark: SparkSession, root: str) -> DataFrame:
    return bookings.top_deals_by_region(clean_bookings(spark, root), DEFAULT_PERIOD)


def manager_rankings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.manager_rankings(clean_bookings(spark, root), DEFAULT_PERIOD)


def quarterly_bookings_trend(spark: SparkSession, root: str) -> DataFrame:
    return bookings.quarterly_bookings_trend(clean_bookings(spark, root))


def rolling_bookings_30d(spark: SparkSession, root: str) -> DataFrame:
    return bookings.rolling_bookings_30d(clean_bookings(spark, root), DEFAULT_PERIOD)


def churn_by_dims(spark: SparkSession, root: str) -> DataFrame:
    audited = cleaning.audit_bookings(read_extract(spark, root, "bookings"), keep_original_type=True)
    return bookings.churn_by_dims(audited)


def region_mismatch_matrix(spark: SparkSession, root: str) -> DataFrame:
    return bookings.region_mismatch_matrix(read_extract(spark, root, "bookings"))


def outcome_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return bookings.outcome_mix_by_month(clean_bookings(spark, root))


def acv_outliers(spark: SparkSession, root: str) -> DataFrame:
    return bookings.acv_outliers(clean_bookings(spark, root))


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return bookings.channel_mix(clean_bookings(spark, root), DEFAULT_PERIOD)


def deal_size_bands(spark: SparkSession, root: str) -> DataFrame:
    return bookings.deal_size_bands(clean_bookings(spark, root), DEFAULT_PERIOD)


def late_booking_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return bookings.late_booking_arrivals(clean_bookings(spark, root))


def manager_dq_issues(spark: SparkSession, root: str) -> DataFrame:
    return bookings.manager_dq_issues(_audited(spark, root, "bookings")["bookings"])


def sales_cycle_stats(spark: SparkSession, root: str) -> DataFrame:
    return bookings.sales_cycle_stats(clean_bookings(spark, root))


def duplicate_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    b = versions.exact_copies(read_extract(spark, root, "bookings"), "bookings")
    p = versions.exact_copies(read_extract(spark, root, "pipeline"), "pipeline")
    return b.unionByName(p)


def acv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return bookings.acv_quantiles(clean_bookings(spark, root))


def load_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return bookings.load_lag_quantiles(clean_bookings(spark, root))


def heavy_hitter_managers(spark: SparkSession, root: str) -> DataFrame:
    return bookings.heavy_hitter_managers(read_extract(spark, root, "bookings"))


def approx_distinct_opps(spark: SparkSession, root: str) -> DataFrame:
    return bookings.distinct_opps(read_extract(spark, root, "bookings"), read_extract(spark, root, "pipeline"))


def restated_quarters(spark: SparkSession, root: str) -> DataFrame:
    return movements.restated_quarters(clean_bookings(spark, root))


def linked_deal_groups(spark: SparkSession, root: str) -> DataFrame:
    return bookings.linked_deal_groups(clean_bookings(spark, root))


# ---- open opportunities ----------------------------------------------------------

def current_open_opps(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_open_opps(clean_open_opps(spark, root))


def close_date_slippage(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.close_date_slippage(clean_open_opps(spark, root), DEFAULT_PERIOD)


def opp_change_history(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.opp_change_history(clean_open_opps(spark, root))


def opp_conversion(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.opp_conversion(
        clean_open_opps(spark, root), clean_bookings(spark, root), read_extract(spark, root, "bookings"), DEFAULT_PERIOD
    )


def open_opps_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.open_opps_weekly_trend(clean_open_opps(spark, root))


def open_opp_aging(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.open_opp_aging(clean_open_opps(spark, root), AGING_WEEK)


def opp_creation_by_month(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.opp_creation_by_month(clean_open_opps(spark, root))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.snapshot_completeness(clean_open_opps(spark, root))


def coverage_by_manager(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.coverage_by_manager(clean_open_opps(spark, root), clean_bookings(spark, root), DEFAULT_PERIOD)


def open_value_bridge(spark: SparkSession, root: str) -> DataFrame:
    return movements.open_value_bridge(clean_open_opps(spark, root), read_extract(spark, root, "bookings"), DEFAULT_PERIOD)


def bookings_without_opp_history(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.bookings_without_opp_history(
        clean_bookings(spark, root), read_extract(spark, root, "pipeline"), DEFAULT_PERIOD
    )


def quarter_landing_projection(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.quarter_landing_projection(
        clean_bookings(spark, root), clean_open_opps(spark, root), DEFAULT_PERIOD, LANDING_AS_OF
    )


def _followed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned snapshots of the opportunities followed until they closed, and their results."""
    return cleaning.clean_pipeline(read_table(spark, root, "opp_snapshots")), read_table(spark, root, "opp_results")


def booked_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.booked_vs_expected(clean_bookings(spark, root), clean_open_opps(spark, root))


def manager_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.manager_peak_load(clean_bookings(spark, root), clean_open_opps(spark, root))


def win_time_curve(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.win_time_curve(*_followed(spark, root), FOLLOWED_UNTIL)


def slipped_then_shrunk(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.slipped_then_shrunk(*_followed(spark, root))


def distinct_opps_any_period(spark: SparkSession, root: str) -> DataFrame:
    stored = sinks.fresh_dir(spark, "daily_opps")
    distinct_counts.daily_summaries(clean_bookings(spark, root), clean_open_opps(spark, root)).write.parquet(stored)
    return distinct_counts.distinct_by_period(spark.read.parquet(stored))


# ---- planning extracts -------------------------------------------------------------

def global_target_check(spark: SparkSession, root: str) -> DataFrame:
    return planning.global_target_check(clean_targets(spark, root))


def forecast_subtotal_check(spark: SparkSession, root: str) -> DataFrame:
    return planning.forecast_subtotal_check(read_extract(spark, root, "forecast"))


def quarter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "bookings", "pipeline", "forecast", "targets")
    return planning.quarter_scorecard(c["bookings"], c["pipeline"], c["forecast"], c["targets"], DEFAULT_PERIOD)


def manager_forecast_vs_bookings(spark: SparkSession, root: str) -> DataFrame:
    return planning.manager_forecast_vs_bookings(clean_forecast(spark, root), clean_bookings(spark, root), DEFAULT_PERIOD)


def manager_quotas(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "targets", "bookings")
    return yardsticks.manager_quotas(c["targets"], c["bookings"], conform_dimensions(spark, root), QUOTA_YEAR)


def coverage_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return yardsticks.coverage_benchmark(*_followed(spark, root), YARDSTICK_WEEKS)


def coverage_source_rows(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "pipeline", "bookings", "targets")
    return yardsticks.coverage_source_rows(c["pipeline"], c["bookings"], c["targets"], DEFAULT_PERIOD)


def target_raking(spark: SparkSession, root: str) -> DataFrame:
    return planning.target_raking(read_extract(spark, root, "targets"))


# ---- loads, exports and raw files ------------------------------------------------------

def load_all(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_all(spark, read_extracts(spark, root), LOAD_NAMESPACE)


def quarter_close_run(spark: SparkSession, root: str) -> DataFrame:
    return loading.quarter_close_run(spark, read_extracts(spark, root), QUARTER_NAMESPACE, DEFAULT_PERIOD)


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    targets = clean_targets(spark, root)
    path = sinks.fresh_dir(spark, "targets_export")
    sinks.export_csv(targets, path)
    return sinks.read_exported_csv(spark, path, targets.columns)


def publish_without_names(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """``key`` is secret; without it the environment variable PUBLISHING_KEY holds it."""
    key = key or os.environ.get("PUBLISHING_KEY", "").encode() or _PASSING_KEY
    published = publishing.without_names(spark, _clean(spark, root, *publishing.PUBLISHED), key)
    return publishing.publish(published, sinks.fresh_dir(spark, "published"))


def normalize_extract_headers(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.header_fields(read_extract(spark, root, "lines"))


def read_extract_csv(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.records(read_extract(spark, root, "lines"))


def load_export_files(spark: SparkSession, root: str) -> DataFrame:
    return export_files.load_export_files(spark, read_extract(spark, root, "lines"), FILES_NAMESPACE)


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    return audit.review_sample(dq_issue_log(spark, root), REVIEW_SEED)


# ---- learned models ------------------------------------------------------------------

def opp_win_model(spark: SparkSession, root: str) -> DataFrame:
    return models.opp_win_model(clean_open_opps(spark, root), read_extract(spark, root, "bookings"), DEFAULT_PERIOD.start)


def bookings_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "bookings", "forecast", "pipeline")
    by_dims = reports.forecast_by_dims(c["forecast"], c["bookings"])
    return models.bookings_forecast_model(c["bookings"], c["pipeline"], by_dims, DEFAULT_PERIOD, LANDING_AS_OF)


def bookings_outlook(spark: SparkSession, root: str) -> DataFrame:
    return outlook.bookings_outlook(clean_bookings(spark, root), OUTLOOK_START, OUTLOOK_HISTORY, [OUTLOOK_BACK_TEST])


def pipeline_weighted_forecast(spark: SparkSession, root: str) -> DataFrame:
    c = _clean(spark, root, "bookings", "forecast", "targets")
    plan = reports.forecast_attainment(c["forecast"], c["targets"], c["bookings"]).where(F.col("region") != GLOBAL)
    snapshots = cleaning.clean_pipeline(read_table(spark, root, "opp_snapshots"))
    return weighted_forecast.weighted_forecast(
        snapshots, read_table(spark, root, "opp_results"), c["bookings"], plan, DEFAULT_PERIOD.start)
