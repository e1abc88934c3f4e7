"""Loads, exports, upserts and streams: end states checked against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators.versions import latest_deal_versions
from quarterdeck.plans import audit, jobs, loading, merging
from quarterdeck.sources import sinks
from quarterdeck.sources.tables import read_extract, read_extracts
from quarterdeck.streaming import jobs as streams
from tests.compare import normalized


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return normalized(df.collect())


def test_load_all_writes_exact_tables_and_reruns_cleanly(spark, tiny):
    raw = read_extracts(spark, tiny)
    first = {r["table_name"]: r for r in loading.load_all(spark, raw, "qd_test_load").collect()}
    again = {r["table_name"]: r for r in loading.load_all(spark, raw, "qd_test_load").collect()}
    assert first == again
    assert first["bookings"]["rows"] == read_extract(spark, tiny, "bookings").count()
    assert first["dq_issues_log"]["failed_rows"] is None
    assert _rows(spark.table("qd_test_load.targets")) == _rows(jobs.clean_targets(spark, tiny))
    assert _rows(spark.table("qd_test_load.dq_issues_log")) == _rows(jobs.dq_issue_log(spark, tiny))


def test_interrupted_load_then_rerun_equals_clean_load(spark, tiny):
    raw = read_extracts(spark, tiny)

    class Stop(Exception):
        pass

    def stop_after_two(table, seen=[]):
        seen.append(table)
        if len(seen) == 2:
            raise Stop

    with pytest.raises(Stop):
        loading.load_all(spark, raw, "qd_test_reload", after_write=stop_after_two)
    assert not spark.catalog.tableExists("qd_test_reload.pipeline")
    after = {r["table_name"]: r for r in loading.load_all(spark, raw, "qd_test_reload").collect()}
    clean = {r["table_name"]: r for r in loading.load_all(spark, raw, "qd_test_clean").collect()}
    assert after == clean
    for t in ("bookings", "forecast", "pipeline", "targets", "dq_issues_log"):
        assert _rows(spark.table(f"qd_test_reload.{t}")) == _rows(spark.table(f"qd_test_clean.{t}"))


def test_load_checks_columns_before_dropping(spark, tiny):
    raw = read_extracts(spark, tiny)
    loading.load_all(spark, raw, "qd_test_guard")
    broken = dict(raw, pipeline=raw["pipeline"].drop("close_date"))
    with pytest.raises(ValueError):
        loading.load_all(spark, broken, "qd_test_guard")
    assert spark.catalog.tableExists("qd_test_guard.bookings")


def test_export_round_trip_keeps_empty_null_and_spaces(spark, tiny):
    targets = jobs.clean_targets(spark, tiny)
    path = sinks.fresh_dir(spark, "export-test")
    sinks.export_csv(targets, path)
    back = sinks.read_exported_csv(spark, path, targets.columns)
    as_text = targets.select(*[F.col(c).cast("string") for c in targets.columns])
    assert _rows(back) == _rows(as_text)
    assert any(r["dq_flag"] == "" for r in back.collect())


def test_merge_increment_laws(spark, tiny):
    cleaned = jobs.clean_bookings(spark, tiny)
    cutoff = F.lit(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    table = sinks.VersionedTable(spark, sinks.fresh_dir(spark, "merge-test"))
    merging.write_existing(table, latest_deal_versions(cleaned.where(F.col("loaded_at") < cutoff)).drop("versions"))
    once = merging.merge_increment(table, cleaned.where(F.col("loaded_at") >= cutoff))
    once_rows = _rows(once)
    twice = _rows(merging.merge_increment(table, cleaned.where(F.col("loaded_at") >= cutoff)))
    assert once_rows == twice
    want = _rows(latest_deal_versions(cleaned).select(*merging.COLUMNS))
    assert _rows(once.select(*merging.COLUMNS)) == want
    assert {r["action"] for r in once.collect()} <= {"inserted", "updated", "kept"}


def _two_phase(spark, tables, start):
    work = sinks.fresh_dir(spark, "stream-test")
    for phase in (0, 1):
        for name, df in tables.items():
            half = df.where(F.pmod(F.col("row_index"), F.lit(2)) == phase)
            half.write.mode("append").parquet(f"{work}/landing/{name}")
        srcs = {n: streams.extract_stream(spark, f"{work}/landing/{n}", df.schema) for n, df in tables.items()}
        start(srcs, work).awaitTermination()
    return work


def test_stream_audit_equals_batch(spark, tiny):
    raw = read_extract(spark, tiny, "bookings")
    work = _two_phase(spark, {"b": raw}, lambda s, w: streams.start_clean_bookings(s["b"], f"{w}/t", f"{w}/i", f"{w}/c"))
    got = streams.read_clean_bookings(spark, f"{work}/t")
    assert _rows(got) == _rows(jobs.clean_bookings(spark, tiny).select(*streams.AUDIT_COLUMNS))
    issues = streams.read_stream_issues(spark, f"{work}/i")
    assert _rows(issues) == _rows(jobs.dq_issue_log(spark, tiny).where("dataset = 'bookings'"))


def test_stream_current_opps_equals_batch(spark, tiny):
    raw = read_extract(spark, tiny, "pipeline")
    work = _two_phase(spark, {"p": raw}, lambda s, w: streams.start_current_open_opps(s["p"], f"{w}/t", f"{w}/c"))
    got = streams.read_current_open_opps(spark, f"{work}/t")
    want = jobs.current_open_opps(spark, tiny).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_stream_daily_bookings_equals_batch(spark, tiny):
    raw = read_extract(spark, tiny, "bookings")
    work = _two_phase(spark, {"b": raw}, lambda s, w: streams.start_daily_bookings(s["b"], f"{w}/d", f"{w}/c"))
    got = streams.read_daily_bookings(spark, f"{work}/d")
    clean = jobs.clean_bookings(spark, tiny).where(
        F.col("close_date").isNotNull() & (F.datediff(F.to_date("loaded_at"), "close_date") <= 30)
    )
    want = clean.groupBy(F.col("close_date").alias("day"), "reporting_region", "product_flag", "deal_type").agg(
        F.sum("net_new_acv_usd").cast("decimal(18,2)"), F.count(F.lit(1))
    )
    assert _rows(got) == _rows(want)


def test_stream_alerts_and_restatements_equal_batch(spark, tiny):
    tables = {"b": read_extract(spark, tiny, "bookings"), "p": read_extract(spark, tiny, "pipeline")}
    work = _two_phase(spark, tables, lambda s, w: streams.start_dq_alerts(s["b"], s["p"], f"{w}/h", f"{w}/c"))
    alerts = streams.read_dq_alerts(spark, f"{work}/h")
    assert alerts.agg(F.sum("rows")).first()[0] == tables["b"].count() + tables["p"].count()
    work2 = _two_phase(spark, {"b": tables["b"]}, lambda s, w: streams.start_restatement_log(s["b"], f"{w}/r", f"{w}/c"))
    got = streams.read_restatement_log(spark, f"{work2}/r")
    late = jobs.clean_bookings(spark, tiny).where(
        F.col("close_date").isNotNull()
        & (F.to_date("loaded_at") > F.date_sub(F.add_months(F.trunc("close_date", "quarter"), 3), 1))
    )
    assert _rows(got.select("row_index")) == _rows(late.select("row_index"))


def test_stored_issue_log_equals_the_audit(spark, sf001):
    audited = audit.audit_all(read_extracts(spark, sf001))
    fresh = audit.dq_issue_log(audited)
    stored = audit.stored_issue_log({n: df.drop("_dq_issues") for n, df in audited.items()})
    assert stored.columns == fresh.columns and fresh.count() == stored.count()
    assert fresh.exceptAll(stored).isEmpty()
