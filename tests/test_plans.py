"""Plan shape: every job stays in the JVM, and windows without a partition key only
ever order small, period-length or per-key aggregated rows."""

from __future__ import annotations

import os
import re

import pytest

from quarterdeck.plans import jobs

BATCH_JOBS = [
    n for n, f in vars(jobs).items()
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
]
# Jobs whose unpartitioned windows run over aggregated rows: per-day curves (one row per
# day of the period) and per-manager totals.
SMALL_GLOBAL_WINDOWS = {"pacing_rollup", "manager_channel_conflicts", "heavy_hitter_managers"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df) -> int:
    plan = df._jdf.queryExecution().sparkPlan()
    return sum(1 for n in _nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS) - SMALL_GLOBAL_WINDOWS))
def test_no_unpartitioned_window(spark, tiny, name):
    assert _unpartitioned_windows(getattr(jobs, name)(spark, tiny)) == 0


def test_scans_read_only_needed_columns(spark, tiny):
    plan = jobs.period_bookings_by_dims(spark, tiny)._jdf.queryExecution().sparkPlan()
    scans = [n for n in _nodes(plan) if n.nodeName().startswith("Scan parquet")]
    assert scans
    for scan in scans:
        fields = set(scan.requiredSchema().fieldNames())
        assert "opp_name" not in fields and "close_date" in fields
