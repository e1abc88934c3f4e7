"""Full-refresh loads: audit the four extracts, publish them and the issue log into a
freshly reset namespace, then publish the quarterly reports over the loaded tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.model import DEFAULT_PERIOD, LOADED_COLUMNS, Period
from quarterdeck.operators import cleaning
from quarterdeck.plans import audit, reports
from quarterdeck.plans.views import publish_report_views
from quarterdeck.sources.sinks import reset_namespace, write_table

# Audited dataset -> published table name, in write order.
TABLES = {"bookings": "bookings", "forecast": "forecast", "pipeline": "pipeline", "targets": "targets"}
ISSUES_TABLE = "dq_issues_log"


def _counts(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        t = spark.table(f"`{namespace}`.`{name}`")
        failed = (
            F.count(F.when(F.col("dq_check") == "Failed", 1)) if "dq_check" in t.columns else F.lit(None).cast("bigint")
        )
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"), failed.alias("failed_rows")).select(
            F.lit(name).alias("table_name"), "rows", F.col("failed_rows").cast("bigint")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_all(spark: SparkSession, raw: dict[str, DataFrame], namespace: str,
             after_write: Callable[[str], None] | None = None) -> DataFrame:
    """Audit and publish the four extracts and the issue log into ``namespace``.

    Every input's columns are checked before anything is dropped. The namespace is then
    dropped and recreated, so a rerun (also after a load that stopped half-way) ends in
    the same state as one clean load and never appends twice. ``after_write`` is called
    with each table name once that table is written.
    """
    for name in TABLES:
        cleaning.check_columns(raw[name], name, LOADED_COLUMNS)
    audited = audit.audit_all({n: raw[n] for n in TABLES})
    reset_namespace(spark, namespace)
    # Each extract is parsed and written once; its issues are read from the stored table.
    stored = {}
    for name, table in TABLES.items():
        stored[name] = write_table(audited[name].drop("_dq_issues"), f"`{namespace}`.`{table}`")
        if after_write:
            after_write(table)
    write_table(audit.stored_issue_log(stored), f"`{namespace}`.`{ISSUES_TABLE}`")
    if after_write:
        after_write(ISSUES_TABLE)
    return _counts(spark, namespace, [*TABLES.values(), ISSUES_TABLE])


def quarter_close_run(spark: SparkSession, raw: dict[str, DataFrame], namespace: str,
                      period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Load and audit, then publish attainment and coverage as catalog views and
    materialise the daily pacing and the roll-up as tables, all in ``namespace`` and
    over its freshly loaded tables."""
    loaded = load_all(spark, raw, namespace)
    t = {name: spark.table(f"`{namespace}`.`{name}`") for name in TABLES.values()}
    views = publish_report_views(spark, namespace, period)
    tables = {
        "daily_pacing": reports.daily_pacing(t["bookings"], t["forecast"], t["targets"], period),
        "pacing_rollup": reports.pacing_rollup(t["bookings"], period),
    }
    for name, df in tables.items():
        write_table(df, f"`{namespace}`.`{name}`")
    out = loaded.select(F.col("table_name").alias("object_name"), F.lit("table").alias("kind"), "rows")
    for name, v in views.items():
        out = out.unionByName(v.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object_name"), F.lit("view").alias("kind"), "rows"))
    for name in tables:
        tb = spark.table(f"`{namespace}`.`{name}`")
        out = out.unionByName(tb.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object_name"), F.lit("table").alias("kind"), "rows"))
    return out
