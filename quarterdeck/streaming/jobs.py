"""Streaming jobs: continuous audit, daily bookings, latest opportunity state, hourly
data-quality alerts and the restatement log.

Each ``start_*`` function takes streaming DataFrames of raw extract rows (for example
``extract_stream``), starts the query and returns it; the caller picks the trigger.
``read_*`` functions fold the sink folders into the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterdeck.functions.dates import quarter_end, quarter_start, utc_date, utc_hour
from quarterdeck.functions.money import money, share
from quarterdeck.operators import cleaning
from quarterdeck.operators.quality import issue_log
from quarterdeck.streaming.sinks import (
    batch_writer, read_appended, read_changelog_latest, read_upserted, upsert_writer,
)

AUDIT_COLUMNS = [
    "row_index", "opp_id", "reporting_region", "net_new_acv_usd", "close_date", "opp_name", "opp_type",
    "outcome", "dq_flag", "dq_check",
]
OPP_COLUMNS = [
    "opp_id", "row_index", "week_start", "net_new_acv_usd", "close_date", "reporting_region",
    "reporting_manager", "product_flag", "loaded_at",
]
DAY_KEY = ["day", "region", "product", "channel_type"]


def extract_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Raw extract rows arriving as Parquet files in ``landing``; ``files_per_batch``
    caps how many new files one micro-batch takes (all available ones by default)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, writer, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_clean_bookings(raw: DataFrame, table: str, issues: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append audited booking rows to ``table`` and their fired rules to ``issues``."""
    audited = cleaning.audit_bookings(raw)
    writer = batch_writer({
        table: lambda b: b.drop("_dq_issues"),
        issues: lambda b: issue_log(b, "bookings"),
    })
    return _start(audited, writer, checkpoint, trigger or {"availableNow": True})


def read_clean_bookings(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table).select(*AUDIT_COLUMNS)


def read_stream_issues(spark: SparkSession, issues: str) -> DataFrame:
    return read_appended(spark, issues)


def start_daily_bookings(raw: DataFrame, changelog: str, checkpoint: str, max_delay_days: int = 30,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running daily net bookings per dims from on-time rows (loaded no more than
    ``max_delay_days`` after close). Update mode emits each changed day; the state holds
    one row per day and dims."""
    rows = cleaning.clean_bookings(raw).where(
        F.col("close_date").isNotNull() & (F.datediff(utc_date("loaded_at"), F.col("close_date")) <= max_delay_days)
    )
    daily = rows.groupBy(
        F.col("close_date").alias("day"), F.col("reporting_region").alias("region"),
        F.col("product_flag").alias("product"), F.col("deal_type").alias("channel_type"),
    ).agg(money(F.sum("net_new_acv_usd")).alias("acv"), F.count(F.lit(1)).alias("deals"))
    return _start(daily, batch_writer({changelog: lambda b: b}), checkpoint, trigger or {"availableNow": True}, "update")


def read_daily_bookings(spark: SparkSession, changelog: str) -> DataFrame:
    return read_changelog_latest(spark, changelog, DAY_KEY)


def start_current_open_opps(raw: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each snapshot row into the current-state table by opp_id; a row replaces the
    stored one only if it is newer (week_start, then loaded_at, then row_index)."""
    rows = cleaning.clean_pipeline(raw).where(F.col("week_start").isNotNull()).select(*OPP_COLUMNS)
    return _start(rows, upsert_writer(table, ["opp_id"], ["week_start", "loaded_at", "row_index"]), checkpoint,
                  trigger or {"availableNow": True})


def read_current_open_opps(spark: SparkSession, table: str) -> DataFrame:
    current = read_upserted(spark, table, ["opp_id"], ["week_start", "loaded_at", "row_index"])
    return current.select(*[c for c in OPP_COLUMNS if c != "loaded_at"])


def start_dq_alerts(raw_bookings: DataFrame, raw_pipeline: DataFrame, changelog: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Hourly row and failure counts per dataset, emitted in update mode as hours fill."""
    def checks(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("dataset"), utc_hour("loaded_at").alias("hour"), "dq_check")

    rows = checks(cleaning.clean_bookings(raw_bookings), "bookings").unionByName(
        checks(cleaning.clean_pipeline(raw_pipeline), "pipeline")
    )
    hourly = rows.groupBy("dataset", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("dq_check") == "Failed", 1)).alias("failed_rows")
    )
    return _start(hourly, batch_writer({changelog: lambda b: b}), checkpoint, trigger or {"availableNow": True}, "update")


def read_dq_alerts(spark: SparkSession, changelog: str, threshold: float = 0.25) -> DataFrame:
    counts = read_changelog_latest(spark, changelog, ["dataset", "hour"])
    rate = share(F.col("failed_rows"), F.col("rows"))
    return counts.select("dataset", "hour", "rows", "failed_rows", rate.alias("failed_share"),
                         (rate > threshold).alias("alert"))


def start_restatement_log(raw: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append booking rows that land after their close date's quarter has ended."""
    rows = cleaning.clean_bookings(raw).where(F.col("close_date").isNotNull())
    qend = quarter_end(F.col("close_date"))
    late = rows.where(utc_date("loaded_at") > qend).select(
        "row_index", "opp_id", quarter_start(F.col("close_date")).alias("quarter_start"),
        F.col("net_new_acv_usd").alias("acv"), "loaded_at",
        F.datediff(utc_date("loaded_at"), qend).cast("int").alias("days_after_close"),
    )
    return _start(late, batch_writer({log: lambda b: b}), checkpoint, trigger or {"availableNow": True})


def read_restatement_log(spark: SparkSession, log: str) -> DataFrame:
    return read_appended(spark, log)


