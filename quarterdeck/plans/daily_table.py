"""Stored daily bookings, brought up to date by rewriting only the months that change.

Beside the daily table, which is partitioned by month, lies the current version of every deal
with its earlier ones. A refresh looks up in which months the arriving deals are or were, sums
these months anew and rewrites those whose rows differ. Since it compares states instead of adding
changes up, it can be repeated after a failure and with the same extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.money import money
from quarterdeck.operators.versions import latest_by
from quarterdeck.sources.sinks import VersionedTable, ensure_checkpoint_dir

KEY = ["day", "region", "product", "channel_type"]
ORDER = ["loaded_at", "row_index"]


def _deals(bookings: DataFrame) -> DataFrame:
    rows = bookings.select(
        "opp_id", *ORDER, F.col("close_date").alias("day"), F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"),
        F.col("deal_type").alias("channel_type"), F.col("net_new_acv_usd").alias("acv"))
    return latest_by(rows, ["opp_id"], ORDER)


def _month(day: str = "day") -> Column:
    return (F.year(day) * 100 + F.month(day)).alias("month")


def _daily(deals: DataFrame) -> DataFrame:
    return deals.where(F.col("day").isNotNull()).groupBy(*KEY).agg(money(F.sum("acv")).alias("acv"), F.count(F.lit(1)).alias("deals"))


def _write(daily: DataFrame, folder: str) -> None:
    daily.select("*", _month()).repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{folder}/daily")


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily bookings with their month (yyyymm). Rows without deals only keep an emptied month's place."""
    return spark.read.parquet(f"{folder}/daily").where(F.col("deals") > 0)


def store_daily(bookings: DataFrame, folder: str) -> None:
    """Store the daily bookings of cleaned ``bookings`` in a new folder."""
    _write(_daily(VersionedTable(bookings.sparkSession, f"{folder}/deals").write(_deals(bookings))), folder)


def refresh_daily(increment: DataFrame, folder: str) -> DataFrame:
    """Add an extract's cleaned rows and return the table after it with ``action``: added, changed or kept."""
    spark = increment.sparkSession
    ensure_checkpoint_dir(spark)
    deals = VersionedTable(spark, f"{folder}/deals")
    arriving = _deals(increment).checkpoint()
    versions = deals.rows().join(arriving.select("opp_id"), "opp_id", "left_semi")
    months = [r["month"] for r in versions.unionByName(arriving).where(F.col("day").isNotNull()).select(_month()).distinct().collect()]
    stored = latest_by(versions, ["opp_id"], ORDER).select("opp_id", F.struct(*ORDER).alias("_known"))
    deals.append(arriving.join(stored, "opp_id", "left").where(F.col("_known").isNull() | (F.struct(*ORDER) > F.col("_known"))).drop("_known"))

    fresh = _daily(latest_by(deals.rows(), ["opp_id"], ORDER).where(_month().isin(months)))
    before = read_daily(spark, folder)
    sides = fresh.withColumn("_new", F.lit(True)).unionByName(before.where(F.col("month").isin(months)).drop("month").withColumn("_new", F.lit(False)))
    state = F.struct("acv", "deals")
    both = sides.groupBy(*KEY).agg(F.max(F.when(F.col("_new"), state)).alias("now"), F.max(F.when(~F.col("_new"), state)).alias("then"))
    action = F.when(F.col("now").isNull(), "removed").when(F.col("then").isNull(), "added").when(F.col("now").eqNullSafe(F.col("then")), "kept").otherwise("changed")
    # The stored rows are compared before their files are replaced.
    compared = both.select(*KEY, F.col("now.acv").alias("acv"), F.coalesce("now.deals", F.lit(0)).alias("deals"), action.alias("action")).checkpoint()
    rewritten = [r["month"] for r in compared.where(F.col("action") != "kept").select(_month()).distinct().collect()]
    if rewritten:
        _write(compared.where(_month().isin(rewritten)).drop("action"), folder)
    rest = read_daily(spark, folder).where(~F.col("month").isin(months)).drop("month").withColumn("action", F.lit("kept"))
    return compared.where(F.col("action") != "removed").unionByName(rest)
