"""Yardsticks for planning: quotas per manager, the coverage that past quarters needed, and the
source rows behind the coverage report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import in_period, quarter_end, quarter_start
from quarterdeck.functions.money import money, safe_ratio
from quarterdeck.model import GLOBAL, Period
from quarterdeck.operators.lookups import manager_channels
from quarterdeck.operators.versions import current_open_opps, latest_deal_versions, latest_per_week
from quarterdeck.plans.lifecycle import final_results

TARGET = ["region", "product", "channel_type"]


def _conformed(df: DataFrame, spellings: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each column's values (column: dimension) by their conformed spelling, else null."""
    for column, dimension in columns.items():
        names = spellings.where(F.col("dimension") == dimension).select(F.col("raw_value").alias("_raw"), F.col("conformed").alias("_name"))
        df = df.join(names, df[column] == names["_raw"], "left").withColumn(column, F.col("_name")).drop("_raw", "_name")
    return df


def manager_quotas(targets: DataFrame, bookings: DataFrame, spellings: DataFrame, sold_in: Period) -> DataFrame:
    """Split each regional target among the managers in proportion to what they sold in a period.

    Quotas are cut to whole cents; the cents left over go to those who lost most by the cut. So a
    target's quotas add up to it exactly. Amounts are summed before spellings are looked up.
    """
    dims = {"region": "region", "product": "product", "channel_type": "channel"}
    planned = targets.groupBy("region", "product", F.col("type").alias("channel_type")).agg(F.sum("net_new_acv_target").alias("target"))
    real = F.lit(True)
    for c in TARGET:
        real &= F.col(c).isNotNull() & ~F.lower(c).isin("global", "total")
    planned = _conformed(planned, spellings, dims).where(real).groupBy(*TARGET).agg(money(F.sum("target")).alias("target")).where("target > 0")

    deals = latest_deal_versions(bookings, keep=["reporting_region", "product_flag", "deal_type", "reporting_manager", "net_new_acv_usd", "close_date"])
    sold = deals.where(in_period(F.col("close_date"), sold_in)).groupBy(
        F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"), F.col("deal_type").alias("channel_type"),
        F.col("reporting_manager").alias("manager")).agg(F.sum("net_new_acv_usd").alias("weight"))
    weights = _conformed(sold, spellings, dims | {"manager": "manager"}).where(F.col("manager").isNotNull()).groupBy(
        *TARGET, "manager").agg(money(F.sum("weight")).alias("weight")).where("weight > 0")

    split = planned.join(weights, TARGET, "left")
    everyone = Window.partitionBy(*TARGET)
    cents = split.withColumns({"_target": (F.col("target") * 100).cast("decimal(18,0)"), "_weight": (F.col("weight") * 100).cast("decimal(18,0)")})
    cents = cents.withColumns({"_all": F.sum("_weight").over(everyone).cast("decimal(20,0)"), "_part": (F.col("_target") * F.col("_weight")).cast("decimal(38,0)")})
    cents = cents.withColumns({"_quota": F.expr("_part div _all"), "_cut": F.col("_part") % F.col("_all")})
    left_over = F.col("_target") - F.sum("_quota").over(everyone)
    place = F.row_number().over(everyone.orderBy(F.desc("_cut"), "manager"))
    quota = F.col("_quota") + F.when(place <= left_over, 1).otherwise(0)
    return cents.select(*TARGET, "manager", "target", "weight", money(F.coalesce(quota.cast("decimal(20,2)") / 100, F.col("target"))).alias("quota"))


def coverage_benchmark(snapshots: DataFrame, results: DataFrame, weeks: Period) -> DataFrame:
    """Open value of each past week per dollar won from then to the end of its quarter, by region.

    An opportunity counts in the region it was last seen in, and is worth its last positive value.
    """
    weekly = latest_per_week(snapshots, keep=["reporting_region", "net_new_acv_usd", "close_date"])
    positive = F.col("net_new_acv_usd") > 0
    won = final_results(results).where(F.col("result") == "won").select("opp_id", F.col("closed_on").alias("won_on"))
    opportunities = weekly.groupBy("opp_id").agg(
        F.max_by("reporting_region", "week_start").alias("region"), F.max_by("net_new_acv_usd", F.when(positive, F.col("week_start"))).alias("worth"),
    ).where(F.col("worth").isNotNull()).join(won, "opp_id", "left")

    week, ends = F.col("week_start"), quarter_end(F.col("week_start"))
    judged = weekly.where(in_period(week, weeks))
    due = judged.where(positive & F.col("close_date").between(week, ends)).select("opp_id", "week_start", "net_new_acv_usd")
    open_then = due.join(opportunities, "opp_id").groupBy("week_start", "region").agg(
        F.sum("net_new_acv_usd").alias("open_acv"), F.sum(F.when(F.col("won_on").between(week, ends), F.col("worth"))).alias("won_open"))
    # Wins are summed by day before they meet the weeks of their quarter.
    wins = opportunities.where(F.col("won_on").isNotNull()).groupBy("region", "won_on").agg(F.sum("worth").alias("worth")).withColumn(
        "_quarter", quarter_start(F.col("won_on")))
    calendar = judged.select("week_start", quarter_start(week).alias("_quarter")).distinct()
    won_then = wins.join(calendar, "_quarter").where(F.col("won_on") >= week).groupBy("week_start", "region").agg(F.sum("worth").alias("won_all"))
    both = open_then.unionByName(won_then, allowMissingColumns=True).groupBy("week_start", "region").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("open_acv", "won_open", "won_all")])
    return both.select(
        "week_start", "region", money("open_acv").alias("open_acv"), money("won_open").alias("won_open"),
        money(F.col("won_all") - F.col("won_open")).alias("won_other"), safe_ratio(F.col("open_acv"), F.col("won_all"), 2, "decimal(18,2)").alias("needed_coverage"))


def coverage_source_rows(pipeline: DataFrame, bookings: DataFrame, targets: DataFrame, period: Period) -> DataFrame:
    """The rows that each sum of the opportunity coverage report is made of, with their amounts."""
    columns = ["reporting_region", "product_flag", "reporting_manager", "net_new_acv_usd", "close_date"]
    opened = current_open_opps(pipeline, keep=columns).where((F.col("net_new_acv_usd") > 0) & in_period(F.col("close_date"), period))
    # Two channels of a manager may carry the same name here; then the row counts twice.
    channels = manager_channels(bookings).where(F.col("manager").isNotNull()).groupBy(
        "manager", F.coalesce("channel_type", F.lit("UNKNOWN")).alias("channel")).agg(F.count(F.lit(1)).alias("times"))
    opened = opened.join(channels, opened["reporting_manager"] == channels["manager"], "left").withColumns({
        "channel": F.coalesce("channel", F.lit("UNKNOWN")), "net_new_acv_usd": money(F.col("net_new_acv_usd") * F.coalesce("times", F.lit(1)))})

    def rows(df: DataFrame, measure: str, region: str, product: str, channel: str, amount: str, rolled_up: tuple[bool, ...]) -> DataFrame:
        def label(rolled: bool) -> Column:
            return F.struct(F.lit(rolled).alias("rolled_up"), (F.lit(GLOBAL) if rolled else F.col(region)).alias("region"))

        return df.select(
            F.lit(measure).alias("measure"), F.inline(F.array(*map(label, rolled_up))), F.col(product).alias("product"),
            F.col(channel).alias("channel_type"), "row_index", F.col(amount).alias("amount"))

    stored = targets.where(
        F.col("region").isNotNull() & F.col("product").isNotNull() & F.col("type").isNotNull() & (F.col("product") != "Total") & (F.col("type") != "Total"))
    return rows(opened, "pipeline", "reporting_region", "product_flag", "channel", "net_new_acv_usd", (False, True)).unionByName(
        rows(bookings.where(in_period(F.col("close_date"), period)), "bookings", "reporting_region", "product_flag", "deal_type", "net_new_acv_usd", (False, True))
    ).unionByName(rows(stored, "target", "region", "product", "type", "net_new_acv_target", (False,)))
