"""Changed or broken exports show as a changed mix of values: each month against all before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import month_start, parse_date, utc_date
from quarterdeck.functions.money import parse_money

# Columns whose texts are compared, by extract.
COMPARED = {
    "bookings": ("product_flag", "reporting_region", "opp_type", "type", "deal_type", "crm_region"),
    "pipeline": ("product_flag", "reporting_region"),
}


def extract_drift(extracts: dict[str, DataFrame]) -> DataFrame:
    """How far the values arriving in each month differ from those of all earlier months.

    ``drift`` is half the summed difference of the values' shares: 0 for the same mix, 1 for nothing
    in common. Of amounts and close dates only whether they can be read is compared. Rows are
    counted by value and month first, and values that a month lacks need no row of their own:
    together they hold what is left of the earlier months' share.
    """
    counts = None
    for name, columns in COMPARED.items():
        readable = {"net_new_acv_usd": parse_money("net_new_acv_usd"), "close_date": parse_date("close_date")}
        cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
        cells += [F.struct(F.lit(c).alias("column"), v.isNotNull().cast("string").alias("value")) for c, v in readable.items()]
        found = extracts[name].select(month_start(utc_date("loaded_at")).alias("month"), F.inline(F.array(*cells))).groupBy(
            F.lit(name).alias("dataset"), "column", "month", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = found if counts is None else counts.unionByName(found)

    by_value = Window.partitionBy("dataset", "column", "value").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counts.withColumn("_seen", F.sum("n").over(by_value)).groupBy("dataset", "column", "month").agg(
        F.sum("n").alias("rows"), F.count(F.when(F.col("_seen").isNull(), 1)).alias("new_values"),
        F.collect_list(F.struct("n", F.coalesce("_seen", F.lit(0)).alias("seen"))).alias("_values"))
    before = F.sum("rows").over(Window.partitionBy("dataset", "column").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    known = months.withColumn("_before", before).where(F.col("_before").isNotNull())
    apart = F.aggregate("_values", F.lit(1.0), lambda total, v: total - v["seen"] / F.col("_before") + F.abs(
        v["n"] / F.col("rows") - v["seen"] / F.col("_before")))
    return known.select("dataset", "column", "month", "rows", (apart / 2).alias("drift"), "new_values")
