"""Order statistics in Spark: exact medians and bounded-error quantiles.

``exact_median`` ranks values without sending a group to one task: values are range-
partitioned and sorted by (group, value), so a large group spans many partitions, and
numbered inside their partition; per-partition counts (one small row per partition and
group) turn those numbers into exact ranks within the group. Only the rows at the
middle ranks are kept. The numbered rows are a reliable checkpoint, so numbers and counts
come from one and the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.sources.sinks import ensure_checkpoint_dir



def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Median per group (mean of the two middle values for an even count), as a double."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    ordered = vals.repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
    tagged = ordered.select(
        *keys, value, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_seq")
    ).checkpoint()
    parts = tagged.groupBy("_pid", *keys).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = parts.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys], F.col("_pid").alias("_p"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_total"),
    )
    cond = (tagged["_pid"] == offsets["_p"]) & reduce(
        lambda a, b: a & b, [tagged[k].eqNullSafe(offsets[f"_g_{k}"]) for k in keys], F.lit(True)
    )
    ranked = tagged.join(offsets, cond).select(
        *keys, value, "_total", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("_rank")
    )
    k_low = F.floor((F.col("_total") + 1) / 2)
    k_high = F.floor(F.col("_total") / 2) + 1
    middle = ranked.where((F.col("_rank") == k_low) | (F.col("_rank") == k_high))
    picked = middle.groupBy(*keys).agg(
        F.max(F.when(F.col("_rank") == k_low, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_rank") == k_high, F.col(value))).alias("_hi"),
    )
    medians = picked.select(*keys, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out))
    # One row per group: written once as a reliable checkpoint so later joins reuse it.
    return medians.checkpoint()


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: dict[str, float],
                     accuracy: int = 10000, also: dict[str, Column] | None = None) -> DataFrame:
    """Quantiles per group from Spark's mergeable quantile sketch; each returned value's
    rank is within n / accuracy of the exact rank. ``also`` adds further aggregates."""
    also = also or {}
    probs = list(qs.values())
    grouped = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, probs, accuracy).alias("_q"),
        *[v.alias(k) for k, v in also.items()]
    )
    return grouped.select(*group, "_n", *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(qs)], *also)
