"""Top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, salt) buckets, where the salt spreads a large
group over many tasks; only the k best of each bucket survive to the final ranking
within the group, which then orders at most k x salts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_by: str,
          rank_col: str = "rank") -> DataFrame:
    """The k first rows per group under ``order`` (a total order), ranked 1..k."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(SALTS)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
