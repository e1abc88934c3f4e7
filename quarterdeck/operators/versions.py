"""Latest-version selection and exact-copy detection.

Winners are chosen with ``max_by`` over a struct of the ordering columns. That is a
plain aggregate, so Spark combines it map-side before the shuffle: an opportunity id
that owns a large share of the rows costs one partial row per task, not one task
holding the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None,
              keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared in order).

    With ``count_as`` the number of rows of the key is added under that name. ``keep``
    limits the carried columns (key and order columns are always kept): the winner is
    carried as a struct, which Catalyst cannot prune afterwards, so narrow it up front.
    """
    cols = list(df.columns) if keep is None else list(dict.fromkeys([*key, *order, *keep]))
    aggs = [F.max_by(F.struct(*cols), F.struct(*order)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    return out.select("_best.*", *([count_as] if count_as else []))


def latest_deal_versions(bookings: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Current version of each deal: greatest loaded_at, then row_index; plus versions."""
    return latest_by(bookings, ["opp_id"], ["loaded_at", "row_index"], count_as="versions", keep=keep)


def current_open_opps(pipeline: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshot row per opportunity: greatest week_start, loaded_at, row_index.
    Rows with no week_start never win."""
    dated = pipeline.where(F.col("week_start").isNotNull())
    return latest_by(dated, ["opp_id"], ["week_start", "loaded_at", "row_index"], keep=keep)


def latest_per_week(pipeline: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per opportunity and snapshot week: greatest loaded_at, then row_index."""
    dated = pipeline.where(F.col("week_start").isNotNull())
    return latest_by(dated, ["opp_id", "week_start"], ["loaded_at", "row_index"], keep=keep)


def exact_copies(df: DataFrame, dataset: str, identity: str = "row_index") -> DataFrame:
    """Groups of two or more rows equal in every column but ``identity`` (null equals
    null): dataset, first_row_index, opp_id, copies, row_indexes (ascending)."""
    others = [c for c in df.columns if c != identity]
    groups = df.groupBy(*others).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(identity).alias("first_row_index"),
        F.sort_array(F.collect_list(identity)).alias("row_indexes"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.lit(dataset).alias("dataset"), "first_row_index", "opp_id", "copies", "row_indexes"
    )
