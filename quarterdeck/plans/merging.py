"""Upserting a bookings increment into a current-deals table by opportunity id.

The table is a ``VersionedTable``; a merge compares each increment deal's latest row with the
stored one and appends only the rows that are newer. Re-running a merge with the same
increment appends nothing and yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.versions import latest_by
from quarterdeck.sources.sinks import VersionedTable

COLUMNS = [
    "opp_id", "row_index", "net_new_acv_usd", "close_date", "reporting_region", "product_flag", "deal_type",
    "reporting_manager", "loaded_at", "dq_check",
]
ORDER = ["loaded_at", "row_index"]


def write_existing(table: VersionedTable, current_deals: DataFrame) -> DataFrame:
    """Seed the table with current deals, every row marked kept."""
    return table.write(current_deals.select(*COLUMNS, F.lit("kept").alias("action")))


def merge_increment(table: VersionedTable, increment: DataFrame) -> DataFrame:
    """Upsert the increment by opp_id and return the merged table.

    action: inserted (new opp_id), updated (a newer row replaced the stored one), or the
    stored action when the stored row still wins (on a tie the stored row is kept).
    """
    stored = latest_by(table.rows(), ["opp_id"], ORDER).select(F.col("opp_id").alias("_id"), F.struct(*ORDER).alias("_stored"))
    incoming = latest_by(increment.select(*COLUMNS), ["opp_id"], ORDER)
    newer = incoming.join(stored, incoming["opp_id"].eqNullSafe(stored["_id"]), "left").where(
        F.col("_stored").isNull() | (F.struct(*ORDER) > F.col("_stored")))
    action = F.when(F.col("_stored").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))
    table.append(newer.select(*COLUMNS, action.alias("action")))
    return latest_by(table.rows(), ["opp_id"], ORDER)
