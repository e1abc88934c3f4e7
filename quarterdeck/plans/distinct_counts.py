"""Distinct opportunities in any range of days, from one small stored summary per region and day.

A summary is a theta sketch: a sample of hashes whose size is bounded by ``LOG_ENTRIES``. The
union of several days' sketches counts an opportunity seen on many days once. Counts up to the
sketch's size are exact; the standard error beyond is about 1.1 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import utc_date

# Hashes a summary keeps at most, as a power of two (8 bytes each).
LOG_ENTRIES = 13
PERIOD_KINDS = ("month", "quarter", "year")


def daily_summaries(bookings: DataFrame, pipeline: DataFrame) -> DataFrame:
    """One row per region and UTC day of arrival, with the summary of the opportunities seen then."""
    seen = None
    for rows in (bookings, pipeline):
        part = rows.select(F.col("reporting_region").alias("region"), utc_date("loaded_at").alias("day"), "opp_id")
        seen = part if seen is None else seen.unionByName(part)
    return seen.groupBy("region", "day").agg(F.theta_sketch_agg("opp_id", LOG_ENTRIES).alias("opps"))


def _merged() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("opps", LOG_ENTRIES)).cast("bigint").alias("opps")


def distinct_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Opportunities seen per region from ``start`` to ``end``, both included."""
    return summaries.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("region").agg(_merged())


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Opportunities seen per region in each calendar month, quarter and year."""
    periods = F.array(*[F.struct(F.lit(k).alias("period_kind"), F.trunc("day", k).alias("period_start")) for k in PERIOD_KINDS])
    return summaries.select("region", "opps", F.inline(periods)).groupBy("region", "period_kind", "period_start").agg(_merged())
