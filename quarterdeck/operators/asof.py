"""As-of join: each row beside what was known of its key when it arrived.

A join on "arrived earlier" would pair every row with all earlier ones. Here both sides are put
in order of arrival and the best row so far is carried along. The order is kept per key and
day; a small table of each day's best carries it from day to day. So a key that holds a large
share of the rows spreads over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import utc_date


def last_known(left: DataFrame, right: DataFrame, key: str, at: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Every ``left`` row with ``known``: a struct of ``order`` and ``keep`` from the ``right`` row
    of the same key that is greatest by ``order`` among those with an earlier ``at``.

    ``known`` is null without such a row. Rows of both sides at the same moment don't see each
    other, and a null key matches nothing.
    """
    state = F.struct(*order, *keep)
    rows = left.select(key, at, F.struct(*left.columns).alias("_row"), F.lit(None).cast(right.select(state).schema[0].dataType).alias("_state"))
    states = right.where(F.col(key).isNotNull()).select(key, at, F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), state.alias("_state"))
    events = rows.unionByName(states).withColumn("_day", utc_date(at))

    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(key, "_day").agg(F.max("_state").alias("_best")).select(
        F.col(key).alias("_key"), F.col("_day").alias("_on"), F.max("_best").over(earlier).alias("_before"))
    # Rows come before the states of the same moment, so they don't see them.
    so_far = Window.partitionBy(key, "_day").orderBy(at, F.col("_state").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = events.withColumn("_today", F.max("_state").over(so_far)).where(F.col("_row").isNotNull())
    found = today.join(days, today[key].eqNullSafe(days["_key"]) & today["_day"].eqNullSafe(days["_on"]), "left")
    return found.select("_row.*", F.greatest("_today", "_before").alias("known"))
