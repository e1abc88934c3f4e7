"""Weekly bookings of the next quarter per series, each with a range, from their own history.

Spark sums the history to one row per series and week, so what one task holds is bounded by the
calendar. A series' level is its mean since the last quarter that stood out, shaped by its rhythm
over the 13 weeks of a quarter. Rhythms are shrunk: only what exceeds the noise of past quarters
stays, and a series without a clear rhythm of its own takes that of all series. The range comes
from how far past weeks lay from the mean of their quarter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import monday_of, utc_date
from quarterdeck.functions.money import money
from quarterdeck.model import FORECAST_REGIONS, GLOBAL
from quarterdeck.operators.versions import latest_by

WEEKS = 13
# Share of past weeks left out below and above the range.
TAIL = 0.08
SERIES = ["region", "product", "channel_type"]
OUTPUT = "origin date, region string, product string, channel_type string, week_start date, forecast double, low double, high double"


def rhythm(weeks: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Factors of the 13 weeks of a quarter; ``base`` where the past quarters show nothing else.

    ``weeks`` ends with the last week of a quarter. Each quarter is measured by its own mean, so a
    strong quarter counts no more than a weak one.
    """
    quarters = weeks[len(weeks) % WEEKS:].reshape(-1, WEEKS)
    means = quarters.mean(axis=1)
    quarters = quarters[means > 0] / means[means > 0, None]
    if len(quarters) < 2:
        return base
    away = quarters - base
    noise = away.var(axis=0, ddof=1).mean() / len(quarters)
    signal = max((away.mean(axis=0) ** 2).mean() - noise, 0.0)
    return base + away.mean(axis=0) * (signal / (signal + noise) if signal else 0.0)


def quarters_since_shift(quarters: np.ndarray) -> np.ndarray:
    """The last quarters whose means agree: going back, the first one that stands out ends them."""
    count = 1
    while count < len(quarters):
        recent = quarters[-count:]
        tolerance = 2 * recent.std(ddof=1) * np.sqrt(1 / WEEKS + 1 / recent.size)
        if abs(quarters[-count - 1].mean() - recent.mean()) > tolerance:
            break
        count += 1
    return quarters[-count:]


def forecast_weeks(weeks: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast, low and high of the next 13 weeks."""
    factors = np.maximum(rhythm(weeks, base), 0.05)
    flat = weeks[len(weeks) % WEEKS:].reshape(-1, WEEKS) / factors
    recent = quarters_since_shift(flat)
    level = recent.mean()
    # Weeks are measured by the usual size of their own quarter, so a strong one doesn't widen the range.
    sizes = np.abs(flat).mean(axis=1)
    away = (flat - flat.mean(axis=1)[:, None])[sizes > 0] / sizes[sizes > 0, None]
    low, high = np.quantile(away, [TAIL, 1 - TAIL]) if away.size else (0.0, 0.0)
    spread = np.abs(recent).mean() * np.sqrt(1 + 1 / recent.size)
    return level * factors, (level + min(low, 0.0) * spread) * factors, (level + max(high, 0.0) * spread) * factors


def _forecast_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast the regions of one product and channel, and their sum."""
    origin = rows["origin"].iloc[0]
    first = rows["first_week"].iloc[0]
    count = (origin - first).days // 7
    place = rows["week_start"].map(lambda d: (d - first).days // 7)
    total = np.array(rows["all_series"].iloc[0], dtype=float)
    base = rhythm(total, np.ones(WEEKS))
    regions = sorted(rows["region"].unique())
    history = {r: np.zeros(count) for r in regions}
    for region, at, acv in zip(rows["region"], place, rows["acv"]):
        history[region][at] += acv
    found = {r: forecast_weeks(history[r], base) for r in regions}
    middle, low, high = forecast_weeks(sum(history.values()), base)
    # Whole cents, so that a range from nothing on holds a week without bookings.
    found = {r: (np.round(m, 2), np.floor(np.round(lo * 100, 3)) / 100, np.ceil(np.round(hi * 100, 3)) / 100) for r, (m, lo, hi) in found.items()}
    whole = sum(f[0] for f in found.values())
    found[GLOBAL] = (whole, np.round(whole + low - middle, 2), np.round(whole + high - middle, 2))
    return pd.DataFrame([
        (origin, region, rows["product"].iloc[0], rows["channel_type"].iloc[0], origin + dt.timedelta(days=7 * i),
         float(m[i]), float(min(lo[i], m[i])), float(max(hi[i], m[i])))
        for region, (m, lo, hi) in found.items() for i in range(WEEKS)
    ], columns=[c.split()[0] for c in OUTPUT.split(", ")])


def _weekly(deals: DataFrame, *keys: str) -> DataFrame:
    return deals.groupBy(*keys, *SERIES, "week_start").agg(F.coalesce(F.sum("acv"), F.lit(0)).alias("acv"))


def bookings_outlook(bookings: DataFrame, start: dt.date, history_from: dt.date, back_tests: Sequence[dt.date] = ()) -> DataFrame:
    """Forecast the 13 weeks from ``start``, and those from earlier Mondays as a back-test.

    Each forecast learns only from deals as known before its origin that closed from the Monday
    ``history_from`` on. Series need a region, product and channel. Rows of a back-test also have
    the ``actual`` bookings as known now. GLOBAL rows sum the regions of a product and channel.
    """
    origins = [start, *back_tests]
    if any((o - history_from).days % 7 or (o - history_from).days < 7 * WEEKS for o in origins):
        raise ValueError("origins and the start of history must be Mondays with a quarter or more between them")
    rows = bookings.select(
        "opp_id", "loaded_at", "row_index", F.col("reporting_region").alias("region"), F.col("product_flag").alias("product"),
        F.col("deal_type").alias("channel_type"), F.col("net_new_acv_usd").alias("acv"), "close_date")
    usable = F.col("region").isin(*FORECAST_REGIONS) & F.col("product").isNotNull() & F.col("channel_type").isNotNull()

    # The origin 'now' knows all rows.
    now = dt.date(9999, 12, 31)
    known = F.filter(F.array(*[F.lit(o) for o in [*origins, now]]), lambda o: utc_date("loaded_at") < o)
    deals = latest_by(rows.withColumn("origin", F.explode(known)), ["origin", "opp_id"], ["loaded_at", "row_index"]).where(
        usable & (F.col("close_date") >= F.lit(history_from)) & (F.col("close_date") < F.col("origin")))
    weekly = _weekly(deals.withColumn("week_start", monday_of(F.col("close_date"))), "origin")

    history = weekly.where(F.col("origin") != F.lit(now))
    sums = history.groupBy("origin", "week_start").agg(F.sum("acv").cast("double").alias("acv"))
    weeks = F.sequence(F.lit(history_from), F.date_sub("origin", 7), F.expr("interval 7 days"))
    by_week = sums.groupBy("origin").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "acv"))).alias("_by_week"))
    totals = by_week.select("origin", F.transform(weeks, lambda w: F.coalesce(F.element_at("_by_week", w), F.lit(0.0))).alias("all_series"))
    forecasts = history.join(totals, "origin").withColumns({"acv": F.col("acv").cast("double"), "first_week": F.lit(history_from)}).groupBy(
        "origin", "product", "channel_type").applyInPandas(_forecast_group, OUTPUT)

    actual = weekly.where(F.col("origin") == F.lit(now)).drop("origin").withColumnRenamed("acv", "_acv")
    rows = forecasts.join(actual, [*SERIES, "week_start"], "left")
    booked = F.sum(F.when(F.col("region") != GLOBAL, F.coalesce("_acv", F.lit(0))))
    whole = booked.over(Window.partitionBy("origin", "product", "channel_type", "week_start"))
    value = F.when(F.col("region") == GLOBAL, whole).otherwise(F.coalesce("_acv", F.lit(0)))
    return rows.select(
        "origin", *SERIES, "week_start", "forecast", "low", "high", money(F.when(F.col("origin") != F.lit(start), value)).alias("actual"))
