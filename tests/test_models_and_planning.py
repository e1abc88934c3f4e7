"""Raking, learned models and the quarter-close entry point."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarterdeck.model import DEFAULT_PERIOD, Period
from quarterdeck.plans import jobs, loading, models
from quarterdeck.sources.tables import read_extract, read_extracts


def test_win_model_ignores_what_arrived_later(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    day = F.lit(DEFAULT_PERIOD.start)
    raw, opps = read_extract(spark, root, "bookings"), jobs.clean_open_opps(spark, root)
    found = models.opp_win_model(opps, raw, DEFAULT_PERIOD.start).orderBy("opp_id").collect()
    before = models.opp_win_model(opps.where(F.col("loaded_at") < day), raw.where(F.col("loaded_at") < day), DEFAULT_PERIOD.start)
    assert [r["opp_id"] for r in found] == [r["opp_id"] for r in before.orderBy("opp_id").collect()]
    booked = {r[0] for r in raw.where(F.col("loaded_at") < day).select("opp_id").collect()}
    assert not booked & {r["opp_id"] for r in found}


def test_win_model_is_calibrated_on_held_out_opportunities(spark, data_root):
    """Held-out log-loss is no worse than always predicting the base rate, and the mean
    predicted probability matches the observed win rate."""
    root = os.path.join(data_root, "sf0.01")
    data = models.labelled_opportunities(jobs.clean_open_opps(spark, root), read_extract(spark, root, "bookings"), DEFAULT_PERIOD.start)
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    scored = models._classifier().fit(train).transform(test)
    p = F.least(F.greatest(vector_to_array("probability").getItem(1), F.lit(1e-9)), F.lit(1 - 1e-9))
    base = train.agg(F.avg("won")).first()[0]
    row = scored.select(
        F.avg(p).alias("mean_p"), F.avg("won").alias("rate"),
        F.avg(-(F.col("won") * F.log(p) + (1 - F.col("won")) * F.log(1 - p))).alias("loss"),
        F.avg(-(F.col("won") * F.log(F.lit(base)) + (1 - F.col("won")) * F.log(F.lit(1 - base)))).alias("base_loss"),
    ).first()
    assert abs(row["mean_p"] - row["rate"]) < 0.03
    assert row["loss"] <= row["base_loss"] + 0.01


def test_win_model_scores_open_opportunities(spark, data_root):
    out = jobs.opp_win_model(spark, os.path.join(data_root, "sf0.001"))
    probs = [r["win_probability"] for r in out.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_landing_model_projects_each_known_series(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = jobs.bookings_forecast_model(spark, root)
    series = jobs.quarter_landing_projection(spark, root)
    assert out.count() == series.count()
    assert out.where(F.col("predicted_bookings").isNull()).count() == 0


def test_quarter_close_publishes_objects_with_query_row_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = {r["object_name"]: (r["kind"], r["rows"]) for r in
           loading.quarter_close_run(spark, read_extracts(spark, root), "qd_test_quarter", Period.of("2025-04-01", "2025-06-30")).collect()}
    assert out["forecast_attainment"] == ("view", jobs.forecast_attainment(spark, root).count())
    assert out["opportunity_coverage"] == ("view", jobs.opportunity_coverage(spark, root).count())
    assert out["daily_pacing"] == ("table", jobs.daily_pacing(spark, root).count())
    assert out["pacing_rollup"] == ("table", jobs.pacing_rollup(spark, root).count())
    assert out["bookings"] == ("table", read_extract(spark, root, "bookings").count())
