"""Laws that must hold at any size: long chains, exact counts, complete loads and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarterdeck.model import LOADED_COLUMNS
from quarterdeck.operators.cleaning import MissingColumnsError
from quarterdeck.operators.components import connected_components
from quarterdeck.operators.stats import exact_median
from quarterdeck.plans import bookings, loading
from quarterdeck.sources import csv_lines, sinks
from quarterdeck.sources.tables import read_extracts
from quarterdeck.streaming.sinks import compact, read_upserted, upsert_writer


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("key"), ((F.col("id") * 7919) % 1000).alias("node"))
    found = connected_components(edges).collect()
    assert len(found) == 300 and len({r["component"] for r in found}) == 1


def test_few_booked_beside_many_open_are_counted_exactly(spark):
    booked = spark.range(60, 100).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), F.col("id"))).alias("i"))
    booked = booked.select(F.concat(F.lit("m"), "n").alias("reporting_manager"), F.concat("n", F.lit("-"), "i").alias("opp_id"))
    opened = spark.range(60, 100).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), F.lit(1500))).alias("i"))
    opened = opened.select(F.concat(F.lit("m"), "n").alias("reporting_manager"), F.concat("n", F.lit("+"), "i").alias("opp_id"))
    for row in bookings.distinct_opps(booked.union(booked), opened).collect():
        n = int(row["manager"][1:])
        assert (row["booked_opps"], row["open_opps"], row["total_opps"]) == (n, 1500, n + 1500)


def test_load_without_a_column_leaves_the_namespace(spark, data_root):
    raw = read_extracts(spark, os.path.join(data_root, "sf0.001"))
    sinks.reset_namespace(spark, "qd_test_columns")
    sinks.write_table(spark.range(3), "qd_test_columns.earlier")
    for name, columns in LOADED_COLUMNS.items():
        for column in dict.fromkeys(columns):
            with pytest.raises(MissingColumnsError):
                loading.load_all(spark, {**raw, name: raw[name].drop(column)}, "qd_test_columns")
    assert spark.table("qd_test_columns.earlier").count() == 3


def test_blank_header_label_keeps_its_position(spark):
    lines = spark.createDataFrame([("f", 0, 'Region,,"A, b",'), ("f", 1, "AMER,x,y,z")], "file_name string, line_no long, line string")
    heads = csv_lines.header_fields(lines).orderBy("position").collect()
    assert [(r["position"], r["raw_header"], r["column_name"]) for r in heads] == [(0, "Region", "region"), (1, "", ""), (2, "A, b", "a_b"), (3, "", "")]
    assert sorted(r["value"] for r in csv_lines.records(lines).collect()) == ["AMER", "x", "y", "z"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_median_does_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200_001).select((F.col("id") % 2).alias("g"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("v"))
        expected = {r["g"]: r["m"] for r in rows.groupBy("g").agg(F.median("v").alias("m")).collect()}
        assert {r["g"]: r["median"] for r in exact_median(rows, ["g"], "v").collect()} == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_upserts_write_deltas_in_any_order(spark):
    batches = [spark.createDataFrame(rows, "k string, t long, v string") for rows in (
        [("a", 1, "old"), ("b", 5, "b5")], [("a", 3, "new"), ("a", 2, "mid")], [("b", 4, "b4"), ("c", 1, "c1")])]
    expected = {("a", 3, "new"), ("b", 5, "b5"), ("c", 1, "c1")}
    for order in ((0, 1, 2), (2, 1, 0)):
        root = sinks.fresh_dir(spark, "upsert-test")
        write = upsert_writer(root, ["k"], ["t"])
        for number, i in enumerate(order):
            write(batches[i], number)
        write(batches[order[-1]], 2)  # a replay
        assert spark.read.parquet(f"{root}/d=1").count() == 1
        assert {tuple(r) for r in read_upserted(spark, root, ["k"], ["t"]).collect()} == expected
        compact(spark, root, ["k"], ["t"])
        write(batches[0], 3)
        assert {tuple(r) for r in read_upserted(spark, root, ["k"], ["t"]).collect()} == expected
