"""Extracts for the public: codes in place of managers and opportunities, no deal names.

A code is a keyed hash (HMAC with SHA-256) of the name. Whoever lacks the key can't test names
against it. The key's two pads travel as data of a one-row table, so query plans and logs don't
show them, and nothing writes them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.plans.spellings import spelling_key
from quarterdeck.sources.sinks import export_csv

BLOCK = 64  # bytes that SHA-256 takes at a time
# region, product, channel, amount, close date, manager and opportunity column of each extract.
PUBLISHED = {
    "bookings": ("reporting_region", "product_flag", "deal_type", "net_new_acv_usd", "close_date", "reporting_manager", "opp_id"),
    "pipeline": ("reporting_region", "product_flag", None, "net_new_acv_usd", "close_date", "reporting_manager", "opp_id"),
    "forecast": ("region", "product", None, "forecast_value", None, "manager", None),
    "targets": ("region", "product", "type", "net_new_acv_target", None, None, None),
}


def keyed_code(spark: SparkSession, key: bytes):
    """A function that turns a text column into codes under ``key``; null and blank texts get null."""
    if not key:
        raise ValueError("the key must not be empty")
    padded = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def code(text: Column) -> Column:
        digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
        return F.when(spelling_key(text) != "", digest)

    return code


def without_names(spark: SparkSession, cleaned: dict[str, DataFrame], key: bytes) -> dict[str, DataFrame]:
    """The cleaned extracts by name, each with the same published columns. Spellings of a manager
    that differ only in case and white space share a code; opportunity ids are taken exactly."""
    code = keyed_code(spark, key)
    published = {}
    for name, (region, product, channel, amount, close, manager, opp) in PUBLISHED.items():
        def given(column: str | None, kind: str) -> Column:
            return F.col(column) if column else F.lit(None).cast(kind)

        published[name] = cleaned[name].select(
            F.lit(name).alias("dataset"), "row_index", given(region, "string").alias("region"), given(product, "string").alias("product"),
            given(channel, "string").alias("channel_type"), given(amount, "decimal(18,2)").alias("amount"), given(close, "date").alias("close_date"),
            code(spelling_key(given(manager, "string"))).alias("manager_code"), code(given(opp, "string")).alias("opp_code"))
    return published


def publish(published: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write one CSV export for each dataset below ``folder`` and return all their rows."""
    out = None
    for name, rows in published.items():
        export_csv(rows, f"{folder.rstrip('/')}/{name}")
        out = rows if out is None else out.unionByName(rows)
    return out
