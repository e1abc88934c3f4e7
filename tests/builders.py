"""Small raw extracts built in tests: every value column is text, as exported.

The names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BOOKING_FIELDS = [
    "row_index", "opp_id", "opp_name", "opp_type", "type", "deal_type", "product_flag", "reporting_region",
    "crm_region", "reporting_manager", "net_new_acv_usd", "close_date", "start_date", "created_date",
    "qualified_date", "week_start", "loaded_at",
]
PIPELINE_FIELDS = [
    "row_index", "opp_id", "reporting_region", "reporting_manager", "product_flag", "net_new_acv_usd",
    "close_date", "start_date", "created_date", "qualified_date", "week_start", "loaded_at",
]
FORECAST_FIELDS = ["row_index", "region", "level", "manager", "product", "forecast_value", "crm_region"]
TARGET_FIELDS = ["row_index", "region", "hierarchy", "status", "type", "product", "net_new_acv_target"]

LOADED = dt.datetime(2025, 7, 2, 12, 0, tzinfo=dt.timezone.utc)


def _schema(fields: list[str]) -> str:
    types = {"row_index": "bigint", "loaded_at": "timestamp"}
    return ", ".join(f"{f} {types.get(f, 'string')}" for f in fields)


def _frame(spark: SparkSession, fields: list[str], defaults: dict, rows: list[dict]) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "row_index": i, **r}
        data.append(tuple(full.get(f) for f in fields))
    return spark.createDataFrame(data, _schema(fields))


def bookings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {
        "opp_id": "OPP", "opp_name": "Acme Deal", "opp_type": "Net New", "type": "New Business",
        "deal_type": "Direct", "product_flag": "Core", "reporting_region": "AMER", "crm_region": "AMER",
        "reporting_manager": "Ann Example", "net_new_acv_usd": "$100", "close_date": "2025-04-10",
        "week_start": "2025-04-07", "loaded_at": LOADED,
    }
    rows = [{"opp_id": f"OPP{i}", **r} for i, r in enumerate(rows)]
    return _frame(spark, BOOKING_FIELDS, defaults, rows)


def pipeline(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {
        "reporting_region": "AMER", "reporting_manager": "Ann Example", "product_flag": "Core",
        "net_new_acv_usd": "$100", "close_date": "2025-05-10", "week_start": "2025-03-31", "loaded_at": LOADED,
    }
    rows = [{"opp_id": f"P{i}", **r} for i, r in enumerate(rows)]
    return _frame(spark, PIPELINE_FIELDS, defaults, rows)


def forecast(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"region": "AMER", "level": "Manager", "manager": "Ann Example", "product": "Core",
                "forecast_value": "$100", "crm_region": "AMER"}
    return _frame(spark, FORECAST_FIELDS, defaults, rows)


def targets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"region": "AMER", "hierarchy": "Region", "status": "Included", "type": "Direct", "product": "Core",
                "net_new_acv_target": "$100"}
    return _frame(spark, TARGET_FIELDS, defaults, rows)
