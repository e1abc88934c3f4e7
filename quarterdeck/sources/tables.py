"""Reading the raw sales extracts stored as Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Extract name -> stored table name.
EXTRACTS = {
    "bookings": "booked_deals",
    "pipeline": "open_opportunities",
    "forecast": "forecast_submissions",
    "targets": "sales_targets",
    "lines": "extract_lines",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read one of the raw extracts (bookings, pipeline, forecast, targets, lines)."""
    return read_table(spark, root, EXTRACTS[dataset])


def read_extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {d: read_extract(spark, root, d) for d in ("bookings", "pipeline", "forecast", "targets")}
