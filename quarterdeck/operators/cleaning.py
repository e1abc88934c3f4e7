"""The four cleaning jobs: typed, repaired and audited copies of the raw sales extracts.

Each job is a chain of narrow projections (plus, for forecast and targets, one filter
that drops in-band subtotals), so a cleaned table costs one pass over its input and no
shuffle. Raw text columns arrive as exported; missing-value tokens become null first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import parse_date
from quarterdeck.functions.money import money_text, parse_money
from quarterdeck.functions.text import contains_ci, null_if_token, starts_with
from quarterdeck.model import (
    DATE_COLUMNS,
    MSG_CHURN_NAME,
    MSG_FORECAST_REGION,
    MSG_PIPELINE_ACV,
    MSG_REGION_REPAIRED,
    MSG_RENEWAL,
    MSG_TARGET_ACV,
    MSG_UNMARKED_CHURN,
    REQUIRED_COLUMNS,
    VALID_REGIONS,
)
from quarterdeck.operators.quality import Derive, Rule, audit

BOOKINGS_COLUMNS = (
    "row_index", "opp_id", "opp_name", "opp_type", "type", "deal_type", "product_flag",
    "reporting_region", "crm_region", "reporting_manager", "net_new_acv_usd", *DATE_COLUMNS,
    "loaded_at", "dq_flag", "outcome", "dq_check",
)
PIPELINE_COLUMNS = (
    "row_index", "opp_id", "reporting_region", "reporting_manager", "product_flag",
    "net_new_acv_usd", *DATE_COLUMNS, "loaded_at", "dq_flag", "dq_check",
)
FORECAST_COLUMNS = (
    "row_index", "region", "level", "manager", "product", "forecast_value", "crm_region",
    "dq_flag", "dq_check",
)
TARGETS_COLUMNS = (
    "row_index", "region", "hierarchy", "status", "type", "product", "net_new_acv_target",
    "dq_flag", "dq_check",
)


class MissingColumnsError(ValueError):
    """An extract lacks columns its cleaning job reads."""


def check_columns(df: DataFrame, dataset: str, columns: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in dict.fromkeys(columns[dataset]) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{dataset} extract lacks columns {missing}")


def _untokenize(df: DataFrame, keep: tuple[str, ...] = ("row_index", "loaded_at")) -> DataFrame:
    """Null every missing-value token in the text columns."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in keep]
    return df.withColumns({c: null_if_token(c) for c in text})


def _invalid_region(col: str) -> F.Column:
    return ~F.coalesce(F.col(col).isin(*VALID_REGIONS), F.lit(False))


def _with_dates(df: DataFrame) -> DataFrame:
    present = [c for c in DATE_COLUMNS if c in df.columns]
    out = df.withColumns({c: parse_date(c) for c in present})
    # Optional date columns absent from an extract are carried as null dates.
    return out.withColumns({c: F.lit(None).cast("date") for c in DATE_COLUMNS if c not in df.columns})


def audit_bookings(raw: DataFrame, keep_original_type: bool = False, net_new_only: bool = False) -> DataFrame:
    """Bookings with the rule trail kept in the hidden issue array (see ``quality``).

    With ``keep_original_type`` the opp_type as exported (before the churn rule rewrites
    it) is carried as ``original_opp_type``. By default every negative-ACV row is
    retyped Renewal; ``net_new_only`` limits that to rows typed exactly 'Net New'.
    """
    check_columns(raw, "bookings")
    df = _with_dates(_untokenize(raw)).withColumn("net_new_acv_usd", parse_money("net_new_acv_usd"))
    extra = ["original_opp_type"] if keep_original_type else []
    if keep_original_type:
        df = df.withColumn("original_opp_type", F.col("opp_type"))
    negative = F.col("net_new_acv_usd") < 0
    steps = [
        Rule(MSG_REGION_REPAIRED, "reporting_region", _invalid_region("reporting_region"),
             {"reporting_region": F.col("crm_region")}),
        Rule(MSG_CHURN_NAME, "opp_name", negative & ~starts_with(F.col("opp_name"), "CHURN"),
             {"opp_name": F.concat(F.lit("CHURN - "), F.col("opp_name"))}),
        Derive({"outcome": F.when(negative, F.lit("Churn")).otherwise(F.col("opp_type"))}),
        Rule(MSG_RENEWAL, "deal_type", negative & (F.col("opp_type") == "Net New") if net_new_only else negative,
             {"opp_type": F.lit("Renewal")}),
        Rule(MSG_UNMARKED_CHURN, "net_new_acv_usd", negative & ~contains_ci(F.col("opp_type"), "churn"),
             logged=money_text),
    ]
    return audit(df, steps).select(*BOOKINGS_COLUMNS, *extra, "_dq_issues")


def audit_pipeline(raw: DataFrame) -> DataFrame:
    """Open-opportunity snapshots; regions are not repaired, only the amount is checked."""
    check_columns(raw, "pipeline")
    df = _with_dates(_untokenize(raw)).withColumn("net_new_acv_usd", parse_money("net_new_acv_usd"))
    steps = [Rule(MSG_PIPELINE_ACV, "net_new_acv_usd", F.coalesce(F.col("net_new_acv_usd") <= 0, F.lit(True)),
                  logged=money_text)]
    return audit(df, steps).select(*PIPELINE_COLUMNS, "_dq_issues")


def audit_forecast(raw: DataFrame) -> DataFrame:
    """Forecast rows without product subtotals; invalid regions repaired from crm_region."""
    check_columns(raw, "forecast")
    df = _untokenize(raw)
    df = df.where(~F.coalesce(F.lower(F.col("product")) == "total", F.lit(False)))
    df = df.withColumn("forecast_value", parse_money("forecast_value"))
    steps = []
    if "crm_region" in df.columns:
        steps.append(Rule(MSG_FORECAST_REGION, "region", _invalid_region("region"), {"region": F.col("crm_region")}))
    else:
        df = df.withColumn("crm_region", F.lit(None).cast("string"))
    return audit(df, steps).select(*FORECAST_COLUMNS, "_dq_issues")


def audit_targets(raw: DataFrame) -> DataFrame:
    """Targets without channel subtotals; Total-product and GLOBAL rows are kept."""
    check_columns(raw, "targets")
    df = _untokenize(raw)
    df = df.where(~F.coalesce(F.lower(F.col("type")) == "total", F.lit(False)))
    df = df.withColumn("net_new_acv_target", parse_money("net_new_acv_target"))
    steps = [Rule(MSG_TARGET_ACV, "net_new_acv_target",
                  F.coalesce(F.col("net_new_acv_target") <= 0, F.lit(True)), logged=money_text)]
    return audit(df, steps).select(*TARGETS_COLUMNS, "_dq_issues")


def clean_bookings(raw: DataFrame) -> DataFrame:
    return audit_bookings(raw).drop("_dq_issues")


def clean_pipeline(raw: DataFrame) -> DataFrame:
    return audit_pipeline(raw).drop("_dq_issues")


def clean_forecast(raw: DataFrame) -> DataFrame:
    return audit_forecast(raw).drop("_dq_issues")


def clean_targets(raw: DataFrame) -> DataFrame:
    return audit_targets(raw).drop("_dq_issues")
