"""Shared vocabulary: periods, report dimensions, money type, region lists and rule messages."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql.types import DecimalType

# Money is held to cents everywhere; sums are cast back to this type before dividing.
MONEY = DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

# Regions a booking or forecast row may report under.
VALID_REGIONS = ("AMER", "EMEA", "APAC", "DASH", "JAPAN", "GLOBAL")
# Regions a forecast may be counted in before the GLOBAL roll-up is derived.
FORECAST_REGIONS = ("AMER", "EMEA", "APAC", "JAPAN", "DASH")
GLOBAL = "GLOBAL"

# Cell texts that mean "missing" in the raw extracts (the empty string included).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# The five date columns of the bookings and opportunity extracts.
DATE_COLUMNS = ("close_date", "start_date", "created_date", "qualified_date", "week_start")

# Report dimensions after conforming source columns.
DIMS = ("region", "product", "channel_type")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"period starts {self.start} after it ends {self.end}")

    @classmethod
    def of(cls, start: str, end: str) -> Period:
        return cls(dt.date.fromisoformat(start), dt.date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT_PERIOD = Period.of("2025-04-01", "2025-06-30")


# Data-quality rule messages; they are stored in dq_flag and in the issue log.
MSG_REGION_REPAIRED = "Reporting Region was missing or invalid and was set to CRM Region"
MSG_CHURN_NAME = "Opp name prefixed with 'CHURN' to reflect negative ACV"
MSG_RENEWAL = "Deal type changed from 'Net New' to 'Renewal' due to churn status"
MSG_UNMARKED_CHURN = "ACV is negative, but opportunity is not marked as churn"
MSG_FORECAST_REGION = "Region was invalid and imputed from CRM Region"
MSG_PIPELINE_ACV = "Pipeline ACV is zero or negative, which is invalid"
MSG_TARGET_ACV = "Target ACV is missing or not positive"

# Columns that each cleaning job cannot do without.
REQUIRED_COLUMNS = {
    "bookings": (
        "row_index", "opp_id", "opp_name", "opp_type", "type", "deal_type", "product_flag",
        "reporting_region", "crm_region", "reporting_manager", "net_new_acv_usd", "close_date",
        "loaded_at",
    ),
    "pipeline": (
        "row_index", "opp_id", "reporting_region", "reporting_manager", "product_flag",
        "net_new_acv_usd", "close_date", "loaded_at",
    ),
    "forecast": ("row_index", "region", "level", "manager", "product", "forecast_value"),
    "targets": ("row_index", "region", "hierarchy", "status", "type", "product", "net_new_acv_target"),
}

# Columns each cleaning job reads; a load checks them all before touching the catalog.
LOADED_COLUMNS = {
    "bookings": REQUIRED_COLUMNS["bookings"] + DATE_COLUMNS,
    "pipeline": REQUIRED_COLUMNS["pipeline"] + DATE_COLUMNS,
    "forecast": (*REQUIRED_COLUMNS["forecast"], "crm_region"),
    "targets": REQUIRED_COLUMNS["targets"],
}
