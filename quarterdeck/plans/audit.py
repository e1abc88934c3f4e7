"""Audited extracts and their issue log, plus profiling of raw amounts and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import matched_format, parse_date
from quarterdeck.functions.money import parse_money
from quarterdeck.model import (
    DATE_COLUMNS, MSG_CHURN_NAME, MSG_FORECAST_REGION, MSG_PIPELINE_ACV, MSG_REGION_REPAIRED, MSG_RENEWAL, MSG_TARGET_ACV,
    MSG_UNMARKED_CHURN, NULL_TOKENS,
)
from quarterdeck.operators import cleaning
from quarterdeck.operators.quality import issue_log
from quarterdeck.operators.topk import top_k

AUDITORS = {
    "bookings": cleaning.audit_bookings,
    "forecast": cleaning.audit_forecast,
    "pipeline": cleaning.audit_pipeline,
    "targets": cleaning.audit_targets,
}
AMOUNT_COLUMNS = {
    "bookings": "net_new_acv_usd",
    "pipeline": "net_new_acv_usd",
    "forecast": "forecast_value",
    "targets": "net_new_acv_target",
}


def audit_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Check every extract's columns, then audit each (lazily)."""
    for name, df in raw.items():
        cleaning.check_columns(df, name)
    return {name: AUDITORS[name](df) for name, df in raw.items()}


def dq_issue_log(audited: dict[str, DataFrame]) -> DataFrame:
    """One row per fired rule across the audited extracts."""
    logs = [issue_log(df, name) for name, df in audited.items()]
    out = logs[0]
    for other in logs[1:]:
        out = out.unionByName(other)
    return out


# Column that each rule's message is logged against, by extract.
LOGGED_COLUMNS = {
    "bookings": {MSG_REGION_REPAIRED: "reporting_region", MSG_CHURN_NAME: "opp_name", MSG_RENEWAL: "deal_type",
                 MSG_UNMARKED_CHURN: "net_new_acv_usd"},
    "pipeline": {MSG_PIPELINE_ACV: "net_new_acv_usd"},
    "forecast": {MSG_FORECAST_REGION: "region"},
    "targets": {MSG_TARGET_ACV: "net_new_acv_target"},
}


def stored_issue_log(tables: dict[str, DataFrame]) -> DataFrame:
    """The issue log read from audited tables: ``dq_flag`` names the rules that fired, and the
    logged values are the row's own, so nothing but the tables needs to be stored or parsed."""
    out = None
    for name, table in tables.items():
        fired = [
            F.when(F.col("dq_flag").contains(message + "; "),
                   F.struct(F.lit(column).alias("column"), F.lit(message).alias("issue"), F.col(column).cast("string").alias("value")))
            for message, column in LOGGED_COLUMNS[name].items()]
        log = table.where(F.col("dq_flag") != "").select(F.lit(name).alias("dataset"), "row_index", F.explode(F.array_compact(F.array(*fired))).alias("_issue"))
        log = log.select("dataset", "row_index", "_issue.*")
        out = log if out is None else out.unionByName(log)
    return out


def dq_scorecard(audited: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and issue: flagged rows and their share; issue null = Failed rows."""
    parts = []
    for name, df in audited.items():
        per_row = df.select(
            F.lit(name).alias("dataset"), "dq_check", F.col("_dq_issues.issue").alias("_issues")
        )
        parts.append(per_row)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Each row contributes once to its dataset total (position 0) and once per fired
    # issue (later positions whose issue is set); unfired rules are null and skipped.
    tagged = rows.select(
        "dataset",
        F.posexplode_outer(F.concat(F.array(F.lit(None).cast("string")), F.col("_issues"))).alias("_pos", "issue"),
        (F.col("dq_check") == "Failed").alias("_failed"),
    ).where((F.col("_pos") == 0) | F.col("issue").isNotNull())
    counts = tagged.groupBy("dataset", "issue").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_failed"), 1)).alias("_failed_n")
    )
    totals = counts.where(F.col("issue").isNull()).select("dataset", F.col("_n").alias("dataset_rows"))
    out = counts.join(totals, "dataset").select(
        "dataset", "issue",
        F.when(F.col("issue").isNull(), F.col("_failed_n")).otherwise(F.col("_n")).alias("flagged_rows"),
        "dataset_rows",
    )
    return out.withColumn("flagged_share", F.col("flagged_rows") / F.col("dataset_rows"))


def parse_amounts(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw amount of the four extracts with its parsed money value."""
    parts = [
        df.select(F.lit(name).alias("dataset"), "row_index", F.col(AMOUNT_COLUMNS[name]).alias("raw_value"))
        for name, df in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("amount", parse_money("raw_value"))


def amount_format_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw amount texts classed by format, with how many parse and their sum."""
    amounts = parse_amounts(raw)
    v, a = F.col("raw_value"), F.col("amount")
    cls = (
        F.when(v.isNull(), "null")
        .when(v.isin(*NULL_TOKENS), "token")
        .when(v == "$-", "dash")
        .when(v.startswith("(") & v.endswith(")"), "parenthesised")
        .when(a < 0, "negative")
        .when(a == 0, "zero")
        .when(a != F.floor(a), "fractional")
        .when(a.isNotNull(), "whole")
        .otherwise("junk")
    )
    return amounts.groupBy("dataset", cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("parsed_rows"),
        F.sum("amount").cast("decimal(18,2)").alias("amount_sum"),
    )


def parse_extract_dates(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw date cell of bookings and pipeline with its parsed date and format."""
    parts = []
    for name in ("bookings", "pipeline"):
        df = raw[name]
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
            for c in DATE_COLUMNS if c in df.columns
        ])
        parts.append(df.select(F.lit(name).alias("dataset"), "row_index", F.inline_outer(cells)))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "dataset", "row_index", "column_name", "raw_value",
        parse_date("raw_value").alias("parsed"), matched_format("raw_value").alias("format"),
    )


def extract_null_profile(raw: dict[str, DataFrame], tables: dict[str, str]) -> DataFrame:
    """Per raw text column: nulls, blanks, missing-value tokens, padded values and
    distinct values (exact). Each table is unpivoted to (column, value) pairs so all
    columns share one aggregation and one distinct count."""
    tokens = [t for t in NULL_TOKENS if t != ""]
    parts = []
    for name, df in raw.items():
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text
        ])))
        v = F.col("value")
        per = cells.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(v.isNull(), 1)).alias("nulls"),
            F.count(F.when(F.trim(v) == "", 1)).alias("blanks"),
            F.count(F.when(v.isin(*tokens), 1)).alias("tokens"),
            F.count(F.when(v != F.trim(v), 1)).alias("padded"),
            F.count_distinct(v).alias("distinct_values"),
        )
        parts.append(per.select(F.lit(tables[name]).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rows", "nulls", "blanks", "tokens", "padded", "distinct_values")


def review_sample(log: DataFrame, seed: int, per_issue: int = 25) -> DataFrame:
    """A uniform sample without replacement of ``per_issue`` log rows per (dataset, issue).

    Each row's sort key is a hash of the seed and the row's identity, so the draw is the
    same for the same seed whatever the partitioning; the smallest keys are kept with a
    salted two-phase top-k, so a large issue group never lands in one task.
    """
    keyed = log.withColumn("_key", F.xxhash64(F.lit(seed), "dataset", "row_index", "issue", "column"))
    sizes = log.groupBy("dataset", "issue").agg(F.least(F.count(F.lit(1)), F.lit(per_issue)).alias("sample_size"))
    picked = top_k(keyed, ["dataset", "issue"], [F.asc("_key"), F.asc("row_index")], per_issue, "row_index", "_rank")
    return picked.join(sizes, ["dataset", "issue"]).select(
        "dataset", "row_index", "column", "issue", "value", "sample_size"
    )
