"""Parsing and data-quality rules on small invented extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarterdeck.functions.dates import matched_format, parse_date
from quarterdeck.functions.money import parse_money, safe_ratio
from quarterdeck.functions.text import normalized_name
from quarterdeck.model import MSG_CHURN_NAME, MSG_REGION_REPAIRED, MSG_RENEWAL, MSG_UNMARKED_CHURN
from quarterdeck.operators import cleaning
from quarterdeck.operators.quality import issue_log
from tests import builders


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_header_names(spark):
    out = _one_col(spark, [" Net New ACV (USD) ", "Week-Start", "Opp  Name", "CamelCase", "Créé le"], normalized_name)
    assert out == ["net_new_acv_usd", "week_start", "opp_name", "camelcase", "créé_le"]


def test_parse_money(spark):
    values = ["$1,200", "-$50", "$0", "$-", "(7)", "abc", "USD 1,2OO", "", "NA", "$ 4,000", "$1,234.565", None]
    out = _one_col(spark, values, parse_money)
    assert out == [Decimal("1200.00"), Decimal("-50.00"), Decimal("0.00"), None, None, None, None, None, None,
                   Decimal("4000.00"), Decimal("1234.57"), None]


def test_parse_dates_in_order(spark):
    values = ["4/7/2025", "2025-04-07", "2025-04-07 17:30:00", "4/7/25", "2/30/2025", "TBD", "13/45/2024", "", None]
    assert _one_col(spark, values, parse_date) == [dt.date(2025, 4, 7)] * 4 + [None] * 5
    assert _one_col(spark, values, matched_format) == [
        "M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yy", None, None, None, None, None,
    ]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("201", "200"), ("-201", "200"), ("10049999", "10000000"), ("1", "0"), ("2.915", "1"), ("1", None)],
        "a string, b string",
    )
    out = [r[0] for r in df.select(safe_ratio(F.col("a").cast("decimal(18,2)"), F.col("b").cast("decimal(18,2)"), 2)).collect()]
    assert out == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None, Decimal("2.92"), None]


def test_region_repair_is_flagged(spark):
    raw = builders.bookings(spark, [{"reporting_region": "amer", "crm_region": "LATAM"}, {"reporting_region": None}])
    rows = cleaning.clean_bookings(raw).orderBy("row_index").collect()
    assert rows[0]["reporting_region"] == "LATAM" and rows[0]["dq_check"] == "Failed"
    assert rows[0]["dq_flag"] == MSG_REGION_REPAIRED + "; "
    assert rows[1]["reporting_region"] == "AMER"


def test_negative_deal_fires_three_rules_in_order(spark):
    raw = builders.bookings(spark, [{"net_new_acv_usd": "-$10", "opp_name": "Acme", "opp_type": "Upsell"}])
    audited = cleaning.audit_bookings(raw)
    row = audited.drop("_dq_issues").first()
    assert row["opp_name"] == "CHURN - Acme"
    assert row["opp_type"] == "Renewal"
    assert row["outcome"] == "Churn"
    assert row["dq_flag"] == f"{MSG_CHURN_NAME}; {MSG_RENEWAL}; {MSG_UNMARKED_CHURN}; "
    log = {(r["column"], r["value"]) for r in issue_log(audited, "bookings").collect()}
    assert log == {("opp_name", "CHURN - Acme"), ("deal_type", "Direct"), ("net_new_acv_usd", "-10.00")}


def test_churn_typed_deal_still_fails_unmarked_rule(spark):
    raw = builders.bookings(spark, [{"net_new_acv_usd": "-$10", "opp_name": "CHURN - Acme", "opp_type": "Churn"}])
    row = cleaning.clean_bookings(raw).first()
    assert row["dq_flag"] == f"{MSG_RENEWAL}; {MSG_UNMARKED_CHURN}; "
    assert row["outcome"] == "Churn"


def test_null_name_is_flagged_and_stays_null(spark):
    raw = builders.bookings(spark, [{"net_new_acv_usd": "-$10", "opp_name": None}])
    row = cleaning.clean_bookings(raw).first()
    assert row["opp_name"] is None and MSG_CHURN_NAME in row["dq_flag"]


def test_null_amount_fires_no_amount_rule(spark):
    raw = builders.bookings(spark, [{"net_new_acv_usd": "$-"}])
    row = cleaning.clean_bookings(raw).first()
    assert row["net_new_acv_usd"] is None and row["dq_flag"] == "" and row["dq_check"] == "Pass"


def test_forecast_subtotals_dropped_but_null_products_kept(spark):
    raw = builders.forecast(spark, [{"product": "TOTAL"}, {"product": None}, {"product": "Core"}, {"product": "total"}])
    rows = cleaning.clean_forecast(raw).orderBy("row_index").collect()
    assert [r["row_index"] for r in rows] == [1, 2]


def test_forecast_region_repaired_from_crm(spark):
    raw = builders.forecast(spark, [{"region": "Amer", "crm_region": "AMER"}, {"region": "", "crm_region": "EMEA"}])
    rows = cleaning.clean_forecast(raw).orderBy("row_index").collect()
    assert [r["region"] for r in rows] == ["AMER", "EMEA"]
    assert all(r["dq_check"] == "Failed" for r in rows)


def test_target_issue_keeps_row_index_and_dataset(spark):
    raw = builders.targets(spark, [{"type": "Direct"}, {"type": "Total"}, {"net_new_acv_target": "$0"}])
    log = issue_log(cleaning.audit_targets(raw), "targets").collect()
    assert [(r["dataset"], r["row_index"], r["value"]) for r in log] == [("targets", 2, "0.00")]


def test_pipeline_flags_missing_zero_and_negative(spark):
    raw = builders.pipeline(spark, [{"net_new_acv_usd": v} for v in ["$0", "-$5", "", "$7"]])
    checks = [r["dq_check"] for r in cleaning.clean_pipeline(raw).orderBy("row_index").collect()]
    assert checks == ["Failed", "Failed", "Failed", "Pass"]


def test_rules_never_drop_rows(spark):
    raw = builders.bookings(spark, [{"net_new_acv_usd": v} for v in ["-$1", "$-", "junk", "$5", None]])
    assert cleaning.clean_bookings(raw).count() == 5


def test_missing_columns_fail_before_work(spark):
    raw = builders.bookings(spark, [{}]).drop("crm_region")
    try:
        cleaning.clean_bookings(raw)
    except cleaning.MissingColumnsError as err:
        assert "crm_region" in str(err)
    else:
        raise AssertionError("expected a missing-column error")


def test_csv_file_positions_survive_many_splits(spark, tmp_path):
    from quarterdeck.sources.csv_lines import read_csv_extract

    path = tmp_path / "bookings_export.csv"
    # Made-up export with a BOM, CRLF endings, two Type headers and quoted commas.
    lines = ["\ufeffOpp Name,Type,Deal Type,Type,Net New ACV (USD)"]
    lines += [f'"Deal {i}, Inc",Upsell,Direct,New Business,"${i:,}"' for i in range(20000)]
    path.write_bytes("\r\n".join(lines).encode("utf-8"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv_extract(spark, str(path), bookings=True)
        rows = df.select("row_index", "opp_name", "opp_type", "type", "net_new_acv_usd").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["opp_name"] == f"Deal {r['row_index']}, Inc" for r in rows)
    assert {(r["opp_type"], r["type"]) for r in rows} == {("Upsell", "New Business")}


def test_net_new_only_reclassification(spark):
    raw = builders.bookings(spark, [
        {"net_new_acv_usd": "-$10", "opp_type": "Net New"},
        {"net_new_acv_usd": "-$10", "opp_type": "Upsell"},
    ])
    rows = cleaning.audit_bookings(raw, net_new_only=True).drop("_dq_issues").orderBy("row_index").collect()
    assert [r["opp_type"] for r in rows] == ["Renewal", "Upsell"]
    assert [MSG_RENEWAL in r["dq_flag"] for r in rows] == [True, False]
