"""Loading raw export files by their kind, on small invented files."""

from __future__ import annotations

import pytest

from quarterdeck.operators.cleaning import MissingColumnsError
from quarterdeck.plans import export_files

# Made-up exports: columns in different order, one forecast file without a CRM region.
FILES = {
    "bookings_a.csv": ["Opp Name,Type,Deal Type,Type,Product Flag,Reporting Region,CRM Region,Reporting Manager,Net New ACV (USD)",
                       '"Deal, one",Net New,Direct,New Business,Core,LATAM,EMEA,Ann Example,"$1,200"', "",
                       "Deal two,Net New,Direct,New Business,Send,AMER,AMER,Ann Example,-5"],
    "pipeline_a.csv": ["Net New ACV USD,Reporting Region,Reporting Manager,Product Flag\r", "0,APAC,Ann Example,Core\r", "0,APAC,Ann Example,Core\r"],
    "forecast_a.csv": ["Region,Level,Manager,Product,Forecast Value,CRM Region", "Amer,Manager,Ann Example,Core,$10,AMER", "AMER,Manager,Ann Example,Total,$10,AMER"],
    "forecast_b.csv": ["Product,Region,Level,Manager,Forecast Value", "Core,Amer,Manager,Ann Example,$20"],
    "targets_a.csv": ["Region,Hierarchy,Status,Type,Product,Net New ACV Target", "AMER,Region,Included,Direct,Core,$-"],
    "notes.csv": ["Anything", "at all"],
}


def _lines(spark, files):
    rows = [(f"{name}", i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows[::-1], "file_name string, line_no long, line string")


def test_each_file_reaches_the_table_of_its_kind(spark):
    for _ in range(2):  # a rerun leaves the same tables
        found = export_files.load_export_files(spark, _lines(spark, FILES), "export_files_test").collect()
        assert sorted((r["file_name"], r["row_index"], r["region"], r["product"], r["amount"] and int(r["amount"]), r["dq_check"]) for r in found) == [
            ("bookings_a.csv", 0, "EMEA", "Core", 1200, "Failed"),
            ("bookings_a.csv", 1, "AMER", "Send", -5, "Failed"),
            ("forecast_a.csv", 0, "AMER", "Core", 10, "Failed"),
            ("forecast_b.csv", 0, "Amer", "Core", 20, "Pass"),
            ("pipeline_a.csv", 0, "APAC", "Core", 0, "Failed"),
            ("pipeline_a.csv", 1, "APAC", "Core", 0, "Failed"),
            ("targets_a.csv", 0, "AMER", "Core", None, "Failed"),
        ]
        assert spark.table("export_files_test.bookings").count() == 2
    issues = spark.table("export_files_test.dq_issues_log").where("file_name = 'bookings_a.csv' and row_index = 0").collect()
    assert [(r["column"], r["value"]) for r in issues] == [("reporting_region", "EMEA")]

    for header in (["Region,Level,Manager,Product"], []):  # a missing amount column, and a file without a header
        faulty = {**FILES, "forecast_b.csv": [*header, "AMER,Manager,Ann Example,Core"]}
        lines = _lines(spark, faulty)
        if not header:
            lines = lines.where("file_name != 'forecast_b.csv' or line_no > 0").union(spark.createDataFrame([("forecast_b.csv", 1, "AMER")], lines.schema))
        with pytest.raises(MissingColumnsError, match="forecast_b.csv"):
            export_files.load_export_files(spark, lines, "export_files_test")
        assert spark.table("export_files_test.forecast").count() == 2
