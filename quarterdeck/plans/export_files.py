"""Loads raw export files, each by its kind, into the audited tables of a fresh namespace.

The start of a file's name tells its kind. Files of one kind may differ in the order of their
columns and in the optional ones they hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.model import DATE_COLUMNS, REQUIRED_COLUMNS
from quarterdeck.operators.cleaning import MissingColumnsError
from quarterdeck.plans import audit
from quarterdeck.plans.loading import ISSUES_TABLE
from quarterdeck.sources import csv_lines
from quarterdeck.sources.sinks import append_table, fresh_dir, reset_namespace

# Region, product and amount of each kind's audited table.
MEASURES = {
    "bookings": ("reporting_region", "product_flag", "net_new_acv_usd"),
    "pipeline": ("reporting_region", "product_flag", "net_new_acv_usd"),
    "forecast": ("region", "product", "forecast_value"),
    "targets": ("region", "product", "net_new_acv_target"),
}
# Columns a file may lack; they are null in its rows.
OPTIONAL = ("row_index", "opp_id", "loaded_at", *DATE_COLUMNS)
# Faulty files that an error message names.
NAMED_FILES = 10


def _check_files(files: DataFrame, kind: str) -> None:
    """Raise an error if any file lacks a column that its cleaning needs."""
    needed = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS[kind] if c not in OPTIONAL])
    held = F.coalesce(F.map_keys("positions"), F.array().cast("array<string>"))
    faulty = files.select("file_name", F.array_except(needed, held).alias("missing")).where(F.size("missing") > 0)
    named = faulty.orderBy("file_name").limit(NAMED_FILES).collect()
    if named:
        raise MissingColumnsError("; ".join(f"{r['file_name']} lacks columns {r['missing']}" for r in named))


def _audited(lines: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Audited records of one kind's files. File name and position identify a row together, so
    both travel as its ``row_index``."""
    columns = [c for c in dict.fromkeys([*REQUIRED_COLUMNS[kind], *DATE_COLUMNS, "crm_region"]) if c != "row_index"]
    rows = csv_lines.wide_records(lines, files, columns)
    rows = rows.withColumns({"row_index": F.struct("file_name", "row_index"), "loaded_at": F.try_to_timestamp("loaded_at")}
                            if "loaded_at" in columns else {"row_index": F.struct("file_name", "row_index")})
    if kind != "forecast":
        return audit.AUDITORS[kind](rows.drop("file_name", "positions"))
    # Regions are repaired, and flagged, only in files that hold the CRM region.
    repairable = F.map_contains_key("positions", "crm_region")
    parts = rows.where(repairable), rows.where(~repairable).drop("crm_region")
    return reduce(DataFrame.unionByName, [audit.AUDITORS[kind](p.drop("file_name", "positions")) for p in parts])


def load_export_files(spark: SparkSession, lines: DataFrame, namespace: str) -> DataFrame:
    """Parse, clean and audit all files in ``lines`` and load them into ``namespace``.

    Every file's columns are checked before the namespace is dropped, so a faulty file leaves
    existing tables as they are, and a rerun never appends twice. Files of no known kind are not
    loaded. Returns one row for each loaded record; subtotal rows are dropped by the cleaning.
    """
    own = {kind: lines.where(F.col("file_name").startswith(kind)) for kind in MEASURES}
    files = {kind: csv_lines.column_positions(rows) for kind, rows in own.items()}
    for kind in MEASURES:
        _check_files(files[kind], kind)
    staged = fresh_dir(spark, "export-files")
    for kind in MEASURES:
        _audited(own[kind], files[kind], kind).write.parquet(f"{staged}/{kind}")
    audited = {kind: spark.read.parquet(f"{staged}/{kind}") for kind in MEASURES}
    reset_namespace(spark, namespace)
    loaded = []
    for kind, (region, product, amount) in MEASURES.items():
        rest = [c for c in audited[kind].columns if c not in ("row_index", "_dq_issues")]
        table = append_table(audited[kind].select("row_index.*", *rest), f"`{namespace}`.`{kind}`")
        loaded.append(table.select(
            F.lit(kind).alias("dataset"), "file_name", "row_index", F.col(region).alias("region"),
            F.col(product).alias("product"), F.col(amount).alias("amount"), "dq_flag", "dq_check"))
    log = audit.dq_issue_log(audited)
    append_table(log.select("dataset", "row_index.*", "column", "issue", "value"), f"`{namespace}`.`{ISSUES_TABLE}`")
    return reduce(DataFrame.unionByName, loaded)
