"""Data-quality rules: ordered repair-and-flag steps that never drop a row.

A rule is a two-valued condition plus an optional repair, both written as Column
expressions over the row as earlier rules left it. ``audit`` applies the rules in order
and attaches

* ``dq_flag``: each fired rule's message followed by ``'; '`` (``''`` when none fired),
* ``dq_check``: ``Failed`` when any rule fired, else ``Pass``,
* ``_dq_issues``: a fixed-size array of (column, issue, value) structs, one per rule,
  whose fields are null where the rule did not fire; the value is the logged column
  after every repair of the row.

The whole audit is one narrow projection with no higher-order functions, so it stays
inside the scan's whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISSUES = "_dq_issues"
ISSUE_TYPE = "array<struct<column:string,issue:string,value:string>>"


@dataclass(frozen=True)
class Rule:
    """Flag ``message`` against ``column`` wherever ``condition`` holds; apply ``repair``."""

    message: str
    column: str
    condition: Column
    repair: dict[str, Column] = field(default_factory=dict)
    # Renders the logged value from the final row; default: the column as text.
    logged: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Derive:
    """A derived column computed between rules, seeing the repairs made so far."""

    columns: dict[str, Column]


def audit(df: DataFrame, steps: Sequence[Rule | Derive]) -> DataFrame:
    """Apply rules and derivations in order; add dq_flag, dq_check and the issue array."""
    fired: list[tuple[str, Rule]] = []
    for i, step in enumerate(steps):
        if isinstance(step, Derive):
            df = df.withColumns(step.columns)
            continue
        hit = f"_dq_hit_{i}"
        df = df.withColumn(hit, F.coalesce(step.condition, F.lit(False)))
        if step.repair:
            df = df.withColumns(
                {c: F.when(F.col(hit), expr).otherwise(F.col(c)) for c, expr in step.repair.items()}
            )
        fired.append((hit, step))
    flag = F.concat_ws("", *[F.when(F.col(h), F.lit(r.message + "; ")) for h, r in fired])
    entries = []
    for h, r in fired:
        value = r.logged(F.col(r.column)) if r.logged else F.col(r.column).cast("string")
        entries.append(F.struct(
            F.when(F.col(h), F.lit(r.column)).alias("column"),
            F.when(F.col(h), F.lit(r.message)).alias("issue"),
            F.when(F.col(h), value).alias("value"),
        ))
    issues = F.array(*entries) if entries else F.array().cast(ISSUE_TYPE)
    df = df.withColumns({"dq_flag": flag, ISSUES: issues})
    return df.withColumn("dq_check", check_result(F.col("dq_flag"))).drop(*[h for h, _ in fired])


def check_result(flag: Column) -> Column:
    """Failed when any rule fired, even one that repaired the row; otherwise Pass."""
    return F.when(F.length(flag) > 0, F.lit("Failed")).otherwise(F.lit("Pass"))


def without_issues(df: DataFrame) -> DataFrame:
    return df.drop(ISSUES)


def issue_log(audited: DataFrame, dataset: str) -> DataFrame:
    """One row per fired rule: dataset, row_index, column, issue, value.

    The outer generator keeps Catalyst from inferring a non-empty-array filter, which
    would copy the whole audit into the scan; the array has one entry per rule anyway.
    """
    return audited.select(
        F.lit(dataset).alias("dataset"), "row_index", F.inline_outer(F.col(ISSUES))
    ).where(F.col("issue").isNotNull()).select("dataset", "row_index", "column", "issue", "value")
