"""Date expressions: multi-format parsing, calendar truncation and UTC day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.text import null_if_token

# Accepted date layouts in the order they are tried: the regex the whole trimmed text must
# match, and the Spark pattern that then reads it (two-digit years are 20yy).
DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
)


def _candidates(raw: Column) -> list[tuple[Column, str]]:
    text = F.trim(null_if_token(raw))
    return [
        (F.when(text.rlike(regex), F.try_to_date(text, pattern)), pattern)
        for regex, pattern in DATE_FORMATS
    ]


def parse_date(raw: Column | str) -> Column:
    """Date text -> date with the first format that fits; impossible dates give null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(*[parsed for parsed, _ in _candidates(c)])


def matched_format(raw: Column | str) -> Column:
    """The pattern of the first format that parsed the text, null when none did."""
    c = F.col(raw) if isinstance(raw, str) else raw
    expr = None
    for parsed, pattern in reversed(_candidates(c)):
        expr = F.when(parsed.isNotNull(), F.lit(pattern)) if expr is None else (
            F.when(parsed.isNotNull(), F.lit(pattern)).otherwise(expr)
        )
    return expr


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * F.lit(3600))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def quarter_end(d: Column) -> Column:
    return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)


def monday_of(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(F.next_day(d, "Mon"), 7)


def in_period(d: Column, period) -> Column:
    """Inclusive period test on a date; a null date is never in the period."""
    return d.between(F.lit(period.start), F.lit(period.end))
