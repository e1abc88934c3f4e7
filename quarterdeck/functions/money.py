"""Money expressions: parsing amount text, rendering it, and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.text import null_if_token
from quarterdeck.model import MONEY_SQL

# What must remain of an amount once '$' and ',' are deleted and spaces trimmed.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def amount_body(raw: Column) -> Column:
    """The amount text with every '$' and ',' deleted and outer spaces trimmed."""
    return F.trim(F.regexp_replace(raw, r"[$,]", ""))


def parse_money(raw: Column | str) -> Column:
    """Amount text -> decimal(18,2); tokens, dashes, parentheses and junk give null.

    The cast rounds half away from zero to cents; ``try_cast`` keeps ANSI mode from
    raising on an out-of-range value.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    body = amount_body(null_if_token(c))
    return F.when(body.rlike(AMOUNT_PATTERN), body.try_cast(MONEY_SQL))


def money(col: Column | str) -> Column:
    """Cast a sum or other decimal back to money."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_SQL)


def money_text(col: Column) -> Column:
    """Money as a plain decimal string with two places, null stays null ('-500.00')."""
    return col.cast(MONEY_SQL).cast("string")


def safe_ratio(num: Column, den: Column, scale: int, out_type: str | None = None) -> Column:
    """num / den rounded half away from zero; null when den is null or zero.

    Both sides are cast to money first so the quotient keeps enough places for an
    exact tie-break (Spark's decimal division would otherwise truncate first).
    """
    quotient = F.try_divide(num.cast(MONEY_SQL), F.nullif(den.cast(MONEY_SQL), F.lit(0)))
    return F.round(quotient, scale).cast(out_type or f"decimal(18,{scale})")


def share(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is null or zero."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
