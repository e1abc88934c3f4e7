"""Text expressions: missing-value tokens, header names and null-safe predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.model import NULL_TOKENS


def null_if_token(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the cell text is exactly one of the missing-value tokens, else the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def normalized_name(col: Column | str) -> Column:
    """Header label -> column name: lower-case, runs of non-word characters become one
    underscore, outer underscores dropped. Word characters are Unicode letters, digits and _."""
    c = F.col(col) if isinstance(col, str) else col
    snake = F.regexp_replace(F.lower(F.trim(c)), r"(?U)\W+", "_")
    return F.regexp_replace(snake, r"^_+|_+$", "")


def starts_with(col: Column, prefix: str) -> Column:
    """Two-valued prefix test: a null text does not start with anything."""
    return F.coalesce(col.startswith(prefix), F.lit(False))


def contains_ci(col: Column, text: str) -> Column:
    """Two-valued, case-insensitive substring test: a null text contains nothing."""
    return F.coalesce(F.lower(col).contains(text.lower()), F.lit(False))


def is_total_label(col: Column) -> Column:
    """Three-valued test for an in-band subtotal label ('total' in any case)."""
    return F.lower(col) == "total"
