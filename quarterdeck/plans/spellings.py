"""One spelling for each region, product, channel and manager across all extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.text import null_if_token
from quarterdeck.model import VALID_REGIONS

# Dimension of each column, by extract.
DIMENSION_COLUMNS = {
    "bookings": {"reporting_region": "region", "crm_region": "region", "product_flag": "product",
                 "deal_type": "channel", "reporting_manager": "manager"},
    "pipeline": {"reporting_region": "region", "product_flag": "product", "reporting_manager": "manager"},
    "forecast": {"region": "region", "crm_region": "region", "product": "product", "manager": "manager"},
    "targets": {"region": "region", "product": "product", "type": "channel"},
}


def spelling_key(value: Column) -> Column:
    """Equal for spellings that differ only in case and white space of any script."""
    return F.lower(F.trim(F.regexp_replace(value, r"\p{IsWhite_Space}+", " ")))


def conform_dimensions(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every spelling in use, how many cells hold it, and the spelling to use instead.

    That is the most frequent one of its group, the first in code-point order on ties; a
    valid region code wins over any other spelling of it. Missing-value tokens and blank
    cells are left out.
    """
    counts = None
    for name, columns in DIMENSION_COLUMNS.items():
        cells = F.array(*[F.struct(F.lit(d).alias("dimension"), null_if_token(c).alias("raw_value")) for c, d in columns.items()])
        found = extracts[name].select(F.inline(cells)).groupBy("dimension", "raw_value").agg(F.count(F.lit(1)).alias("cells"))
        counts = found if counts is None else counts.unionByName(found)
    spellings = counts.groupBy("dimension", "raw_value").agg(F.sum("cells").alias("cells")).withColumn("_key", spelling_key(F.col("raw_value")))
    spellings = spellings.where(F.col("_key") != "")
    is_code = (F.col("dimension") == "region") & F.col("raw_value").isin(*VALID_REGIONS)
    best = spellings.groupBy("dimension", "_key").agg(
        F.min_by("raw_value", F.struct(~is_code, -F.col("cells"), F.col("raw_value"))).alias("conformed"))
    return spellings.join(best, ["dimension", "_key"]).select("dimension", "raw_value", "conformed", "cells")
