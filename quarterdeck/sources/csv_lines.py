"""Raw CSV exports held one physical line per row: headers and records, parsed in Spark.

Lines are parsed with Spark's own CSV reader (``from_csv``), so quoting follows the
usual rules: a quoted field may hold commas and a doubled quote is one quote. Every
step is a projection, a filter or a windowed count, so a file is never gathered into
one task: data-line positions are numbered in fixed-size blocks of line numbers and
shifted by the running count of earlier blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.text import normalized_name, null_if_token

# Lines per numbering block; bounds the rows one window task orders.
BLOCK_LINES = 1 << 20


def _bare(line: Column) -> Column:
    """Line text without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _fields(text: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, {"escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"})
    return F.array(*[parsed.getField(f"_c{i}") for i in range(width)])


def header_width(lines: DataFrame) -> int:
    """Widest header in the files (one small aggregate over the header lines)."""
    row = (
        lines.where(F.col("line_no") == 0)
        .select(F.size(F.split(_bare(F.col("line")), ",", -1)).alias("n"))
        .agg(F.max("n"))
        .first()
    )
    return int(row[0] or 1)


def header_fields(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per header field: file_name, position, raw_header, column_name.

    In bookings files the first field named ``type`` becomes ``opp_type`` and the
    second becomes ``type``. A blank label keeps its position, with an empty name.
    """
    width = width or header_width(lines)
    head = _bare(F.col("line"))
    fields = F.size(F.split(F.regexp_replace(head, '"[^"]*"', "q"), ",", -1))
    heads = lines.where(F.col("line_no") == 0).select(
        "file_name", fields.alias("_n"), F.posexplode_outer(_fields(head, width)).alias("position", "raw_header")
    ).where(F.col("position") < F.col("_n")).withColumn("raw_header", F.coalesce("raw_header", F.lit("")))
    named = heads.withColumn("column_name", normalized_name("raw_header"))
    w = Window.partitionBy("file_name", "column_name").orderBy("position")
    nth_type = F.when(F.col("column_name") == "type", F.row_number().over(w))
    bookings = F.col("file_name").startswith("bookings")
    renamed = (
        F.when(bookings & (nth_type == 1), F.lit("opp_type"))
        .when(bookings & (nth_type == 2), F.lit("type"))
        .otherwise(F.col("column_name"))
    )
    return named.select("file_name", F.col("position").cast("int"), "raw_header", renamed.alias("column_name"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with their zero-based record position in the file."""
    body = lines.where(F.col("line_no") > 0).withColumn("text", _bare(F.col("line"))).where(F.col("text") != "")
    body = body.withColumn("_block", F.floor(F.col("line_no") / F.lit(BLOCK_LINES)))
    counts = body.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before",
        F.sum("_n").over(Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("file_name", "_block", F.coalesce(F.col("_before"), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    return (
        body.withColumn("_local", local)
        .join(offsets, ["file_name", "_block"])
        .select("file_name", "line_no", (F.col("_before") + F.col("_local") - 1).alias("row_index"), "text")
    )


def records(lines: DataFrame) -> DataFrame:
    """One row per data line and header position: file_name, row_index, column_name, value.

    Values are untrimmed field text; empty fields and missing-value tokens are null.
    """
    width = header_width(lines)
    heads = header_fields(lines, width).select("file_name", "position", "column_name")
    cells = data_lines(lines).select(
        "file_name", "row_index", F.posexplode_outer(_fields(F.col("text"), width)).alias("position", "value")
    )
    return cells.join(heads, ["file_name", "position"]).select(
        "file_name", "row_index", "column_name", null_if_token(F.col("value")).alias("value")
    )


def column_positions(lines: DataFrame) -> DataFrame:
    """One row per file: file_name and ``positions``, a map from column name to field position (the
    first of equal names). It is null for a file without a header line."""
    first = header_fields(lines).groupBy("file_name", "column_name").agg(F.min("position").alias("position"))
    heads = first.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("positions"))
    return lines.select("file_name").distinct().join(heads, "file_name", "left")


def wide_records(lines: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """One row per data line: file_name, row_index, ``positions`` of its file (see
    ``column_positions``) and the text of each of ``columns``, null where the file lacks it."""
    parsed = data_lines(lines).select("file_name", "row_index", _fields(F.col("text"), header_width(lines)).alias("_fields"))
    values = [null_if_token(F.get("_fields", F.element_at("positions", F.lit(c)))).alias(c) for c in columns]
    return parsed.join(files, "file_name").select("file_name", "row_index", "positions", *values)


def _label_to_name(label: str) -> str:
    """Driver-side twin of ``normalized_name`` for the one header row of a CSV file."""
    return re.sub(r"^_+|_+$", "", re.sub(r"\W+", "_", label.strip().lower()))


def header_names(labels: list[str], bookings: bool) -> list[str]:
    """Column names for one header row, with the bookings ``Type`` pair resolved."""
    names = [_label_to_name(h.lstrip("\ufeff")) for h in labels]
    if bookings:
        types = [i for i, n in enumerate(names) if n == "type"]
        if types:
            names[types[0]] = "opp_type"
        if len(types) > 1:
            names[types[1]] = "type"
    return names


def with_file_position(df: DataFrame) -> DataFrame:
    """Number the rows of a file scan by their position in each file (from 0).

    CSV scans expose no row index, so rows are numbered inside each file split (a
    split is read in order by one task) and shifted by the row count of the file's
    earlier splits. The per-split counts are a small aggregate; no file is gathered
    into one task.
    """
    tagged = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"),
    )
    splits = tagged.groupBy("_file", "_split", "_part").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(offsets.drop("_n"), ["_file", "_split", "_part"])
    return numbered.withColumn("row_index", F.col("_before") + F.col("_seq") - F.col("_first")).drop(
        "_split", "_part", "_seq", "_first", "_before"
    ).withColumnRenamed("_file", "source_file")


def read_csv_extract(spark, path: str, bookings: bool = False) -> DataFrame:
    """Read real CSV export files (same header) as all-string columns with normalized names,
    plus ``row_index`` (zero-based data-row position in its file) and ``source_file``.

    Only the header row reaches the driver. Quoted commas, doubled quotes and CRLF
    endings are handled by Spark's reader; empty cells are null and other missing-value
    tokens are left for the cleaning jobs.
    """
    labels = spark.read.csv(path, header=False, escape='"').first()
    body = spark.read.csv(path, header=True, escape='"', enforceSchema=True)
    named = body.toDF(*header_names([str(x or "") for x in labels], bookings))
    return with_file_position(named)
