"""Parse delivered CSV customer extracts stored as raw text lines.

The input holds one row per line (``source_file``, ``line_no``, ``line``).  Each
file's first non-blank line is its header; data fields bind to columns by header
name, so files that list columns in another order load correctly.  Lines are
classified as blank, header, good or rejected; good lines become typed rows and
rejected lines are quarantined with a reason.

Everything is expressed with built-in functions (regex split, array lookups,
``try_cast``), so parsing runs in the JVM.  The only shuffle is a per-file header
lookup: one small row per file, joined back to the lines; adaptive execution
broadcasts it when its measured size allows and otherwise joins by file with
skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import sql_string
from ..functions.constants import (
    BIGINT_SOURCE_COLUMNS,
    DECIMAL_SOURCE_COLUMNS,
    INT_SOURCE_COLUMNS,
    SOURCE_COLUMNS,
)
from ..storage import run_table

# One field with the comma before it.  Quotes open and close from the left, so a stray
# quote hides the commas after it, never those before.
_FIELD = r',([^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

def clean_line(line: Column, line_no: Column) -> Column:
    """Line text without a leading byte-order mark (first line only) and
    without one trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^\\x{FEFF}", "")).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: commas outside quotes split, enclosing quotes are
    removed and a doubled quote inside them becomes one quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _type_of(column: str) -> str:
    if column in BIGINT_SOURCE_COLUMNS:
        return "long"
    if column in DECIMAL_SOURCE_COLUMNS:
        return "double"
    if column in INT_SOURCE_COLUMNS:
        return "int"
    return "string"


_TYPES = [_type_of(c) for c in SOURCE_COLUMNS]


def _valid(value: Column, kind: Column) -> Column:
    """True when a field is empty, text, or a valid number of its column's type."""
    return (
        value.isNull()
        | (kind == "string")
        | ((kind == "long") & value.rlike(_INTEGER) & value.try_cast("long").isNotNull())
        | ((kind == "int") & value.rlike(_INTEGER) & value.try_cast("int").isNotNull())
        | ((kind == "double") & value.rlike(_DECIMAL) & value.try_cast("double").isNotNull())
    )


def file_headers(cleaned: DataFrame) -> DataFrame:
    """One row per file: its header, the 1-based field position of each source
    column (0 if absent), whether the header names every source column exactly
    once, and its field count.  All header work happens here, once per file."""
    headers = (
        cleaned.where(F.col("text") != "")
        .groupBy("source_file")
        .agg(F.min_by("text", "line_no").alias("header"))
    )
    with_names = headers.select("source_file", "header", split_fields(F.col("header")).alias("names"))
    positions = ", ".join(f"CAST(array_position(names, {sql_string(c)}) AS INT)" for c in SOURCE_COLUMNS)
    each_once = " AND ".join(f"size(filter(names, x -> x = {sql_string(c)})) = 1" for c in SOURCE_COLUMNS)
    return with_names.selectExpr(
        "source_file",
        "header",
        f"array({positions}) AS positions",
        f"({each_once}) AS header_ok",
        "size(names) AS header_fields",
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind, reject reason and its fields in source-column order.

    Adds ``kind`` (blank, header, good, rejected), ``reason`` (bad_header,
    field_count or bad_number for rejects) and ``values`` (the 29 source fields
    as text, NULL when empty or absent, bound by header name).
    """
    cleaned = lines.select(
        "source_file", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("text")
    )
    # Split below the header join: filters on the line kind sit above the join and
    # so refer to the split fields instead of re-evaluating the split expression.
    split = cleaned.withColumn("fields", split_fields(F.col("text")))
    parsed = split.join(file_headers(cleaned), "source_file", "left")
    with_values = parsed.select(
        "source_file", "line_no", "line", "text", "header", "header_ok", "header_fields",
        F.size("fields").alias("field_count"),
        F.transform(
            "positions", lambda p: F.when(p > 0, F.try_element_at(F.col("fields"), p))
        ).alias("_raw_values"),
    ).withColumn("values", F.transform("_raw_values", lambda v: F.when(v != "", v))).drop("_raw_values")
    types = F.array(*[F.lit(t) for t in _TYPES])
    numbers_ok = F.forall(F.zip_with(F.col("values"), types, _valid), lambda ok: ok)
    reason = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.col("field_count") != F.col("header_fields"), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text") == F.col("header"), F.lit("header"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("rejected"))
    )
    return with_values.select(
        "source_file", "line_no", "line", "values", kind.alias("kind"),
        F.when(kind == "rejected", reason).alias("reason"),
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """Good lines as typed raw rows: source_file, line_no and the 29 source columns."""
    good = classified.where(F.col("kind") == "good")
    out = [F.col("source_file"), F.col("line_no")]
    for i, c in enumerate(SOURCE_COLUMNS):
        v = F.element_at(F.col("values"), i + 1)
        t = _type_of(c)
        out.append((v if t == "string" else v.try_cast(t)).alias(c))
    return good.select(*out)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected data lines with file, line number, reason and original text."""
    return classified.where(F.col("kind") == "rejected").select("source_file", "line_no", "reason", "line")


def reconcile_files(classified: DataFrame) -> DataFrame:
    """Per file: all lines by kind, and distinct IDs among good rows.

    ``total_lines = blank_lines + header_lines + good_rows + rejected_rows`` holds
    for every file whose lines were all classified.
    """
    good_id = F.when(
        F.col("kind") == "good", F.element_at(F.col("values"), SOURCE_COLUMNS.index("ID") + 1).try_cast("long")
    )
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "good").alias("good_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"),
        F.count_distinct(good_id).alias("distinct_ids"),
    )


def check_stored(skipped: DataFrame, rows: DataFrame, rejects: DataFrame, delivered: DataFrame) -> None:
    """Raise unless each delivered file's lines are all stored, quarantined or skipped."""
    kept = [x.select("source_file", F.lit(1).alias("n")) for x in (skipped, rows, rejects)]
    signed = kept[0].union(kept[1]).union(kept[2]).union(delivered.select("source_file", F.lit(-1)))
    apart = signed.groupBy("source_file").agg(F.sum("n").alias("n")).where("n != 0").orderBy("source_file").limit(5).collect()
    if apart:
        raise ValueError("stored and delivered lines differ: " + ", ".join(f"{x.source_file} by {x.n}" for x in apart))


def unreconciled(reconciliation: DataFrame) -> DataFrame:
    """Files whose line kinds do not add up to their line count."""
    return reconciliation.where(
        F.col("total_lines")
        != F.col("blank_lines") + F.col("header_lines") + F.col("good_rows") + F.col("rejected_rows")
    )


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files at ``path`` (a folder, file or glob on any Hadoop file
    system) as (source_file, line_no, line) rows.

    Spark cuts large files into byte ranges, which tasks read side by side.  A range
    doesn't know how many lines lie before it, so lines are stored with their place in
    their range first; line numbers then follow from the line counts of a file's earlier
    ranges, one small row each.  The text is read once: another reading could cut
    the ranges elsewhere.  A final newline does not make an extra line, and the reader drops a
    byte-order mark at the start of a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = run_table(lines, "delivered_lines")
    ranges = lines.groupBy("source_file", "range_start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(ranges, ["source_file", "range_start"]).select("source_file", line_no.cast("int").alias("line_no"), "line")


def ingest_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed raw rows from delivered CSV files, columns bound by each file's header."""
    return typed_rows(classify_lines(read_delivered_lines(spark, path)))
