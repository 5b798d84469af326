"""Publishing sinks: headed CSV folders and document collections.

Writers replace the previous copy (``mode("overwrite")``), so a rerun leaves
exactly one copy; executors write their partitions in parallel and nothing is
collected on the driver.  Document collections default to JSON files; pass
another ``fmt`` and ``options`` to write through a document-store connector.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

# Marker for NULL in CSV output, so NULL and empty text stay distinct.
CSV_NULL = "\\N"


def dates_to_text(df: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Date columns rendered as text, for formats without a date type."""
    return df.select(*[
        F.date_format(F.col(f.name), fmt).alias(f.name) if isinstance(f.dataType, DateType) else F.col(f.name)
        for f in df.schema.fields
    ])


# NULL is written as CSV_NULL and empty text as a quoted empty field ("", the
# writer's default), so the two stay distinct when read back; outer spaces kept.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
# Files with line breaks in their values can't be split, so none grows large.
_CSV_ROWS_PER_FILE = 1_000_000


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the headed CSV folder at ``path`` with ``df`` (no index column)."""
    # Text that looks like the marker for NULL gets one more backslash.
    marked = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with its declared schema."""
    rows = spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
    return _texts(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_documents(
    df: DataFrame, target: str, fmt: str = "json", options: Mapping[str, str] | None = None
) -> None:
    """Replace a document collection with one document per row.

    NULL fields are stored explicitly rather than left out.
    """
    opts = {"ignoreNullFields": "false"}
    opts.update(options or {})
    writer = df.write.mode("overwrite").format(fmt).options(**opts)
    if fmt in ("json", "parquet", "orc"):
        writer.save(target)
    else:
        writer.option("collection", target).save()


def read_documents(
    spark: SparkSession, target: str, schema: StructType, fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a document collection back with a declared schema."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if fmt in ("json", "parquet", "orc"):
        return reader.load(target)
    return reader.option("collection", target).load()


def check_distinct_targets(raw_target: str, curated_target: str) -> None:
    """Refuse to publish raw and curated copies to the same collection."""
    if raw_target.rstrip("/") == curated_target.rstrip("/"):
        raise ValueError(f"raw and curated collections must differ, both are {raw_target!r}")
