"""Data-quality profiles: missing values, category domains, constants, twins.

Each profile is one aggregation pass over the table (all columns at once), then a
reshape of the single result row, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.columns import is_missing


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: missing (NULL, or NaN for floats) and present counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").alias("missing"),
            (F.col("_rows") - F.col(f"_m{i}")).alias("present"),
        )
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct (column, value) over several text columns, NULL included."""
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_cv")
    ).select("_cv.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def category_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and percentage of all rows for every (column, value)."""
    counts = category_counts(df, columns).withColumnRenamed("rows", "customers")
    # Every column's values cover all rows, so the per-column sum of the (small)
    # count table is the row count; no second pass over the input is needed.
    total = F.sum("customers").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name",
        "value",
        "customers",
        (F.col("customers") * F.lit(100.0).cast("double") / total).alias("share_pct"),
    )


def constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns holding one value in every row: all missing, or none missing and
    min equal to max.  ``value`` is that value as text (NULL when all missing)."""
    fields = [df.schema[c] for c in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = c if not isinstance(f.dataType, (DoubleType, FloatType)) else F.nanvl(c, F.lit(None).cast("double"))
        aggs += [
            F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}"),
            F.min(present).alias(f"_lo{i}"),
            F.max(present).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_lo{i}").cast("string").alias("value"),
            (
                (F.col(f"_m{i}") == F.col("_rows"))
                | ((F.col(f"_m{i}") == 0) & (F.col(f"_lo{i}") == F.col(f"_hi{i}")))
            ).alias("_constant"),
        )
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows)).where("_constant").drop("_constant")


def duplicate_groups(df: DataFrame, ignore: Sequence[str], id_col: str, flag: str) -> DataFrame:
    """Groups of rows equal in every column but ``ignore``; NULL equals NULL.

    Reports min and max id, the group's rows and rows whose ``flag`` is 1, for
    groups of two or more rows.  Nothing is removed from the input.
    """
    compared = [c for c in df.columns if c not in ignore]
    return (
        df.groupBy(*compared)
        .agg(
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(flag) == 1).alias("responses"),
        )
        .where(F.col("rows") > 1)
        .select("min_id", "max_id", "rows", "responses")
    )
