"""Row filters over missing values and categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_missing, missing_sql


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is missing: NULL, or NaN in a floating column."""
    return df.where(is_missing(column, df.schema[column].dataType))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value equals ``value`` exactly (case-sensitive for text)."""
    return df.where(F.col(column) == F.lit(value))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (all columns by default).

    Written as one ``IS NOT NULL`` (and ``NOT isnan``) test per column rather than
    ``dropna``: Catalyst then tracks one small constraint per column, where
    ``dropna``'s single all-column predicate is copied once per later column alias
    and grows exponentially on wide derived tables.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    if not names:
        return df
    return df.where(F.expr(" AND ".join(f"NOT {missing_sql(n, types[n])}" for n in names)))
