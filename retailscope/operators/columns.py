"""Column edits: drop, select, rename, recode and collapse categories.

Spark silently ignores unknown names in ``drop`` and ``withColumnsRenamed``; these
operators check names against the schema first so a typo fails loudly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import quote, sql_string


def _check_present(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; table has {df.columns}")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns, refusing names the table does not have."""
    columns = list(columns)
    _check_present(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by dictionary in one projection, so swapped names cannot collide."""
    _check_present(df, mapping.keys())
    out = [F.col(c).alias(mapping.get(c, c)) for c in df.columns]
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return df.select(*out)


def recoded(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """``c`` with whole values replaced by dictionary; unlisted values and NULL
    pass through.  The match is exact and replacements do not chain."""
    if isinstance(c, str):
        ref = quote(c)
        arms = " ".join(f"WHEN {ref} = {sql_string(o)} THEN {sql_string(n)}" for o, n in mapping.items())
        return F.expr(f"CASE {arms} ELSE {ref} END") if mapping else F.col(c)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return expr.otherwise(c) if expr is not None else c


def collapsed(c: Column | str, keep: Iterable[str], other: str) -> Column:
    """``c`` when it is one of ``keep``; ``other`` for anything else, NULL included."""
    keep = list(keep)
    if isinstance(c, str):
        ref = quote(c)
        listed = ", ".join(sql_string(k) for k in keep)
        return F.expr(f"CASE WHEN {ref} IN ({listed}) THEN {ref} ELSE {sql_string(other)} END")
    return F.when(c.isin(keep), c).otherwise(F.lit(other))


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of one column by dictionary (see ``recoded``)."""
    _check_present(df, [column])
    return df.withColumn(column, recoded(F.col(column), mapping))


def collapse_categories(df: DataFrame, column: str, keep: Iterable[str], other: str) -> DataFrame:
    """Keep listed values; every other value, NULL included, becomes ``other``."""
    _check_present(df, [column])
    return df.withColumn(column, collapsed(F.col(column), keep, other))


def apply_schema(df: DataFrame, schema: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Declared names and types, bound by source name, never by position.

    ``schema`` maps each source column to (output name, Spark SQL type); values
    that do not convert become NULL rather than failing the job.
    """
    _check_present(df, schema.keys())
    return df.select(*[
        F.col(src).try_cast(dtype).alias(name) for src, (name, dtype) in schema.items()
    ])
