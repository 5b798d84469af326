"""Versioned records: latest version per key, exact copies, version history.

All of these group by the record key with a hash shuffle and partial aggregation,
so repeated copies collapse on the map side before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import null_safe_equal_all, quote


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows with a NULL key are left out.  When whole rows tie on ``order``, the
    greatest row by all its columns wins, so the result is deterministic.  Each row
    crosses the shuffle once, its ``order`` columns first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    ranked = [*order, *(c for c in rest if c not in order)]
    picked = (
        df.where(F.expr(" AND ".join(f"{quote(k)} IS NOT NULL" for k in keys)))
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(quote(c)) for c in ranked])).alias("_row"))
    )
    return picked.selectExpr(*[quote(c) if c in keys else f"_row.{quote(c)} AS {quote(c)}" for c in cols])


def version_history(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    compared: Sequence[str],
    valid_from: str,
) -> DataFrame:
    """Slowly changing history: one row per run of equal consecutive versions.

    Rows are ordered per key by ``order``; a row equal to the previous row of its
    key on ``compared`` merges into it, and so do exact copies.  Each kept version gets
    ``valid_from`` (its first row's ``valid_from`` column), ``valid_to`` (the next
    kept version's start) and ``is_current``.  The window shuffles by key; keys hold
    a handful of versions each, so no partition grows with a hot key.
    """
    rows = df.where(F.col(key).isNotNull())
    # Ties on ``order`` fall back to the compared values, so the last version is the
    # same row that ``latest_per_key`` picks.
    sort = [F.col(c) for c in order] + [F.col(c) for c in compared if c != key]
    w = Window.partitionBy(key).orderBy(*sort)
    prev = [F.lag(F.col(c)).over(w) for c in compared]
    first = F.row_number().over(w) == 1
    changed = first | ~null_safe_equal_all([F.col(c) for c in compared], prev)
    kept = rows.withColumn("_changed", changed).where("_changed").drop("_changed")
    w2 = Window.partitionBy(key).orderBy(*sort)
    nxt = F.lead(F.col(valid_from)).over(w2)
    return kept.select(
        *[F.col(c) for c in compared],
        F.col(valid_from).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
