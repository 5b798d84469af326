"""Row numbers, ranks, top-k and score bands that hold up under skewed groups.

A plain ``row_number().over(Window.partitionBy(g))`` sends each group to one
task, so a group holding a third of the rows becomes a third of the job in one
task.  ``position_in_order`` instead numbers rows inside small (group, value,
id-range) buckets and adds per-bucket offsets computed on an aggregated table,
so no task sorts more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def position_in_order(
    df: DataFrame,
    groups: Sequence[str],
    id_col: str,
    value: str | None = None,
    descending: bool = False,
    name: str = "position",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    size_name: str | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group, ordered by
    ``value`` (ascending, or descending) and then by ``id_col`` ascending.

    NULL groups are groups of their own.  Positions have no gaps or ties.  The
    integer ``id_col`` is split into ranges of 2**bucket_bits ids; each (group,
    value, range) bucket is numbered on its own, and the bucket's offset is the
    number of rows in earlier buckets of the group.  ``size_name``, if given, adds
    the group's row count, taken from the same aggregated table.
    """
    groups = list(groups)
    vals = [value] if value else []
    bucket = F.shiftright(F.col(id_col), bucket_bits)
    keyed = df.withColumn("_bucket", bucket)
    keys = groups + vals + ["_bucket"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    value_order = [(F.col(v).desc_nulls_last() if descending else F.col(v).asc_nulls_first()) for v in vals]
    earlier = Window.unboundedPreceding, -1
    # Offsets in two levels, so no single task sorts every bucket: rows of earlier
    # values within the group (one row per distinct value), then rows of earlier
    # id ranges within the value (a window per value).
    in_value = Window.partitionBy(*groups, *vals).orderBy("_bucket").rowsBetween(*earlier)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(in_value), F.lit(0)))
    if vals:
        per_value = counts.groupBy(*groups, *vals).agg(F.sum("_n").alias("_vn"))
        before_value = Window.partitionBy(*groups).orderBy(*value_order).rowsBetween(*earlier)
        per_value = per_value.withColumn("_voff", F.coalesce(F.sum("_vn").over(before_value), F.lit(0)))
        if size_name:
            per_value = per_value.withColumn(size_name, F.sum("_vn").over(Window.partitionBy(*groups)))
        offsets = _null_safe_join(offsets, per_value.drop("_vn"), groups + vals)
        offsets = offsets.withColumn("_offset", F.col("_offset") + F.col("_voff")).drop("_voff")
    elif size_name:
        offsets = offsets.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("_n")
    inside = Window.partitionBy(*keys).orderBy(F.col(id_col).asc())
    numbered = keyed.withColumn("_rn", F.row_number().over(inside))
    joined = _null_safe_join(numbered, offsets, keys)
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int")).drop(
        "_bucket", "_offset", "_rn"
    )


def dense_rank_by_value(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = True, name: str = "rank"
) -> DataFrame:
    """Dense rank of ``value`` within each group, computed on distinct
    (group, value) pairs and joined back, so the ranked set is only as large as
    the number of distinct values and a hot group is never sorted row by row."""
    groups = list(groups)
    pairs = df.select(*groups, value).distinct()
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    ranked = pairs.withColumn(name, F.dense_rank().over(Window.partitionBy(*groups).orderBy(order)))
    return _null_safe_join(df, ranked, groups + [value])


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """First ``k`` rows of each group by ``order``, numbered 1..k.

    The row-number filter is planned as a window group limit, which keeps only
    ``k`` rows per group in each map task before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def score_band(position: Column, total: Column, scores: int = 5) -> Column:
    """Score 1..scores of a 1-based position among ``total`` rows: ceil(scores*p/n)."""
    return F.ceil(F.lit(scores) * position / total).cast("int")


def position_scores(
    df: DataFrame,
    id_col: str,
    value: str,
    descending: bool = False,
    name: str = "score",
    scores: int = 5,
) -> DataFrame:
    """(``id_col``, ``name``) with ``name`` = ceil(scores * p / n), p being the
    row's 1-based position when all n rows are sorted by ``value`` (then
    ``id_col`` ascending).  ``id_col`` must identify rows.

    Rows of one value hold consecutive positions, so a value whose first and
    last positions share a score gives that score to all its rows; only values
    straddling a score boundary (at most scores - 1 of them) need per-row
    positions.  The per-value table has one row per distinct value.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    per_value = (
        counts.withColumn(
            "_off", F.coalesce(F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0))
        )
        .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
        .withColumn("_lo", score_band(F.col("_off") + 1, F.col("_total"), scores))
        .withColumn("_hi", score_band(F.col("_off") + F.col("_n"), F.col("_total"), scores))
        .select(value, "_off", "_total", "_lo", "_hi")
    )
    joined = _null_safe_join(df.select(id_col, value), per_value, [value])
    plain = joined.where(F.col("_lo") == F.col("_hi")).select(id_col, F.col("_lo").alias(name))
    split = position_in_order(joined.where(F.col("_lo") != F.col("_hi")), [value], id_col, name="_pos")
    split = split.select(id_col, score_band(F.col("_off") + F.col("_pos"), F.col("_total"), scores).alias(name))
    return plain.unionByName(split)
