"""Grouped reports: frequencies, grouped totals, long-format profiles and cubes.

Every aggregate here is decomposable (count, sum, min, max, mean), so Spark
aggregates partially on the map side and a hot group costs one small partial row
per map task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(
    df: DataFrame,
    columns: str | Sequence[str],
    count_name: str = "customers",
    order: str | None = None,
) -> DataFrame:
    """Rows per distinct value (NULL is a value of its own).

    ``order`` is None (unordered), 'key' (ascending key, NULL first) or 'count'
    (rarest first, ties by key).
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    if order == "key":
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    elif order == "count":
        out = out.orderBy(F.col(count_name).asc(), *[F.col(c).asc_nulls_first() for c in cols])
    elif order is not None:
        raise ValueError(f"unknown order {order!r}")
    return out


def grouped_sums(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, str], order_by_keys: bool = False
) -> DataFrame:
    """One row per key with ``sum(source)`` as each named output, as bigint."""
    out = df.groupBy(*keys).agg(*[F.sum(F.col(src).cast("long")).alias(name) for name, src in sums.items()])
    if order_by_keys:
        out = out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return out


def measure_profile(df: DataFrame, key: str, measures: Sequence[str], total: str) -> DataFrame:
    """Sum, max, min and mean of every measure per key, with the key's ``total`` sum.

    One aggregation pass computes all statistics; the wide row is then turned into
    one row per (key, measure) with ``inline``, which needs no second shuffle.
    """
    aggs: list[Column] = [F.sum(F.col(total).cast("long")).alias("_total")]
    for i, m in enumerate(measures):
        c = F.col(m)
        aggs += [
            F.sum(c.cast("long")).alias(f"_s{i}"),
            F.max(c).alias(f"_x{i}"),
            F.min(c).alias(f"_n{i}"),
            F.avg(c.cast("double")).alias(f"_a{i}"),
        ]
    wide = df.groupBy(key).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col("_total").alias("total_spend"),
            F.col(f"_s{i}").alias("measure_sum"),
            F.col(f"_x{i}").alias("measure_max"),
            F.col(f"_n{i}").alias("measure_min"),
            F.col(f"_a{i}").alias("measure_mean"),
        )
        for i, m in enumerate(measures)
    ])
    return wide.select(F.col(key), F.inline(rows))


def missing_share(df: DataFrame, key: str, missing: Column) -> DataFrame:
    """Per key: rows, rows where ``missing`` holds, and their percentage."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(missing).alias("missing_income"))
        .withColumn("missing_pct", F.try_divide(F.col("missing_income") * F.lit(100.0).cast("double"), F.col("customers")))
    )


def cube_totals(
    df: DataFrame, dims: Mapping[str, str], level_names: Mapping[frozenset, str], aggs: Sequence[Column]
) -> DataFrame:
    """All subtotals of ``dims`` (output name -> source column) via one CUBE pass.

    ``level_names`` names each grouping level by the set of output dims it groups
    by.  ``grouping_id`` tells a subtotal from a real NULL key.
    """
    names = list(dims)
    cube = df.cube(*[F.col(src).alias(name) for name, src in dims.items()]).agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    level = None
    n = len(names)
    for grouped, label in level_names.items():
        gid = sum(1 << (n - 1 - i) for i, nm in enumerate(names) if nm not in grouped)
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(label)) if level is None else level.when(cond, F.lit(label))
    return cube.withColumn("level", level).drop("_gid")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column in ascending order, NULL first."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())
