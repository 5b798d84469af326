"""A copy of the curated customers in which nobody can be singled out.

Customers of one education and marital status are cut into groups, at a birth year or
an income, until no group can be cut without leaving fewer than ``k`` customers on a
side.  Each then shows only the ranges of their group.

Only cuts beside a median need to be tried.  If one further out leaves ``k`` customers
on its outer side, so does the cut beside the median, and half of the group is on the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import run_table, shared_path, source_key, write_table
from .customers import curated_frame

GROUP_SIZE = 10
#: Customers that one task cuts up in memory; larger groups are first cut by all tasks together.
LOCAL_ROWS = 100_000
_PAIR = ["Educacao", "EstadoCivil"]
_CUT = {"birth": "AnoNascimento", "income": "RendaFamiliar"}
_RANGES = "birth_from int, birth_to int, income_from double, income_to double"
_COPIED = "CampanhasAceitas bigint, GastoTotal bigint, Resposta int"
_SCHEMA = f"Educacao string, EstadoCivil string, {_RANGES}, {_COPIED}"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _groups(columns: list[np.ndarray], k: int) -> Iterator[np.ndarray]:
    """Row numbers of each group that can't be cut any further."""
    waiting = [np.arange(len(columns[0]))] if len(columns[0]) else []
    while waiting:
        rows = waiting.pop()
        best, cut = k - 1, None
        for values in (c[rows] for c in columns):
            middle = np.partition(values, (len(rows) - 1) // 2)[(len(rows) - 1) // 2]
            for left in (values < middle, values <= middle):
                smaller = min(left.sum(), len(rows) - left.sum())
                if smaller > best:
                    best, cut = smaller, left
        if cut is None:
            yield rows
        else:
            waiting += [rows[cut], rows[~cut]]


def _with_ranges(k: int):
    """Cut up the customers of one group; none are left of a group that was too small from the start."""

    def run(table: pa.Table) -> pa.Table:
        if len(table) < k:
            table = table.slice(0, 0)
        columns = [table.column(c).to_numpy() for c in _CUT.values()]
        bounds = [np.empty(len(table), c.dtype) for c in columns for _ in range(2)]
        for rows in _groups(columns, k):
            for i, values in enumerate(columns):
                bounds[2 * i][rows], bounds[2 * i + 1][rows] = values[rows].min(), values[rows].max()
        for name, values in zip(_names(_RANGES), bounds):
            table = table.append_column(name, pa.array(values))
        return table.select(_names(_SCHEMA))

    return run


def _cut_large(rows: DataFrame, k: int) -> DataFrame:
    """Cut every group once beside a median; groups without a possible cut become ``whole``.

    Each group has over ``LOCAL_ROWS`` customers, so the table of groups is that much
    smaller than the customers and is sent to all tasks.
    """
    accuracy = max(10_000, 4 * k)
    middles = rows.groupBy("group").agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"{name}_middle") for name, c in _CUT.items()])
    rows = rows.join(F.broadcast(middles), "group")
    sides = {f"{name}{sign}": F.expr(f"{c} {sign} {name}_middle") for name, c in _CUT.items() for sign in ("<", "<=")}
    smaller = [F.struct(F.least(F.count_if(side), F.count_if(~side)).alias("smaller"), F.lit(name).alias("cut")) for name, side in sides.items()]
    best = rows.groupBy("group").agg(F.greatest(*smaller).alias("best"))
    best = best.select("group", F.when(F.col("best.smaller") >= k, F.col("best.cut")).alias("cut"))
    left = F.coalesce(*[F.when(F.col("cut") == name, side) for name, side in sides.items()])
    cut = rows.join(F.broadcast(best), "group").withColumns({
        "group": F.concat("group", F.when(left, "<").when(~left, ">").otherwise("")), "whole": F.col("cut").isNull(),
    })
    return cut.drop("cut", *middles.columns[1:])


def anonymous_customers(curated: DataFrame, k: int = GROUP_SIZE, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Curated customers without ID, with the birth years and incomes of their group of ``k`` or more.

    Customers whose education and marital status fewer than ``k`` share are left out.
    """
    waiting = curated.select(*_PAIR, *_CUT.values(), *_names(_COPIED), F.to_json(F.struct(*_PAIR)).alias("group"))
    waiting = run_table(waiting, "anonymous_groups")
    found = []
    while True:
        sizes = waiting.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
        large = sizes.where(F.col("size") > local_rows)
        is_large = F.col("large").isNotNull()
        marked = waiting.join(F.broadcast(large.select("group", F.lit(True).alias("large"))), "group", "left")
        found.append(marked.where(~is_large).drop("large").groupBy("group").applyInArrow(_with_ranges(k), _SCHEMA))
        if large.isEmpty():
            break
        waiting = run_table(_cut_large(marked.where(is_large).drop("large"), k), "anonymous_groups")
        whole = waiting.where("whole")
        ranges = whole.groupBy("group").agg(*[
            f(c).alias(f"{name}_{end}") for name, c in _CUT.items() for f, end in ((F.min, "from"), (F.max, "to"))
        ])
        found.append(whole.join(F.broadcast(ranges), "group").select(_names(_SCHEMA)))
        waiting = waiting.where("NOT whole").drop("whole")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def publish_anonymous(rows: DataFrame, target: str, k: int = GROUP_SIZE) -> DataFrame:
    """Replace the published copy; refuse rows in which fewer than ``k`` customers look alike."""
    rows = run_table(rows, "anonymous_customers")
    exposed = rows.groupBy(*_PAIR, *_names(_RANGES)).count().where(F.col("count") < k)
    if not exposed.isEmpty():
        raise ValueError(f"not published: some groups have fewer than {k} customers")
    return write_table(rows, target)


def anonymous_customer_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the anonymous copy in a folder of its own and return it."""
    target = shared_path(spark, "exports", source_key(root.rstrip("/")), "customers_anonymous")
    return publish_anonymous(anonymous_customers(curated_frame(spark, root)), target)
