"""What was known before a moment, and the nearest known value, for entities of any size.

A window over an entity's whole history would send a very active one to a single
task.  Here rows are windowed within (entity, day), and a table of one row per
entity and day carries totals and values across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, 0)


def totals_before(
    points: DataFrame, facts: DataFrame, key: str, at: str, sums: Sequence[str] = (), latest: Sequence[str] = ()
) -> DataFrame:
    """``points`` with sums and maxima over the facts of the same ``key`` before each point.

    ``at`` holds microseconds in both tables.  A fact counts for every point with a
    strictly later ``at``.  Sums without facts are 0, maxima NULL.  Points and facts
    with a NULL ``key`` never meet; such points keep 0 and NULL.
    """
    figures = [*sums, *latest]
    day = F.floor(F.col(at) / MICROS_PER_DAY).alias("_day")
    combine = {**{c: F.sum for c in sums}, **{c: F.max for c in latest}}
    facts = facts.where(F.col(key).isNotNull()).select(key, at, day, *figures)

    per_day = facts.groupBy(key, "_day").agg(*[combine[c](c).alias(c) for c in figures])
    asked = points.select(F.struct(*points.columns).alias("_point"), key, at, day)
    # Days with points but no facts need the earlier days' totals as well.
    days = per_day.unionByName(asked.select(key, "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy(key, "_day").agg(*[F.max(c).alias(c) for c in figures])
    over_days = Window.partitionBy(key).orderBy("_day").rowsBetween(*_EARLIER)
    carried = days.select(key, "_day", *[combine[c](c).over(over_days).alias(c) for c in figures])
    # Carried totals enter each day as a fact before all others.
    carried = carried.withColumn(at, F.lit(None).cast("long"))

    timeline = asked.unionByName(facts.unionByName(carried), allowMissingColumns=True)
    # At one moment points come first, so facts of that moment don't count for them.
    inside = Window.partitionBy(key, "_day").orderBy(F.col(at).asc_nulls_first(), F.col("_point").isNull()).rowsBetween(*_SO_FAR)
    known = timeline.select("_point", *[combine[c](c).over(inside).alias(c) for c in figures]).where("_point IS NOT NULL")
    return known.select("_point.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums], *latest)


def nearest_known(events: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the event's own ``value``, else the next known one of its ``key``, else the last known one.

    Events of one key are ordered by ``order``: a timestamp, then columns that tell ties apart.
    """
    micros = F.unix_micros(order[0])
    dated = events.withColumn("_day", F.floor(micros / MICROS_PER_DAY))
    known = F.when(F.col(value).isNotNull(), F.struct(*order, value))
    per_day = dated.groupBy(key, "_day").agg(F.min(known).alias("_first"), F.max(known).alias("_last"))
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(*_EARLIER)
    # An event without a later value takes the last one before it, which is the last of all.
    carried = per_day.select(
        key, "_day",
        F.coalesce(
            F.last(f"_first.{value}", ignorenulls=True).over(later), F.max("_last").over(Window.partitionBy(key))[value]
        ).alias("_beyond"),
    )
    inside = Window.partitionBy(key, "_day").orderBy(*[F.desc(c) for c in order]).rowsBetween(*_SO_FAR)
    found = dated.withColumn(name, F.last(value, ignorenulls=True).over(inside)).join(carried, [key, "_day"])
    return found.withColumn(name, F.coalesce(name, "_beyond")).drop("_day", "_beyond")
