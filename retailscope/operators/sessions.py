"""Sessionisation by inactivity gap that stays balanced under one hot key.

A session starts at an entity's first event and at every event more than ``gap``
after the previous one.  The textbook plan, ``lag`` over a window partitioned by
entity, sends each entity's whole history to one task; an account holding a
third of all events would then be a third of the job in one task.

Here events are windowed within (entity, time bucket) only.  One small
per-bucket table carries the facts that cross bucket boundaries: whether the
bucket's first event starts a session (from the last event time of the previous
non-empty bucket) and the latest session start before the bucket (for events
whose session began earlier).  It is a window over one row per (entity, bucket),
which stays small, and is joined back once.  Events are then grouped by
(entity, session start) with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_HOUR

DEFAULT_GAP_MINUTES = 30


def assign_sessions(
    events: DataFrame,
    entity: str,
    ts: str,
    tiebreak: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add ``session_start``: the timestamp of the session each event belongs to.

    Events of one entity are ordered by (``ts``, ``tiebreak``); a gap of exactly
    ``gap_minutes`` stays in the session.  Starts inside a bucket depend only on
    the bucket's own events; whether the bucket's first event starts a session,
    and which session a bucket continues, come from one small per-bucket table
    joined back once.
    """
    gap = gap_minutes * 60 * 1_000_000
    keys = [entity, "_bucket"]
    ev = events.withColumn("_us", F.unix_micros(F.col(ts))).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_micros))
    )
    inside = Window.partitionBy(*keys).orderBy("_us", tiebreak)
    prev = F.lag("_us").over(inside)
    ev = ev.withColumn("_first_in_bucket", prev.isNull()).withColumn(
        "_inner_start", F.when(F.col("_us") - prev > gap, F.col("_us"))
    )

    per_bucket = ev.groupBy(*keys).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_inner_start").alias("_inner_max")
    )
    by_bucket = Window.partitionBy(entity).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_bucket)
    first_starts = prev_last.isNull() | (F.col("_first") - prev_last > gap)
    carry = per_bucket.withColumn("_first_starts", first_starts).withColumn(
        "_bucket_start", F.greatest("_inner_max", F.when(F.col("_first_starts"), F.col("_first")))
    ).select(
        *keys,
        "_first_starts",
        F.max("_bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_start"),
    )

    ev = ev.join(carry, keys)
    start_us = F.when(F.col("_first_in_bucket") & F.col("_first_starts"), F.col("_us")).otherwise(
        F.col("_inner_start")
    )
    running = F.max(start_us).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    session_us = F.coalesce(running, F.col("_prior_start"))
    return ev.withColumn("session_start", F.timestamp_micros(session_us)).drop(
        "_us", "_bucket", "_first_in_bucket", "_inner_start", "_first_starts", "_prior_start"
    )
