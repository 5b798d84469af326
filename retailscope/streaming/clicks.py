"""Abandoned baskets from the click stream: listed when their session closes, corrected by late clicks.

Event time alone decides.  The clock is the latest click seen so far, from any visitor; a
session is closed once the clock has passed its last click by more than the gap.  A
delivery rebuilds the sessions of its own visitors, whatever the age of its clicks, and
moves the clock, which closes the waiting sessions of all others.

Reminders are read from the listings: each delivery adds the baskets that it lists and
those that it withdraws, because an order or another basket page turned up late.  A corrected
basket is withdrawn and listed anew.  The clicks, the baskets, the clock and the listings of
a delivery are switched in one step, so a delivery repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.shop import abandoned_baskets, click_sessions
from ..storage import SwitchedTables
from .common import landing_path, landing_stream, merge_latest, run_available, stream_home

CLICK_BUCKETS = 16
BASKET_COLUMNS = ["visitor_id", "basket_at", "ID", "items"]
_CLICKS = ["visitor_id", "click_id", "clicked_at", "step", "item", "ID", "ingested_at"]


def _home(spark: SparkSession, folder: str, pattern: str, buckets: int) -> str:
    return stream_home(spark, "abandoned_baskets", folder, pattern, f"buckets={buckets}")


def _listings(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """Baskets of ``now`` that ``before`` lacks as listed, and those of ``before`` to withdraw."""
    if before is None:
        return now.withColumn("event", F.lit("listed"))
    marked = now.select(*BASKET_COLUMNS, F.lit(1).alias("n")).union(before.select(*BASKET_COLUMNS, F.lit(-1)))
    changed = marked.groupBy(*BASKET_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    return changed.select(*BASKET_COLUMNS, F.when(F.col("n") > 0, "listed").otherwise("withdrawn").alias("event"))


def baskets_incremental(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None,
    buckets: int = CLICK_BUCKETS, gap_minutes: int = 30,
) -> DataFrame:
    """Process every delivery available now; return all abandoned baskets, as if every session had closed."""
    home = _home(spark, folder, pattern, buckets)
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema
    bucket = F.pmod(F.xxhash64("visitor_id"), F.lit(buckets))

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = SwitchedTables(batch.sparkSession, home)
        clicks = batch.select(*_CLICKS)
        gap = gap_minutes * 60_000_000

        def rebuild(merged: DataFrame, touched: list[str]) -> None:
            visitors = clicks.select("visitor_id").distinct()
            mine = abandoned_baskets(click_sessions(merged.join(visitors, "visitor_id", "left_semi"), gap_minutes))
            before, clock = state.read("baskets"), state.read("clock")
            was = None if clock is None else clock.first().clock
            newest = clicks.agg(F.max(F.unix_micros("clicked_at"))).first()[0]
            now = newest if was is None else max(was, newest)
            if before is not None:
                # Baskets of other visitors in the rewritten buckets stay as they are.
                mine = mine.unionByName(before.where(F.col("part").cast("string").isin(touched)).join(visitors, "visitor_id", "left_anti").drop("part"))
            state.write("baskets", mine.withColumn("part", bucket), touched)
            after = state.read("baskets")
            ended = F.unix_micros("session_end") + gap
            listed = None if before is None else before.where(ended < was)
            events = _listings(listed, (mine if after is None else after).where(ended < now)).select(*BASKET_COLUMNS, "event")
            # Named by delivery, so a repeated delivery replaces its own listings.
            state.write("listings", events.withColumn("part", F.lit(batch_id)), [str(batch_id)])
            state.write("clock", batch.sparkSession.createDataFrame([(now, "all")], "clock long, part string"), ["all"])

        merge_latest(clicks, state, "clicks", "click_id", ["ingested_at"], bucket, rebuild)

    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint")
    baskets = SwitchedTables(spark, home).read("baskets")
    if baskets is None:
        baskets = abandoned_baskets(click_sessions(spark.createDataFrame([], schema), gap_minutes))
    return baskets.select(*BASKET_COLUMNS)


def basket_listings(spark: SparkSession, folder: str, pattern: str, buckets: int = CLICK_BUCKETS) -> DataFrame:
    """What to remind visitors of, in the order it became known: basket columns, ``event`` and ``delivery``.

    ``event`` is ``listed``, or ``withdrawn`` for a listed basket that late clicks changed.
    """
    events = SwitchedTables(spark, _home(spark, folder, pattern, buckets)).read("listings")
    if events is None:
        return spark.createDataFrame([], "visitor_id long, basket_at timestamp, ID long, items long, event string, delivery long")
    return events.withColumnRenamed("part", "delivery")


def abandoned_basket_stream(spark: SparkSession, root: str) -> DataFrame:
    return baskets_incremental(spark, root, "shop_clicks.parquet")
