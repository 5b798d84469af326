"""Incremental site-visit jobs: hourly counts and sessions, with late views.

Both keep a de-duplicated copy of the views by period of whole UTC days, so that a
micro-batch rewrites only the periods it has views of, and recompute their result
for those periods.  The hourly counts, one row per hour, are replaced whole.

Sessions are built inside each period.  Only those that reach within one gap of the
period's start or end can go on in the next period; these few pieces are put
together when the sessions are read.  A late view therefore never causes more than
its own period to be rebuilt, even in a session that lasts for weeks.  No watermark
drops late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ..functions.columns import utc_day, utc_hour_start
from ..operators.sessions import assign_sessions
from ..plans.activity import sessions_from_views
from ..storage import SwitchedTables
from .common import landing_path, landing_stream, merge_latest, run_available, stream_home

#: Days per stored period.  A delivery rewrites its periods, so a site with gigabytes of views
#: a day sets 1; longer periods keep the number of small files down elsewhere.
PERIOD_DAYS = 30
SESSION_COLUMNS = ["ID", "session_start", "session_end", "views", "pages", "campaign_id"]
VIEW_COLUMNS = ["ID", "visit_id", "visited_at", "page", "campaign_id"]
_DAY_MICROS = 86_400_000_000

HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("views", LongType()),
    StructField("customers", LongType()),
    StructField("anonymous_views", LongType()),
])


def _period(time: str, days: int) -> Column:
    """Number of the period of ``days`` UTC days that a time lies in."""
    return F.floor(F.unix_date(utc_day(time)) / days)


def hourly_counts(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Views, distinct customers and anonymous views per UTC hour, kept up to
    date as deliveries arrive; late views re-count their period."""
    home = stream_home(spark, "hourly_visit_counts", folder, pattern, f"days={period_days}")
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = SwitchedTables(batch.sparkSession, home)

        def recount(periods: DataFrame, touched: list[str]) -> None:
            hourly = periods.groupBy(utc_hour_start("visited_at").alias("window_start")).agg(
                F.count(F.lit(1)).alias("views"),
                F.count_distinct("ID").alias("customers"),
                F.count_if(F.col("ID").isNull()).alias("anonymous_views"),
            )
            # One row per hour whatever the data volume: the table is one partition.
            known = state.read("counts")
            if known is not None:
                others = known.where(~_period("window_start", period_days).cast("string").isin(touched))
                hourly = others.select(*HOURLY_SCHEMA.names).unionByName(hourly)
            state.write("counts", hourly.withColumn("part", F.lit("all")), ["all"])

        views = batch.select("visit_id", "ID", "visited_at", "ingested_at")
        merge_latest(views, state, "views", "visit_id", ["ingested_at"], _period("visited_at", period_days), recount)

    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint")
    counts = SwitchedTables(spark, home).read("counts")
    return spark.createDataFrame([], HOURLY_SCHEMA) if counts is None else counts.select(*HOURLY_SCHEMA.names)


def hourly_visit_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return hourly_counts(spark, root, "site_visits.parquet")


def _sessions_home(spark: SparkSession, folder: str, pattern: str, period_days: int) -> str:
    return stream_home(spark, "visit_sessions", folder, pattern, f"days={period_days}")


def _pieces(views: DataFrame, gap_minutes: int, period_days: int) -> DataFrame:
    """Sessions inside each period (``part`` of the views).

    Those that may go on in another period are stored apart, in the part ``<period>-edge``.
    """
    gap, length = gap_minutes * 60_000_000, period_days * _DAY_MICROS
    owned = assign_sessions(views.withColumn("owner", F.struct("part", "ID")), "owner", "visited_at", "visit_id", gap_minutes)
    pieces = owned.groupBy("part", "ID", "session_start").agg(
        F.max("visited_at").alias("session_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("page").alias("pages"),
        F.min("campaign_id").alias("campaign_id"),
    )
    opens = F.col("part") * length
    near_start = F.unix_micros("session_start") - opens <= gap
    near_end = opens + length - F.unix_micros("session_end") <= gap
    name = F.concat_ws("-", "part", F.when(near_start | near_end, F.lit("edge")))
    return pieces.select("*", name.alias("name")).withColumnsRenamed({"part": "period", "name": "part"})


def _edge_pages(pieces: DataFrame, views: DataFrame) -> DataFrame:
    """Distinct pages of the pieces at a period's edge, of which a customer has two per period at most."""
    edges = pieces.where(F.endswith("part", F.lit("-edge"))).select(F.col("period").alias("part"), "ID", "session_start", "session_end")
    inside = F.col("visited_at").between(F.col("session_start"), F.col("session_end"))
    return views.join(edges, ["part", "ID"]).where(inside).select("part", "ID", "session_start", "page").distinct()


def _whole_sessions(state: SwitchedTables, gap_minutes: int, parts: list[str] | None = None) -> DataFrame | None:
    """Sessions put together from the stored pieces; with ``parts``, of the sessions inside one
    period only those of these periods."""
    stored = state.parts("pieces")
    edges = state.read("pieces", [x for x in stored if x.endswith("-edge")])
    inner = state.read("pieces", [x for x in stored if not x.endswith("-edge") and (parts is None or x in parts)])
    if edges is None:
        return None if inner is None else inner.select(*SESSION_COLUMNS)
    history = Window.partitionBy("ID").orderBy("session_start")
    idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(history))
    opened = edges.withColumn("opened", F.when(F.coalesce(idle > gap_minutes * 60_000_000, F.lit(True)), F.col("session_start")))
    chained = opened.withColumn("first", F.max("opened").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    seen = state.read("edge_pages").join(chained.select("ID", "session_start", "first"), ["ID", "session_start"])
    joined = chained.groupBy("ID", "first").agg(
        F.max("session_end").alias("session_end"), F.sum("views").alias("views"), F.min("campaign_id").alias("campaign_id")
    ).join(seen.groupBy("ID", "first").agg(F.count_distinct("page").alias("pages")), ["ID", "first"])
    joined = joined.withColumnRenamed("first", "session_start").select(*SESSION_COLUMNS)
    return joined if inner is None else inner.select(*SESSION_COLUMNS).unionByName(joined)


def _newest_view(state: SwitchedTables) -> int | None:
    """Time of the newest view seen, in microseconds, from the newest period."""
    parts = state.parts("views")
    return state.read("views", [max(parts, key=int)]).agg(F.max(F.unix_micros("visited_at"))).first()[0] if parts else None


def sessions_incremental(
    spark: SparkSession, folder: str, pattern: str, max_files_per_batch: int | None = None,
    period_days: int = PERIOD_DAYS, gap_minutes: int = 30,
) -> DataFrame:
    """Sessions of logged-in views; each delivery rebuilds the periods it has views of.

    Sessions are also emitted as they close, once a view later than their end by more
    than the gap has arrived; ``closed_sessions`` reads them.
    """
    home = _sessions_home(spark, folder, pattern, period_days)
    schema = spark.read.parquet(landing_path(spark, folder, pattern)).schema
    gap = gap_minutes * 60_000_000

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = SwitchedTables(batch.sparkSession, home)
        clock = _newest_view(state)

        def closed(parts: list[str], newest: int) -> DataFrame | None:
            found = _whole_sessions(state, gap_minutes, parts)
            return None if found is None else found.where(F.unix_micros("session_end") < newest - gap)

        def rebuild(latest: DataFrame, touched: list[str]) -> None:
            # Sessions still open at the last delivery may close now without a view of their own.
            waiting = [] if clock is None else [str((clock - back) // (period_days * _DAY_MICROS)) for back in (0, gap)]
            changed = sorted({*touched, *waiting})
            held = None if clock is None else closed(changed, clock)
            names = [*touched, *(f"{x}-edge" for x in touched)]
            pieces = state.write("pieces", _pieces(latest, gap_minutes, period_days), names)
            state.write("edge_pages", _edge_pages(pieces, latest), touched)
            events = closed(changed, _newest_view(state)).withColumn("event", F.lit("closed"))
            if held is not None:
                now = events.drop("event")
                fresh, gone = now.exceptAll(held), held.exceptAll(now)
                events = fresh.withColumn("event", F.lit("closed")).union(gone.withColumn("event", F.lit("withdrawn")))
            # Named by delivery, so a replayed delivery replaces its own events.
            state.write("closed", events.withColumn("part", F.lit(batch_id)), [str(batch_id)])

        views = batch.where("ID IS NOT NULL AND visited_at IS NOT NULL").select(*VIEW_COLUMNS, "ingested_at")
        merge_latest(views, state, "views", "visit_id", ["ingested_at"], _period("visited_at", period_days), rebuild)

    stream = landing_stream(spark, folder, pattern, schema, max_files_per_batch)
    run_available(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint")
    table = _whole_sessions(SwitchedTables(spark, home), gap_minutes)
    if table is None:
        return sessions_from_views(spark.createDataFrame([], schema).select(*VIEW_COLUMNS), gap_minutes).select(*SESSION_COLUMNS)
    return table


def closed_sessions(spark: SparkSession, folder: str, pattern: str, period_days: int = PERIOD_DAYS) -> DataFrame | None:
    """Sessions in the order they closed: session columns, ``event`` and ``delivery``.

    ``event`` is ``closed``, or ``withdrawn`` for a session that a late view changed;
    its new form follows as another ``closed`` row.
    """
    events = SwitchedTables(spark, _sessions_home(spark, folder, pattern, period_days)).read("closed")
    return None if events is None else events.withColumnRenamed("part", "delivery")


def visit_session_stream(spark: SparkSession, root: str) -> DataFrame:
    return sessions_incremental(spark, root, "site_visits.parquet")
