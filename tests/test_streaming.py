"""Streaming jobs resume after a stop without loss or double counting.

Each test splits a table into delivery files in stored (arrival) order, runs
the job on the first deliveries, adds the rest, runs it again (resuming from
its checkpoint), runs it once more with nothing new, and compares the result
with the same query computed in one batch by DuckDB.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailscope.plans import reference_sql as sql
from retailscope.streaming import clicks, contacts, extracts, purchases, visits
from retailscope.storage import SwitchedTables

from .conftest import data_path, duck, duck_rows, normalise, spark_rows

CHUNKS = 5


def deliveries(table: str, folder: str, first: int) -> list[str]:
    """Write the table's rows, in stored order, as CHUNKS delivery files; return
    the names of the files not yet delivered (all but the first ``first``)."""
    rows = pq.read_table(os.path.join(data_path("sf0.01"), f"{table}.parquet"))
    size = -(-rows.num_rows // CHUNKS)
    names = []
    for i in range(CHUNKS):
        name = f"{table}-{i:03d}.parquet"
        pq.write_table(rows.slice(i * size, size), os.path.join(folder, "pending", name))
        names.append(name)
    for name in names[:first]:
        os.rename(os.path.join(folder, "pending", name), os.path.join(folder, "landing", name))
    return names[first:]


@pytest.fixture
def landing(tmp_path, spark):
    os.makedirs(tmp_path / "landing")
    os.makedirs(tmp_path / "pending")
    spark.conf.set("spark.retailscope.namespace", f"test-{uuid.uuid4().hex[:12]}")
    yield str(tmp_path)
    spark.conf.unset("spark.retailscope.namespace")


CASES = [
    ("purchases", purchases.dedup_purchases, sql.PURCHASE_STREAM_DEDUP_SQL),
    ("site_visits", visits.hourly_counts, sql.HOURLY_VISIT_COUNTS_SQL),
    ("site_visits", visits.sessions_incremental, sql.VISIT_SESSIONS_SQL),
    ("campaign_contacts", contacts.response_counts, sql.CAMPAIGN_RESPONSE_STREAM_SQL),
    ("customer_extracts", extracts.load_deliveries, sql.LATEST_SNAPSHOT_SQL),
    ("shop_clicks", clicks.baskets_incremental, sql.ABANDONED_BASKET_STREAM_SQL),
]


@pytest.mark.parametrize("table,job,oracle", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_resumes_to_the_batch_answer(spark, landing, table, job, oracle):
    rest = deliveries(table, landing, first=2)
    folder, pattern = os.path.join(landing, "landing"), f"{table}-*.parquet"
    partial = job(spark, folder, pattern, max_files_per_batch=1).count()
    for name in rest:
        os.rename(os.path.join(landing, "pending", name), os.path.join(folder, name))
    resumed = spark_rows(job(spark, folder, pattern, max_files_per_batch=1))
    again = spark_rows(job(spark, folder, pattern, max_files_per_batch=1))
    want = duck_rows(duck(data_path("sf0.01")), oracle)
    assert partial <= len(want)
    assert normalise(resumed) == normalise(want)
    assert normalise(again) == normalise(want)


@pytest.mark.parametrize("table,job,oracle", CASES, ids=[c[1].__name__ for c in CASES])
def test_a_table_may_be_a_folder_of_files(spark, landing, table, job, oracle):
    rest = deliveries(table, landing, first=0)
    os.makedirs(os.path.join(landing, "landing", f"{table}.parquet"))
    for name in rest:
        os.rename(os.path.join(landing, "pending", name), os.path.join(landing, "landing", f"{table}.parquet", name))
    found = spark_rows(job(spark, os.path.join(landing, "landing"), f"{table}.parquet"))
    assert normalise(found) == normalise(duck_rows(duck(data_path("sf0.01")), oracle))


@pytest.mark.parametrize("job,table,oracle", [
    (visits.hourly_counts, "counts", sql.HOURLY_VISIT_COUNTS_SQL),
    (visits.sessions_incremental, "closed", sql.VISIT_SESSIONS_SQL),
], ids=["hourly_counts", "sessions"])
def test_a_stop_while_writing_loses_nothing(spark, landing, monkeypatch, job, table, oracle):
    rest = deliveries("site_visits", landing, first=3)
    folder, pattern = os.path.join(landing, "landing"), "site_visits-*.parquet"
    job(spark, folder, pattern)
    for name in rest:
        os.rename(os.path.join(landing, "pending", name), os.path.join(folder, name))
    write = SwitchedTables.write

    def stops(self, name, rows, parts):
        out = write(self, name, rows, parts)
        if name == table:
            raise OSError("stopped for the test")
        return out

    with monkeypatch.context() as patched:
        patched.setattr(SwitchedTables, "write", stops)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, folder, pattern)
    assert normalise(spark_rows(job(spark, folder, pattern))) == normalise(duck_rows(duck(data_path("sf0.01")), oracle))


def test_closed_sessions_follow_late_views(spark, landing):
    def deliver(name, rows):
        day = dt.datetime(2014, 5, 1, tzinfo=dt.timezone.utc)
        times = [day + dt.timedelta(minutes=m) for _, _, m in rows]
        columns = {"visit_id": [r[0] for r in rows], "ID": [r[1] for r in rows], "visited_at": times, "ingested_at": times,
                   "page": ["/"] * len(rows), "campaign_id": pa.nulls(len(rows), pa.int32())}
        pq.write_table(pa.table(columns), os.path.join(folder, f"site_visits-{name}.parquet"))

    folder, pattern = os.path.join(landing, "landing"), "site_visits-*.parquet"
    deliver(1, [(1, 5, 0), (2, 5, 10), (3, 5, 300)])
    assert visits.sessions_incremental(spark, folder, pattern).count() == 2
    deliver(2, [(4, 5, 20), (5, 5, 310)])  # the first view arrives late and prolongs a closed session
    visits.sessions_incremental(spark, folder, pattern)
    events = [(r.event, r.views) for r in visits.closed_sessions(spark, folder, pattern).orderBy("delivery", "views").collect()]
    assert events == [("closed", 2), ("withdrawn", 2), ("closed", 3)]


def test_a_late_view_rebuilds_only_its_own_day(spark, landing):
    day = dt.datetime(2014, 5, 1, tzinfo=dt.timezone.utc)
    folder, pattern = os.path.join(landing, "landing"), "site_visits-*.parquet"

    def deliver(name, numbers):
        """One view every 20 minutes, so that a session goes on over several midnights."""
        times = [day + dt.timedelta(minutes=20 * n) for n in numbers]
        columns = {"visit_id": numbers, "ID": [5] * len(numbers), "visited_at": times, "ingested_at": times,
                   "page": [f"/{n % 5}" for n in numbers], "campaign_id": pa.nulls(len(numbers), pa.int32())}
        pq.write_table(pa.table(columns), os.path.join(folder, f"site_visits-{name}.parquet"))
        found = visits.sessions_incremental(spark, folder, pattern, period_days=1).orderBy("session_start").collect()
        stored = SwitchedTables(spark, visits._sessions_home(spark, folder, pattern, 1))
        return [(r.views, r.pages) for r in found], {t: stored.parts(t) for t in ("views", "pieces", "edge_pages")}

    found, before = deliver(1, [n for n in range(4 * 72) if n != 100])
    assert found == [(100, 5), (187, 5)]
    found, after = deliver(2, [100])
    assert found == [(288, 5)]
    first = (day - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).days
    changed = {part for table in after for part, path in after[table].items() if before[table].get(part) != path}
    assert changed == {f"{first + 1}", f"{first + 1}-edge"}
    events = visits.closed_sessions(spark, folder, pattern, period_days=1).collect()
    assert sorted((r.delivery, r.event, r.views) for r in events) == [(0, "closed", 100), (1, "withdrawn", 100)]


def test_late_clicks_correct_listed_baskets(spark, landing):
    day = dt.datetime(2014, 5, 1, tzinfo=dt.timezone.utc)

    def deliver(name, rows):
        """Made-up clicks: click, visitor, minute, step, item."""
        times = [day + dt.timedelta(minutes=r[2]) for r in rows]
        columns = {"click_id": [r[0] for r in rows], "visitor_id": [r[1] for r in rows], "ID": pa.nulls(len(rows), pa.int64()), "clicked_at": times,
                   "step": [r[3] for r in rows], "item": [r[4] for r in rows], "purchase_id": pa.nulls(len(rows), pa.int64()), "ingested_at": times}
        pq.write_table(pa.table(columns), os.path.join(folder, f"shop_clicks-{name}.parquet"))
        baskets = clicks.baskets_incremental(spark, folder, pattern)
        events = clicks.basket_listings(spark, folder, pattern).where(f"delivery = {name - 1}").collect()
        minute = lambda x: int((x.basket_at.astimezone(dt.timezone.utc) - day).total_seconds() // 60)
        return sorted((x.visitor_id, minute(x), x.items) for x in baskets.collect()), sorted((x.event, x.visitor_id, minute(x), x.items) for x in events)

    folder, pattern = os.path.join(landing, "landing"), "shop_clicks-*.parquet"
    # The basket of visitor 1 waits: its session is still open.
    assert deliver(1, [(1, 1, 0, "product", "a"), (2, 1, 10, "basket", None), (3, 2, 12, "Basket ", None)]) == ([(1, 10, 1), (2, 12, 0)], [])
    # Another visitor's click moves the clock and closes both sessions.
    assert deliver(2, [(4, 3, 100, "product", "a")])[1] == [("listed", 1, 10, 1), ("listed", 2, 12, 0)]
    # Late clicks: visitor 1 had ordered, visitor 2 had looked at a product; a copy changes nothing.
    found, events = deliver(3, [(5, 1, 15, "order", None), (6, 2, 5, "product", "b"), (4, 3, 100, "product", "a")])
    assert found == [(2, 12, 1)] and events == [("listed", 2, 12, 1), ("withdrawn", 1, 10, 1), ("withdrawn", 2, 12, 0)]
    assert deliver(4, [(7, 3, 101, "product", "c")]) == ([(2, 12, 1)], [])
