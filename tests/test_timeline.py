"""Totals before a moment, nearest known values and campaign features against plain Python answers."""

from __future__ import annotations

import datetime as dt
import random

from retailscope.functions.columns import MICROS_PER_DAY
from retailscope.operators.timeline import nearest_known, totals_before
from retailscope.plans import offers

START = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)


def test_totals_before_points_of_a_busy_key(spark):
    draw = random.Random(1)
    moment = lambda: draw.randrange(-3, 12) * MICROS_PER_DAY // 2  # few moments, so many ties, some at midnight and some before 1970
    key = lambda: draw.choice([1] * 8 + [2, 3, None])
    facts = [(key(), moment(), draw.randrange(-5, 9), draw.choice([None, 3, 8, 11])) for _ in range(600)]
    points = [(i, key(), moment()) for i in range(200)] + [(200, 99, 0)]
    want = set()
    for i, k, at in points:
        met = [f for f in facts if k is not None and f[0] == k and f[1] < at]
        want.add((i, sum(f[2] for f in met), max((f[3] for f in met if f[3]), default=None)))
    found = totals_before(
        spark.createDataFrame(points, "point long, key long, at long"),
        spark.createDataFrame(facts, "key long, at long, amount long, mark int"), "key", "at", ["amount"], ["mark"],
    )
    assert {(r.point, r.amount, r.mark) for r in found.collect()} == want
    nothing = totals_before(found.select("point", "key", "at"), spark.createDataFrame([], "key long, at long, amount long"), "key", "at", ["amount"])
    assert {r.amount for r in nothing.collect()} == {0}


def test_nearest_known_value_looks_ahead_first(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), START + dt.timedelta(hours=8 * draw.randrange(60)), draw.choice([None] * 9 + [5, 6])) for i in range(300)]
    rows += [(1000 + i, 4, START, None) for i in range(3)]
    want = set()
    for i, key, at, value in rows:
        others = sorted((r[2], r[0], r[3]) for r in rows if r[1] == key and r[3] is not None)
        later, earlier = [o for o in others if o[:2] >= (at, i)], [o for o in others if o[:2] < (at, i)]
        want.add((i, (later[0] if later else earlier[-1] if earlier else (None,))[-1]))
    table = spark.createDataFrame(rows, "event long, key long, at timestamp, value long")
    assert {(r.event, r.near) for r in nearest_known(table, "key", ["at", "event"], "value", "near").collect()} == want


def test_later_arrivals_leave_response_features_unchanged(spark):
    day = lambda n: START + dt.timedelta(days=n)
    contact = "contact_id long, ID long, campaign_id int, contacted_at timestamp, accepted int, ingested_at timestamp"
    basket = "purchase_id long, ID long, purchased_at timestamp, ingested_at timestamp, " + ", ".join(
        f"amt_{c} int" for c in ("wines", "fruits", "meat", "fish", "sweets", "gold")
    )
    # Made-up contacts: number 1 was accepted, then corrected to another customer on day 50; number 3 moved from day 30 to day 60.
    contacts = [
        (1, 7, 1, day(10), 1, day(11)), (1, 8, 1, day(10), 1, day(50)), (2, 7, 1, day(40), None, day(40)),
        (3, 7, 2, day(30), 1, day(31)), (3, 7, 2, day(60), 0, day(61)), (4, None, 2, day(60), 0, day(61)),
    ]
    baskets = [(1, 7, day(5), day(6), 10, None, 0, 0, 0, 0), (2, 7, day(39), day(41), 5, 0, 0, 0, 0, -1)]
    views = [(1, 7, day(10), day(10)), (2, 7, day(9), day(45)), (3, 7, day(31), day(70)), (4, 7, day(40), day(40)), (5, 7, day(30), day(31))]
    late = [(9, 7, day(1), day(60), 99, 0, 0, 0, 0, 0)], [(9, 7, day(39), day(60))]

    def features(more_baskets=(), more_views=()):
        found = offers.response_features(
            spark.createDataFrame(contacts, contact), spark.createDataFrame([*baskets, *more_baskets], basket),
            spark.createDataFrame([*views, *more_views], "visit_id long, ID long, visited_at timestamp, ingested_at timestamp"),
        )
        return {r.contact_id: tuple(r)[4:] for r in found.collect()}

    want = {1: (0, 0, None, 0, 0, 0, 1), 2: (1, 10, 35, 2, 2, 2, None), 3: (2, 14, 21, 2, 1, 0, 0)}
    assert features() == want
    assert features(*late) == want
