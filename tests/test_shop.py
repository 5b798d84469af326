"""Very long web-shop sessions against plain Python answers, with few items per task."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from retailscope.plans import shop


def test_items_of_a_very_long_session_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(shop, "PAIRED_ITEMS", 7)
    draw, start = random.Random(4), dt.datetime(2014, 1, 31, 20, tzinfo=dt.timezone.utc)
    # Made-up visitors: number 1 clicks for weeks without a pause, the others briefly.
    clicks = [(i, 1, start + dt.timedelta(minutes=20 * i), "product", f"i{draw.randrange(60):02}") for i in range(2000)]
    clicks += [(5000 + i, i // 4 + 2, start + dt.timedelta(minutes=i % 4), "PRODUCT", draw.choice(["i01", "i02", "i03", "x", None])) for i in range(400)]
    sessions = {}
    for _, visitor, _, _, item in clicks:
        sessions.setdefault(visitor, set()).add(item)
    totals = Counter(x for s in sessions.values() for x in s if x)
    pairs = Counter((a, b) for s in sessions.values() for a in s for b in s if a and b and a != b)
    want = set()
    for item in totals:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == item)[:10]
        want |= {(item, b, rank, -n, -n / totals[item]) for rank, (n, b) in enumerate(best, 1)}
    table = spark.createDataFrame(clicks + clicks[:50], "click_id long, visitor_id long, clicked_at timestamp, step string, item string")
    assert {tuple(r) for r in shop.viewed_together(table).collect()} == want


def test_funnel_stages_must_follow_each_other(spark):
    start = dt.datetime(2014, 1, 31, 23, 50, tzinfo=dt.timezone.utc)
    # Made-up sessions, one letter per click: product, basket, order, order in a store, other.
    sessions = {"pbo": 3, "bpo": 1, "pob": 2, "bpbxo": 3, "opb": 2, "pbs": 2, "x": 0, "pobo": 3, "p" * 900 + "xb" + "s" * 900 + "o": 3}
    steps = {"p": ("product", None), "b": (" Basket", None), "o": ("order", 1), "s": ("order", 2), "x": (None, 1)}
    clicks = [(1000 * v + i, v, start + dt.timedelta(minutes=i), *steps[c]) for v, text in enumerate(sessions) for i, c in enumerate(text)]
    clicks.append((-1, 0, start + dt.timedelta(minutes=33), "product", None))  # 31 minutes after the last click: a new session, in February
    table = spark.createDataFrame(clicks, "click_id long, visitor_id long, clicked_at timestamp, step string, purchase_id long")
    purchases = spark.createDataFrame([(1, "WEB "), (2, "store"), (1, "WEB ")], "purchase_id long, channel string")
    found = {r.month: tuple(r)[1:] for r in shop.funnel(table, purchases).collect()}
    reached = [sum(x >= stage for x in sessions.values()) for stage in range(4)]
    assert found == {dt.date(2014, 1, 1): tuple(reached), dt.date(2014, 2, 1): (1, 1, 0, 0)}
