"""Approximate queries checked against exact answers computed with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from retailscope.plans import activity, campaigns, reports
from retailscope.plans.customers import curated_frame

from .conftest import data_path


def rank_close(values, estimate, q):
    """True when some rank (1..n) of ``estimate`` among ``values`` is within
    ceil(0.01 n) of ceil(q n)."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target, tol = math.ceil(q * n), math.ceil(0.01 * n)
    lo = np.searchsorted(v, estimate, side="left") + 1
    hi = np.searchsorted(v, estimate, side="right")
    return hi >= lo and lo <= target + tol and hi >= target - tol


def test_income_quartiles_are_within_one_percent_of_rank(spark):
    root = data_path("sf0.1")
    exact = curated_frame(spark, root).select("Educacao", "RendaFamiliar").toPandas()
    got = reports.approx_income_quantiles(spark, root).toPandas()
    assert sorted(got["Educacao"]) == sorted(exact["Educacao"].unique())
    for _, r in got.iterrows():
        values = exact.loc[exact["Educacao"] == r["Educacao"], "RendaFamiliar"]
        assert r["customers"] == len(values)
        assert r["q1"] <= r["median"] <= r["q3"]
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert rank_close(values, r[col], q)


def test_response_time_quantiles_are_within_one_percent_of_rank(spark):
    root = data_path("sf0.1")
    latest = campaigns.campaign_contact_latest(spark, root).toPandas()
    latest = latest[latest["responded_at"].notna()].copy()
    latest["hours"] = (latest["responded_at"] - latest["contacted_at"]).dt.total_seconds() / 3600
    latest["channel"] = latest["channel"].str.strip().str.lower()
    got = campaigns.approx_response_time_quantiles(spark, root).toPandas()
    groups: dict = {}
    for cid, channel, hours in zip(latest["campaign_id"], latest["channel"], latest["hours"]):
        groups.setdefault((int(cid), channel if isinstance(channel, str) else None), []).append(hours)
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        values = groups[(int(r["campaign_id"]), r["channel"] if isinstance(r["channel"], str) else None)]
        assert r["responses"] == len(values)
        assert rank_close(values, r["p50_hours"], 0.5) and rank_close(values, r["p90_hours"], 0.9)


def test_distinct_visitors_estimate_is_close(spark):
    root = data_path("sf0.1")
    visits = pd.read_parquet(f"{root}/site_visits.parquet", columns=["visit_id", "ID", "visited_at"])
    visits["day"] = visits["visited_at"].dt.tz_convert("UTC").dt.date
    exact = visits.groupby("day").agg(views=("visit_id", "nunique"), customers=("ID", "nunique"))
    got = activity.approx_distinct_visitors_daily(spark, root).toPandas().set_index("day")
    assert set(got.index) == set(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["views"] == joined["views_exact"]).all()
    err = (joined["customers_approx"] - joined["customers"]).abs() / joined["customers"].clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95
    assert (err <= 0.15).all()


def test_top_pages_list_every_heavy_path(spark):
    root = data_path("sf0.1")
    visits = pd.read_parquet(f"{root}/site_visits.parquet", columns=["visit_id", "visited_at", "page"])
    visits = visits.drop_duplicates("visit_id")
    visits["month"] = visits["visited_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    visits["path"] = visits["page"].str.split("?", n=1).str[0]
    counts = visits.groupby(["month", "path"]).size()
    totals = visits.groupby("month").size()
    got = activity.approx_top_pages(spark, root).toPandas()
    assert got.groupby("month").size().max() <= 20
    for (month, path), n in counts.items():
        listed = got[(got["month"] == month) & (got["path"] == path)]
        if n > 0.05 * totals[month]:
            assert len(listed) == 1
        if len(listed):
            assert abs(int(listed["views_approx"].iloc[0]) - n) <= 0.01 * totals[month]
