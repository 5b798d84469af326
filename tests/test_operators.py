"""Operators on small hand-built rows, including awkward cases."""

from __future__ import annotations

import datetime as dt

from retailscope.functions.constants import LOAD_COLUMNS, SOURCE_COLUMNS
from retailscope.operators.components import connected_components
from retailscope.operators.ranking import position_in_order, position_scores
from retailscope.plans.extracts import merge_batch


def test_components_follow_long_chains(spark):
    # 10-4 share x, 4-7 share y and 7-1 share z (one chain of three rounds);
    # 20-30 share w; 99 stands alone.
    links = spark.createDataFrame(
        [("x", 10), ("x", 4), ("y", 4), ("y", 7), ("z", 7), ("z", 1), ("w", 20), ("w", 30), ("v", 99)],
        "identity string, ID bigint",
    )
    got = {r.ID: r.component for r in connected_components(links, "identity", "ID").collect()}
    assert got == {10: 1, 4: 1, 7: 1, 1: 1, 20: 20, 30: 20, 99: 99}


def _version(i, at, batch, source, income=1.0, status="Married"):
    row = {c: None for c in SOURCE_COLUMNS}
    row.update({"ID": i, "Income": income, "Marital_Status": status, "Kidhome": 0})
    row.update({"batch_id": batch, "extracted_at": at, "source_file": source})
    return tuple(row[c] for c in SOURCE_COLUMNS + LOAD_COLUMNS)


def test_merge_batch_actions(spark):
    cols = ", ".join(
        f"{c} {'bigint' if c == 'ID' else 'double' if c == 'Income' else 'string' if c in ('Year_Birth', 'Education', 'Marital_Status', 'Dt_Customer') else 'int'}"
        for c in SOURCE_COLUMNS
    ) + ", batch_id int, extracted_at timestamp, source_file string"

    def t(day):
        return dt.datetime(2014, 7, day, tzinfo=dt.timezone.utc)

    master = spark.createDataFrame([
        _version(1, t(1), 0, "f0"),
        _version(2, t(1), 0, "f0"),
        _version(3, t(5), 4, "f4"),
        _version(4, t(1), 0, "f0", income=float("nan")),
    ], cols)
    batch = spark.createDataFrame([
        _version(1, t(2), 1, "f1", status="Divorced"),   # later and changed -> update
        _version(2, t(2), 1, "f1"),                      # later, same values -> unchanged
        _version(3, t(3), 1, "f1", status="Single"),     # late file, older version -> unchanged
        _version(4, t(2), 1, "f1", income=float("nan")), # NaN equals NaN -> unchanged
        _version(5, t(2), 1, "f1"),                      # new -> insert
        _version(5, t(2), 1, "f1"),                      # repeated copy
    ], cols)
    actions, merged = merge_batch(master, batch)
    assert {r.ID: r.action for r in actions.collect()} == {
        1: "update", 2: "unchanged", 3: "unchanged", 4: "unchanged", 5: "insert"}
    kept = {r.ID: r.Marital_Status for r in merged.collect()}
    assert kept == {1: "Divorced", 2: "Married", 3: "Married", 4: "Married", 5: "Married"}


def test_positions_and_scores_match_sorting(spark):
    rows = [(i, (i * 7) % 5 if i % 11 else None, "a" if i % 3 else None) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "ID bigint, v int, g string")
    got = {r.ID: r.p for r in position_in_order(df, ["g"], "ID", value="v", descending=True, name="p",
                                                     bucket_bits=3).collect()}
    for g in ("a", None):
        members = sorted((r for r in rows if r[2] == g), key=lambda r: (-(r[1] if r[1] is not None else -10**9), r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))
    scores = {r.ID: r.s for r in position_scores(df, "ID", "v", name="s").collect()}
    ordered = sorted(rows, key=lambda r: ((r[1] is not None), r[1] if r[1] is not None else 0, r[0]))
    n = len(rows)
    assert all(scores[r[0]] == -(-5 * (p + 1) // n) for p, r in enumerate(ordered))
