"""The anonymous copy: every group is large enough, apart from the others, and can't be cut."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from retailscope.plans import anonymous
from retailscope.plans.customers import curated_frame

from .conftest import data_path

COLUMNS = "ID long, Educacao string, EstadoCivil string, AnoNascimento int, RendaFamiliar double, CampanhasAceitas long, GastoTotal long, Resposta int"


def check(customers, published, k):
    """Compare the copy with the customers; ``GastoTotal`` and the other copied columns tell them apart."""
    pairs = Counter((c.Educacao, c.EstadoCivil) for c in customers)
    kept = [c for c in customers if pairs[c.Educacao, c.EstadoCivil] >= k]
    copied = lambda r: (r.Educacao, r.EstadoCivil, r.CampanhasAceitas, r.GastoTotal, r.Resposta)
    assert Counter(map(copied, kept)) == Counter(map(copied, published))
    sizes, members = Counter(tuple(r)[:6] for r in published), defaultdict(list)
    ranges = defaultdict(list)
    for group in sizes:
        ranges[group[:2]].append(group)
    for c in kept:
        year, income = c.AnoNascimento, c.RendaFamiliar
        inside = [g for g in ranges[c.Educacao, c.EstadoCivil] if g[2] <= year <= g[3] and g[4] <= income <= g[5]]
        assert len(inside) == 1
        members[inside[0]].append((year, income))
    assert {g: len(m) for g, m in members.items()} == sizes and min(sizes.values(), default=k) >= k
    for group, found in members.items():
        for i in range(2):
            values = sorted(m[i] for m in found)
            assert (values[0], values[-1]) == group[2 + 2 * i : 4 + 2 * i]
            assert all(values[j - 1] == values[j] for j in range(k, len(values) - k + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_customers(spark, folder):
    root = data_path(folder)
    customers = curated_frame(spark, root).collect()
    check(customers, anonymous.anonymous_customer_publish(spark, root).collect(), 10)
    again = anonymous.anonymous_customer_publish(spark, root)
    check(customers, again.collect(), 10)


def test_large_groups_are_cut_by_all_tasks(spark):
    draw = random.Random(3)
    # Made-up customers: many share one birth year and income, some pairs are rare, one has no marital status.
    rows = [(i, draw.choice("AAAB"), draw.choice(["x", "x", "y", None]), draw.choice([1970, 1970, 1970, 1950 + i % 40]), draw.choice([5e4, 5e4, float(i)]), 0, i, 1) for i in range(1500)]
    rows += [(2000 + i, "C", "x", 1980, 1.0, 0, i, 0) for i in range(4)] + [(3000 + i, "D", "x", 1980, 1.0, 0, i, 0) for i in range(400)]
    table = spark.createDataFrame(rows, COLUMNS)
    check(table.collect(), anonymous.anonymous_customers(table, 5, 60).collect(), 5)


def test_exposed_customers_are_not_published(spark, tmp_path):
    rows = [("A", "x", 1970, 1980, 1.0, 2.0, 0, i, 1) for i in range(10)]
    held = anonymous.publish_anonymous(spark.createDataFrame(rows, anonymous._SCHEMA), str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="fewer than 10"):
        anonymous.publish_anonymous(spark.createDataFrame(rows + [("B", "x", 1970, 1980, 1.0, 2.0, 0, 1, 1)], anonymous._SCHEMA), str(tmp_path / "copy"))
    assert held.count() == 10
