"""The spend forecast: accuracy on later purchases, and no use of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailscope.plans.activity import spend_forecast

from .conftest import data_path, normalise, spark_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("as_of", [dt.datetime(2014, 4, 1, tzinfo=UTC), dt.datetime(2014, 10, 1, tzinfo=UTC)])
def test_forecast_finds_the_big_spenders_and_the_total(spark, as_of):
    purchases = spark.read.parquet(data_path("sf0.1") + "/purchases.parquet")
    found = {r.ID: r.forecast_spend for r in spend_forecast(purchases, as_of).collect()}
    assert len(found) > 5000 and all(x >= 0 for x in found.values())
    amounts = "+".join(f"coalesce({c}, 0)" for c in purchases.columns if c.startswith("amt_"))
    later = purchases.dropDuplicates(["purchase_id"]).where((F.col("purchased_at") >= as_of) & (F.col("purchased_at") < as_of + dt.timedelta(days=90)))
    actual = {r.ID: r.spend for r in later.groupBy("ID").agg(F.expr(f"sum({amounts})").alias("spend")).collect() if r.ID in found}
    best = sorted(found, key=lambda i: (-found[i], i))[: len(found) // 10]
    assert sum(actual.get(i, 0) for i in best) > 0.28 * sum(actual.values())
    assert abs(sum(found.values()) / sum(actual.values()) - 1) < 0.2


def test_later_baskets_change_nothing(spark):
    as_of = dt.datetime(2014, 10, 1, tzinfo=UTC)
    for folder in ("odd", "sf0.001"):
        purchases = spark.read.parquet(data_path(folder) + "/purchases.parquet")
        before = purchases.where(F.col("purchased_at") < as_of)
        found = normalise(spark_rows(spend_forecast(purchases, as_of)))
        assert found == normalise(spark_rows(spend_forecast(before, as_of)))
        assert {r[0] for r in found} == {r.ID for r in before.where("ID IS NOT NULL").select("ID").distinct().collect()}
    one = before.where("ID IS NOT NULL").limit(1)
    assert spend_forecast(one, as_of).first().forecast_spend >= 0
    assert spend_forecast(before.limit(0), as_of).count() == 0
