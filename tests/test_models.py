"""Model jobs checked against their definitions: a k-means fixed point, held-out
ranking and calibration for propensity, and held-out error for imputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.plans import models
from retailscope.plans.customers import curated_frame, typed_frame

from .conftest import data_path


def test_kmeans_is_a_fixed_point(spark):
    root = data_path("sf0.01")
    curated = curated_frame(spark, root)
    seg = models.customer_kmeans_segments(spark, root, k=5)
    scaled = models.standardise(curated, models.SEGMENT_FEATURES, "ID")
    rows = scaled.join(seg, "ID").toPandas()
    names = list(models.SEGMENT_FEATURES)
    x = rows[names].to_numpy()
    labels = rows["segment"].to_numpy()
    assert len(rows) == curated.count()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centres = np.stack([x[labels == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-6)


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_ranks_and_is_calibrated_on_held_out_rows(spark):
    root = data_path("sf0.1")
    curated = curated_frame(spark, root)
    scores = models.response_propensity(spark, root)
    joined = curated.select("ID", "Resposta").join(scores, "ID")
    assert scores.count() == curated.count()
    test = joined.where(models.holdout()).toPandas()
    assert len(test) >= 2000
    s, y = test["score"].to_numpy(), test["Resposta"].to_numpy()
    assert ((s >= 0) & (s <= 1)).all()
    assert _auc(s, y) >= 0.58
    assert abs(s.mean() - y.mean()) <= 0.03


def test_income_model_beats_the_mean_on_held_out_rows(spark):
    root = data_path("sf0.1")
    typed = typed_frame(spark, root)
    model, data = models.income_model(typed, train_filter=~models.holdout())
    test = model.transform(data.where(models.holdout() & F.col("label").isNotNull())).select(
        "label", "prediction").toPandas()
    train_mean = typed.where(~models.holdout()).agg(F.avg("Renda_familiar")).first()[0]
    mse_model = ((test["label"] - test["prediction"]) ** 2).mean()
    mse_mean = ((test["label"] - train_mean) ** 2).mean()
    assert mse_model < 0.8 * mse_mean


def test_imputation_fills_every_missing_income(spark):
    root = data_path("sf0.01")
    out = models.income_imputation_model(spark, root)
    assert out.where(F.col("income_filled").isNull()).count() == 0
    missing = typed_frame(spark, root).where(F.col("Renda_familiar").isNull()).count()
    assert out.where("income_imputed").count() == missing


def test_kmeans_fills_every_segment_or_fails(spark):
    points = spark.createDataFrame([(i, float(i % 5)) for i in range(40)], "ID long, x double")
    found = models.kmeans_segments(points, {"x": "x"}, k=5)
    assert found.select("segment").distinct().count() == 5
    with pytest.raises(ValueError):
        models.kmeans_segments(points, {"x": "x"}, k=6)


def test_imputation_takes_any_number_of_statuses(spark):
    typed = typed_frame(spark, data_path("sf0.001")).withColumn("Status_civil", F.concat(F.lit("status "), F.pmod("ID", F.lit(100))))
    assert models.impute_income(typed).where("income_filled is null").count() == 0
