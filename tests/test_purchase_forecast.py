"""The purchase forecast against a separate optimizer, and the laws that hold for any forecast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.models.purchase_forecast import damped_features, fit_purchases
from churnlens.operators.snapshot import FEATURES
from churnlens.plans import model_jobs


def _optimum(z: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights and intercept by plain gradient steps with a line search."""
    design = np.column_stack([z, np.ones(len(z))])
    penalty = np.append(np.full(z.shape[1], ridge), 0.0)

    def loss(w):
        score = design @ w
        return (np.exp(score) - y * score).sum() + (penalty * w * w).sum() / 2

    w = np.append(np.zeros(z.shape[1]), np.log(y.mean()))
    curvature = np.linalg.inv((design * y.mean()).T @ design + np.diag(penalty + 1e-9))
    for _ in range(20_000):
        slope = design.T @ (np.exp(design @ w) - y) + penalty * w
        if np.abs(slope).max() < 1e-7 * (1 + y.sum()):
            break
        move, size = curvature @ slope, 1.0
        while loss(w - size * move) > loss(w) - 1e-4 * size * slope @ move and size > 1e-12:
            size /= 2
        w = w - size * move
    return design @ w


def test_forecast_is_the_optimum_on_made_up_counts(spark):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(400, 3)) * [1, 20, 0] + [0, 5, 7]
    y = pick.poisson(np.exp(0.4 * x[:, 0] - 0.05 * x[:, 1]))
    rows = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    model = fit_purchases(rows, ridge=1.0)
    found = np.array([r[0] for r in rows.select(model.expected(F.col("x"))).collect()])
    z = (x - x.mean(0)) / np.where(x.std(0) < 1e-12, 1, x.std(0))
    assert np.allclose(found, np.exp(_optimum(z, y, 1.0)), rtol=1e-3)
    assert found.sum() == pytest.approx(y.sum(), rel=1e-6)


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0], 0.0), ([3.0, 0.0], 0.0)]])
def test_no_purchases_mean_no_forecast(spark, rows):
    data = spark.createDataFrame(rows, "x array<double>, label double")
    model = fit_purchases(data)
    assert all(r[0] == 0.0 for r in data.select(model.expected(F.col("x"))).collect())


def test_extreme_user_does_not_break_the_fit(spark):
    rows = [([float(i % 7)], float(i % 3)) for i in range(200)] + [([400.0], 90_000.0)]
    data = spark.createDataFrame(rows, "x array<double>, label double")
    model = fit_purchases(data)
    assert data.select(F.sum(model.expected(F.col("x")))).first()[0] == pytest.approx(sum(y for _, y in rows), rel=1e-6)


def test_forecasts_for_the_snapshot(spark, medium_dir):
    found = model_jobs.forecast_purchases(spark, medium_dir).toPandas().set_index("user_id").sort_index()
    train = found[found["split"] == "train"]
    assert train["expected_purchases"].sum() == pytest.approx(train["purchases"].sum(), rel=0.01)
    assert (found["expected_purchases"] >= 0).all() and set(found["split"]) == {"train", "test"}
    rows = model_jobs.profiling_jobs.split_snapshot(spark, medium_dir).select("user_id", damped_features(FEATURES).alias("x")).toPandas().set_index("user_id")
    x = np.stack(rows.loc[found.index, "x"].to_numpy())
    own = (found["split"] == "train").to_numpy()
    spread = x[own].std(0)
    z = (x - x[own].mean(0)) / np.where(spread < 1e-12, 1, spread)
    expected = np.exp(_optimum(z[own], train["purchases"].to_numpy(), 1.0))
    assert np.allclose(train["expected_purchases"], expected, rtol=0.01)
