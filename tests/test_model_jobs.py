"""Model jobs over the snapshot: optimal logistic fits, stored models, the power search and sketches of distinct counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnlens.models import transforms
from churnlens.operators import snapshot
from churnlens.plans import model_jobs, profiling_jobs, snapshot_jobs


def _is_optimal(x: np.ndarray, y: np.ndarray, probability: np.ndarray) -> bool:
    """Whether these probabilities of the rows learned from minimize ``|w|_1 + sum of log-losses``: the slope of each weight is at most 1."""
    spread = x.std(0)
    z = (x - x.mean(0)) / np.where(spread < 1e-12, 1, spread)
    odds = np.log(probability / (1 - probability))
    w = np.linalg.lstsq(np.column_stack([z, np.ones(len(z))]), odds, rcond=None)[0]
    slope = z.T @ (probability - y)
    # Adding w: at the optimum, the slope balances the penalty wherever a weight is used.
    return bool(np.abs(slope).max() <= 1.02 and abs(slope @ w[:-1] + np.abs(w[:-1]).sum()) < 0.05 * (1 + np.abs(w[:-1]).sum()))


def test_logistic_model_is_at_its_optimum(spark, medium_dir):
    train, test = model_jobs.split_rows(spark, medium_dir)
    model = model_jobs.fit_logistic(train)
    rows = train.select("x", "label", model.probability().alias("p")).toPandas()
    assert _is_optimal(np.stack(rows["x"]), rows["label"].to_numpy(), rows["p"].to_numpy())
    scored = model_jobs.persist_model(spark, medium_dir).collect()
    assert len(scored) == test.count() and all(r["probability_saved"] == r["probability_loaded"] for r in scored)
    assert all((r["probability_loaded"] > 0.5) == (r["prediction_loaded"] == 1) for r in scored)


def test_yeo_johnson_model_and_stored_features(spark, medium_dir, tmp_path):
    found = profiling_jobs.yeo_johnson(spark, medium_dir, f"{tmp_path}/features").toPandas()
    stored = spark.read.parquet(f"{tmp_path}/features").toPandas()
    train = np.stack(stored[stored["split"] == "train"]["features"])
    assert np.allclose(train.mean(0), 0, atol=1e-6) and np.allclose(train.std(0)[found["lambda"].notna()], 1, atol=1e-6)
    scored = model_jobs.logistic_yeo_johnson(spark, medium_dir).toPandas()
    assert sorted(scored["user_id"]) == sorted(stored[stored["split"] == "test"]["user_id"])
    majority = max(scored["label"].mean(), 1 - scored["label"].mean())
    assert (scored["label"] == scored["prediction"]).mean() >= majority - 0.02


def test_power_search_reaches_far_powers_in_few_passes(spark, monkeypatch):
    passes, score = [], transforms.YeoJohnson._score
    monkeypatch.setattr(transforms.YeoJohnson, "_score", staticmethod(lambda long, grids: passes.append(1) or score(long, grids)))
    rows = spark.createDataFrame([(Vectors.dense([3.0 if i == 0 else 0.0]),) for i in range(10_000)], ["v"])
    model = transforms.YeoJohnson(inputCol="v", outputCol="t").fit(rows)
    # One non-zero value: n/2 ln(var) = n ln(T) + constant with T = (1 - 4^L) / |L|, so the best L is about -n / ln 4.
    assert model.getOrDefault(model.lambdas)[0] == pytest.approx(-10_000 / np.log(4), rel=1e-3)
    assert len(passes) < 30


def test_sketched_distinct_counts_are_exact_when_small(spark, medium_dir):
    events, catalog = snapshot_jobs.typed_events(spark, medium_dir), snapshot_jobs.typed_catalog(spark, medium_dir)
    found = snapshot.approx_distinct_seen(events, catalog, "2014-04-01", "2014-08-01").toPandas().set_index("user_id").sort_index()
    seen = events.where("event_timestamp >= '2014-04-01' AND event_timestamp < '2014-08-01' AND user_id IS NOT NULL").join(catalog, "product_id")
    exact = seen.groupBy("user_id").agg(
        *[F.count_distinct(c).alias(n) for c, n in zip(["product_id", "category_id_0", "category_id_1", "category_id_2"], found.columns)]
    ).toPandas().set_index("user_id").sort_index()
    assert found.index.equals(exact.index)
    assert (found[exact < 10].fillna(0) == exact[exact < 10].fillna(0)).all().all()
    assert ((found - exact).abs() <= np.ceil(0.05 * exact)).all().all()
