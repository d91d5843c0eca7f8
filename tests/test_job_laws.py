"""Laws of jobs whose exact values are open: searches, forests, stored tables and exports, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlens.operators.snapshot import CHURN_LABEL, FEATURES
from churnlens.plans import io_jobs, model_jobs, profiling_jobs, snapshot_jobs
from churnlens.sources import tables


@pytest.fixture(scope="module")
def split(spark, small_dir):
    train, test = model_jobs.split_rows(spark, small_dir)
    return train.toPandas(), test.toPandas()


def test_forest_and_importance(spark, small_dir, split):
    scored = model_jobs.random_forest(spark, small_dir).toPandas()
    assert sorted(scored["user_id"]) == sorted(split[1]["user_id"])
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1)).all()
    ranked = model_jobs.feature_importance(spark, small_dir).toPandas().sort_values("rank")
    assert set(ranked["feature"]) == set(FEATURES) and ranked["importance"].sum() == pytest.approx(1)
    assert ranked["importance"].is_monotonic_decreasing and ranked["rank"].tolist() == list(range(1, 28))


def test_approximate_neighbours_agree_with_exact_ones(spark, small_dir):
    exact, found = (job(spark, small_dir).toPandas().set_index("user_id").sort_index() for job in (model_jobs.knn_classify, model_jobs.approx_knn_classify))
    assert exact.index.equals(found.index) and (exact["prediction"] == found["prediction"]).mean() >= 0.95


def test_model_comparison_counts_every_test_user(spark, small_dir, split):
    found = model_jobs.compare_models(spark, small_dir).toPandas().set_index("model")
    assert set(found.index) == {"logistic", "logistic_yeo_johnson", "random_forest", "adaboost", "gradient_boosting", "knn"}
    assert set(found[["tn", "fp", "fn", "tp"]].sum(axis=1)) == {len(split[1])}
    assert set(found["fn"] + found["tp"]) == {int(split[1]["label"].sum())}
    assert ((found["tn"] + found["tp"]) / len(split[1])).values == pytest.approx(found["accuracy"].values)


@pytest.mark.parametrize(
    ("job", "grid", "small", "order"),
    [
        ("random_forest_grid_search", "FOREST_TREES", [5, 10], ["trees"]),
        ("grid_search", "NEIGHBOUR_COUNTS", [1, 3, 5], ["k"]),
        ("adaboost_grid_search", "ADABOOST_GRID", [(2, 1.0), (2, 0.7), (4, 1.0), (4, 0.7)], ["-learning_rate", "rounds"]),
        ("logistic_grid_search", "LOGISTIC_C", [0.1, 1.0], ["c", "penalty"]),
    ],
)
def test_searches_mark_the_best_candidate(spark, small_dir, monkeypatch, job, grid, small, order):
    monkeypatch.setattr(model_jobs, grid, small)
    found = getattr(model_jobs, job)(spark, small_dir)
    best = found.where("best").collect()
    own = found.where(F.col("scaling") == best[0]["scaling"]) if "scaling" in found.columns else found
    keys = [F.desc(c[1:]) if c[0] == "-" else F.asc(c) for c in order]
    assert own.orderBy(F.desc("mean_accuracy"), *keys).first() == best[0]
    assert found.where("mean_accuracy BETWEEN 0 AND 1").count() == found.count() == (12 if "scaling" in found.columns else len(small))
    assert len(best) == (3 if "scaling" in found.columns else 1)


def test_monthly_evaluation_matches_the_churn_rates(spark, small_dir):
    found = {r["as_of"]: r for r in model_jobs.rolling_evaluation(spark, small_dir).collect()}
    for month in snapshot_jobs.monthly_churn_rates(spark, small_dir).collect():
        row = found[month["as_of"]]
        assert row["users"] == month["users"] == row["tn"] + row["fp"] + row["fn"] + row["tp"]
        assert row["fn"] + row["tp"] == month["churned"]


def test_stored_and_exported_snapshots_are_the_snapshot(spark, small_dir):
    expected = snapshot_jobs.training_snapshot(spark, small_dir)
    stored = io_jobs.read_training_table(spark, small_dir, "law_churn")
    assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()
    back = io_jobs.snapshot_csv_roundtrip(spark, small_dir)
    assert back.columns == expected.columns
    same = expected.select(*[F.col(c).cast("double") for c in expected.columns])
    assert back.select(*[F.col(c).cast("double") for c in back.columns]).exceptAll(same).isEmpty()
    events = io_jobs.write_clustered_events(spark, small_dir, "law_churn")
    typed = snapshot_jobs.typed_events(spark, small_dir)
    assert events.exceptAll(typed).isEmpty() and events.count() == typed.count()


def test_profiles_agree_with_each_other(spark, small_dir):
    exact = profiling_jobs.describe_columns(spark, small_dir).toPandas().set_index("column_name")
    quick = profiling_jobs.approx_describe_columns(spark, small_dir).toPandas().set_index("column_name")
    assert quick["mean"].to_dict() == pytest.approx(exact["mean"].to_dict()) and quick["count"].to_dict() == exact["count"].to_dict()
    tested = profiling_jobs.welch_ttest(spark, small_dir).toPandas()
    kept = profiling_jobs.insignificant_features(spark, small_dir).toPandas()
    name = kept.columns[0]
    assert set(kept[name]) == set(tested[~(tested["pvalue"] <= 0.05)][name]) or set(kept[name]) == set(tested[tested["pvalue"] > 0.05][name])
    assert CHURN_LABEL not in set(kept[name])


@pytest.mark.parametrize("job", [profiling_jobs.standardize, profiling_jobs.density_curve, io_jobs.shuffled_dataset_export, model_jobs.rolling_evaluation, model_jobs.rolling_predictions, model_jobs.compare_models])
def test_jobs_build_their_snapshots_once(spark, small_dir, job, monkeypatch):
    built, read = [], tables.activity_log
    monkeypatch.setattr(tables, "activity_log", lambda *a: built.append(a) or read(*a))
    found = job(spark, small_dir)
    assert not [f for f in found.inputFiles() if "activity_log" in f]
    assert len(built) == 1


@pytest.mark.parametrize("job", [snapshot_jobs.lifetime_features, snapshot_jobs.cohort_retention, snapshot_jobs.churn_definition_sweep])
def test_events_are_dealt_out_by_user_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
