"""Jobs that train, evaluate, tune, store and apply the churn models.

Every job starts from the production training snapshot, holds out the
users whose seeded hash is below 0.2 as the test set, and trains on the
rest. Fitted models stay on the cluster; only coefficients, trees and
metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.models import adaboost, classifiers, evaluation, forest, neighbours, transforms
from churnlens.models.boosted_trees import Boosting, fit_boosted
from churnlens.models.churn_model import ChurnModel, learn_models, load_model
from churnlens.models.purchase_forecast import damped_features, fit_purchases
from churnlens.models.transforms import ZScore
from churnlens.operators import sampling
from churnlens.operators.snapshot import CHURN_LABEL
from churnlens.plans import profiling_jobs
from churnlens.plans.snapshot_jobs import MIN_SPEND, ROLLING_AS_OF, TRAINING_AS_OF, TRAINING_EVAL_MONTHS, TRAINING_PRE_MONTHS, monthly_snapshots
from churnlens.session import work_path

#: Train and test rows, as ``split_rows`` returns them.
Rows = tuple[DataFrame, DataFrame]

PURCHASE_COUNT = "amount_purchase_evaluation_period"
DEFAULT_NEIGHBOURS = 24
DEFAULT_TREES = 100
MODEL_FILES = 8
RECENCY_RULE_DAYS = 30


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the snapshot with ``label`` and ``x`` (the feature array).

    Models read their rows many times, so these are stored once in the shared
    folder, dealt and sorted by user. Seeded models thus always see the same layout.
    """
    rows = profiling_jobs.split_snapshot(spark, data_dir).select(
        "*", F.col(CHURN_LABEL).cast("double").alias("label"), transforms.feature_array().alias("x")
    )
    path = work_path(spark, "model_rows", fresh=True)
    rows.repartition(MODEL_FILES, "user_id").sortWithinPartitions("user_id").write.parquet(path)
    rows = spark.read.parquet(path)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_logistic(train: DataFrame) -> ChurnModel:
    """The production model: L1 penalty, C = 1, standardized features, at its exact optimum."""
    settings = {"as_of": TRAINING_AS_OF, "pre_months": TRAINING_PRE_MONTHS, "eval_months": TRAINING_EVAL_MONTHS, "min_spend": MIN_SPEND, "rows": "train"}
    return next(iter(learn_models(train.withColumn("model", F.lit("production")), "model", settings).values()))


def logistic_regression(spark: SparkSession, data_dir: str, rows: Rows | None = None) -> DataFrame:
    """L1 logistic regression, C = 1, standardized features; held-out users scored."""
    train, test = rows or split_rows(spark, data_dir)
    return fit_logistic(train).score(test, "user_id", F.col("label").cast("int").alias("label"))


def logistic_yeo_johnson(spark: SparkSession, data_dir: str, rows: Rows | None = None) -> DataFrame:
    """The same model on features brought near a normal distribution before they are standardized."""
    from churnlens.models import logistic_newton, tuning

    train, test = rows or split_rows(spark, data_dir)
    scaled = tuning.scaled_rows(train.union(test), train, "yeo_johnson").select("user_id", "split", "label", "x")
    path = work_path(spark, "scaled_rows", fresh=True)
    scaled.write.parquet(path)
    ready = spark.read.parquet(path)
    weights = logistic_newton.fit_together(ready.where("split = 'train'"), [("l1", 1.0)])[0]
    w = F.array(*[F.lit(float(v)) for v in weights[:-1]])
    odds = F.aggregate(F.zip_with("x", w, lambda a, b: a * b), F.lit(float(weights[-1])), lambda total, part: total + part)
    scored = ready.where("split = 'test'").select("user_id", F.col("label").cast("int").alias("label"), (1 / (1 + F.exp(-odds))).alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def random_forest(spark: SparkSession, data_dir: str, rows: Rows | None = None) -> DataFrame:
    """A forest of 100 fully grown trees; held-out users scored by the mean vote."""
    train, test = rows or split_rows(spark, data_dir)
    votes = forest.forest_votes(train.union(test).withColumn("held_out", F.col("split") == "test"), [DEFAULT_TREES])
    p = F.col("votes")[0]
    return votes.select("user_id", "label", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's importance per feature, ranked (ties by name)."""
    train, _ = split_rows(spark, data_dir)
    pairs = zip(classifiers.FEATURES, forest.feature_importance(train, DEFAULT_TREES, len(classifiers.FEATURES)))
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)], "rank int, feature string, importance double")


def gradient_boosting(spark: SparkSession, data_dir: str, rows: Rows | None = None) -> DataFrame:
    """Boosted trees with depth 3, rate 0.1, feature share 0.8 and 100 rounds; held-out users scored."""
    train, test = rows or split_rows(spark, data_dir)
    settings = Boosting(depth=3, rate=0.1, feature_share=0.8, rounds=100)
    return fit_boosted(train.withColumn("fold", F.lit(0)), [(settings, -1)])[0][0].score(test)


def forecast_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases that each paying user is expected to make in the evaluation period, beside those made.

    Learned from the train users alone, whose forecasts add up to their purchases.
    """
    train, test = split_rows(spark, data_dir)
    counts = [df.withColumns({"x": damped_features(classifiers.FEATURES), "label": F.col(PURCHASE_COUNT).cast("double")}) for df in (train, test)]
    model = fit_purchases(counts[0])
    return counts[0].union(counts[1]).select(
        "user_id", "split", F.col(PURCHASE_COUNT).alias("purchases"), model.expected(F.col("x")).alias("expected_purchases")
    )


def adaboost_classify(spark: SparkSession, data_dir: str, rows: Rows | None = None) -> DataFrame:
    """Discrete AdaBoost, 50 rounds, learning rate 1."""
    train, test = rows or split_rows(spark, data_dir)
    model = adaboost.fit_adaboost(train, rounds=50, rate=1.0)
    return model.score(test)


def _standardized_pair(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    scaler = ZScore(inputCol="v", outputCol="z").fit(train.withColumn("v", array_to_vector("x")))

    def apply(df: DataFrame) -> DataFrame:
        return scaler.transform(df.withColumn("v", array_to_vector("x"))).select("user_id", "label", vector_to_array("z").alias("x"))

    return apply(train), apply(test)


def knn_classify(spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS, rows: Rows | None = None) -> DataFrame:
    """Exact 24-nearest-neighbour vote on standardized features."""
    train, test = _standardized_pair(*(rows or split_rows(spark, data_dir)))
    neigh = neighbours.nearest_labels(test.select("user_id", "x"), train, k)
    return _with_labels(test, neighbours.vote(neigh, k))


def _with_labels(test: DataFrame, votes: DataFrame) -> DataFrame:
    truth = test.select(F.col("user_id").alias("_uid"), F.col("label").cast("int").alias("label"))
    return truth.join(votes, F.col("_uid") == F.col("user_id")).select("user_id", "label", "probability", "prediction")


def approx_knn_classify(spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOURS, index_path: str | None = None) -> DataFrame:
    """24-nearest-neighbour vote from a stored index, which skips most users of a large set."""
    train, test = _standardized_pair(*split_rows(spark, data_dir))
    folder = index_path or work_path(spark, "models", "neighbour_index", fresh=True)
    neighbours.build_index(train, folder)
    neigh = neighbours.search_index(spark, folder, test, k)
    return _with_labels(test, neighbours.vote(neigh, k))


def recency_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for held-out users idle for more than 30 days before the cutoff."""
    _, test = split_rows(spark, data_dir)
    return test.select(
        "user_id", F.col("label").cast("int").alias("label"), (F.col("nb_days_last_activity") > RECENCY_RULE_DAYS).cast("int").alias("prediction")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(recency_rule(spark, data_dir)).select(*[F.col(c).cast("bigint") for c in evaluation.COUNTS])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(confusion_matrix(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and metrics of all six model families on the same held-out users; the snapshot is built once."""
    rows = split_rows(spark, data_dir)
    scored = {
        "logistic": logistic_regression(spark, data_dir, rows=rows),
        "logistic_yeo_johnson": logistic_yeo_johnson(spark, data_dir, rows=rows),
        "random_forest": random_forest(spark, data_dir, rows=rows),
        "adaboost": adaboost_classify(spark, data_dir, rows=rows),
        "gradient_boosting": gradient_boosting(spark, data_dir, rows=rows),
        "knn": knn_classify(spark, data_dir, rows=rows),
    }
    stacked = None
    for name, df in scored.items():
        part = df.select(F.lit(name).alias("model"), "label", "prediction")
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = evaluation.confusion_matrix(stacked, by=["model"])
    return evaluation.classification_metrics(
        counts.select("model", *[F.col(c).cast("bigint") for c in evaluation.COUNTS]), keep=["model", *evaluation.COUNTS]
    )


def persist_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the production model, save it with its settings, load it in a new session and score both ways."""
    train, test = split_rows(spark, data_dir)
    model, target = fit_logistic(train), path or work_path(spark, "models", "logistic", fresh=True)
    model.save(spark, target)
    loaded = load_model(spark.newSession(), target, as_of=TRAINING_AS_OF, pre_months=TRAINING_PRE_MONTHS, eval_months=TRAINING_EVAL_MONTHS, min_spend=MIN_SPEND)
    saved = test.select("*", model.probability().alias("probability_saved"))
    return loaded.score(saved, "user_id", "probability_saved").withColumnsRenamed({"probability": "probability_loaded", "prediction": "prediction_loaded"})


def rolling_predictions(
    spark: SparkSession, data_dir: str, table_path: str | None = None, model_path: str | None = None, as_of: list[date] | None = None
) -> DataFrame:
    """Score monthly snapshots with the stored logistic model into a table partitioned by ``as_of``.

    All months are scored unless ``as_of`` names some. With the ``table_path``
    of an earlier run, only the months scored now are replaced.
    """
    months = as_of or ROLLING_AS_OF
    return _store_predictions(spark, _months_and_training(spark, data_dir, months), months, table_path, model_path)


def _months_and_training(spark: SparkSession, data_dir: str, months: list[date]) -> DataFrame:
    """The stored snapshots of ``months`` and of the month that the production model learns from, all built in one pass over the events."""
    path = work_path(spark, "monthly_snapshots", fresh=True)
    monthly_snapshots(spark, data_dir, sorted({*months, TRAINING_AS_OF})).write.parquet(path)
    return spark.read.parquet(path)


def _store_predictions(spark: SparkSession, snapshots: DataFrame, months: list[date], table_path: str | None = None, model_path: str | None = None) -> DataFrame:
    learned_on = snapshots.where(F.col("as_of") == F.lit(TRAINING_AS_OF)).drop("as_of")
    store = model_path or work_path(spark, "models", "logistic", fresh=True)
    fit_logistic(sampling.train_test_split(learned_on).where("split = 'train'")).save(spark, store)
    preds = load_model(spark, store).score(snapshots.where(F.col("as_of").isin(months)), "as_of", "user_id")
    target = table_path or work_path(spark, "tables", "churn_predictions", fresh=True)
    (
        preds.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(target)
    )
    return spark.read.parquet(target).select(F.col("as_of").cast("date"), "user_id", "probability", "prediction")


def rolling_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monthly predictions against the observed labels, month by month; the snapshots are built once and stored."""
    snapshots = _months_and_training(spark, data_dir, ROLLING_AS_OF)
    preds = _store_predictions(spark, snapshots, ROLLING_AS_OF)
    truth = snapshots.select("as_of", "user_id", F.col(CHURN_LABEL).cast("int").alias("label"))
    joined = truth.join(preds, ["as_of", "user_id"])
    counts = evaluation.confusion_matrix(joined, by=["as_of"]).withColumn("users", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    dates = spark.createDataFrame([(d,) for d in ROLLING_AS_OF], "as_of date")
    filled = dates.join(counts, "as_of", "left").select(
        "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["users", *evaluation.COUNTS]]
    )
    return evaluation.classification_metrics(filled, keep=["as_of", "users", *evaluation.COUNTS])


# ---------------------------------------------------------------------------
# Tuning over the published grids with five stratified folds.

LOGISTIC_C = [0.1, 1.0, 10.0, 100.0, 1000.0]
FOREST_TREES = [100, 300, 500, 1000, 1500]
NEIGHBOUR_COUNTS = list(range(1, 51))
ADABOOST_GRID = [(r, lr) for r in (10, 25, 50, 100) for lr in (1.0, 0.9, 0.8, 0.7)]
BOOSTING_GRID = [Boosting(d, lr, 0.8, n) for d in (1, 3, 5, 9) for lr in (0.1, 0.3, 0.5) for n in (100, 200, 500, 1000)]


def folded_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with ``fold`` in 0..4, stratified by the churn label."""
    train, _ = split_rows(spark, data_dir)
    return sampling.stratified_folds(train, "label")


def logistic_grid_search(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Mean fold accuracy of the 30 logistic candidates; one best per scaling.

    Each best candidate is refitted on all train rows, and its weights on the
    scaled features are stored under ``weights_path``.
    """
    from churnlens.models import logistic_newton, tuning

    path = work_path(spark, "folds", fresh=True)
    folded_train(spark, data_dir).write.parquet(path)
    rows = spark.read.parquet(path)
    out, weights = [], []
    for scaling in classifiers.SCALINGS:
        cands = [(p, c) for p in classifiers.PENALTIES for c in LOGISTIC_C]
        res = tuning.cross_validate_logistic(rows, scaling, cands)
        flags = tuning.best_flags(res, lambda cand: (cand[1], cand[0]))
        out += [(scaling, penalty, float(c), acc, best) for ((penalty, c), acc), best in zip(res, flags)]
        chosen = cands[flags.index(True)]
        fitted = logistic_newton.fit_together(tuning.scaled_rows(rows, rows, scaling), [chosen])[0]
        weights += [(scaling, name, float(w)) for name, w in zip([*classifiers.FEATURES, "intercept"], fitted)]
    store = weights_path or work_path(spark, "models", "logistic_grid", fresh=True)
    spark.createDataFrame(weights, "scaling string, feature string, weight double").write.mode("overwrite").parquet(store)
    return spark.createDataFrame(out, "scaling string, penalty string, c double, mean_accuracy double, best boolean")


def adaboost_grid_search(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Mean fold accuracy of AdaBoost for each number of rounds and learning rate.

    The first rounds of a long fit are the fit with fewer rounds, so each rate
    is fitted once per fold, and all fits share their passes over the rows. The
    best candidate is refitted on all train rows and stored under ``model_path``.
    """
    from churnlens.models import tuning

    path = work_path(spark, "folds", fresh=True)
    folded_train(spark, data_dir).select("x", "label", "fold").write.parquet(path)
    rows = spark.read.parquet(path)
    rounds, rates = sorted({r for r, _ in ADABOOST_GRID}), sorted({rate for _, rate in ADABOOST_GRID})
    fits = [(rate, fold) for rate in rates for fold in range(5)]
    models = adaboost.fit_many(rows, fits, max(rounds))
    found = adaboost.held_out_accuracies(rows, models, [fold for _, fold in fits], rounds)
    mean = {(n, rate): float(np.mean([found[i][j] for i, (own, _) in enumerate(fits) if own == rate])) for rate in rates for j, n in enumerate(rounds)}
    res = [(candidate, mean[candidate]) for candidate in ADABOOST_GRID]
    flags = tuning.best_flags(res, lambda c: (-c[1], c[0]))
    best = adaboost.fit_adaboost(rows, *ADABOOST_GRID[flags.index(True)])
    stumps = [(i, s.feature, s.threshold, s.churn_above, s.alpha) for i, s in enumerate(best.stumps)]
    store = model_path or work_path(spark, "models", "adaboost_grid", fresh=True)
    spark.createDataFrame(stumps, "round int, feature int, threshold double, churn_above boolean, alpha double").write.parquet(store)
    return spark.createDataFrame([(*c, a, f) for (c, a), f in zip(res, flags)], "rounds int, learning_rate double, mean_accuracy double, best boolean")


def gradient_boosting_grid_search(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Mean fold accuracy of boosted trees for each depth, learning rate and number of rounds.

    Each depth and rate is fitted once per fold, with the most rounds; its first
    rounds stand for the smaller numbers. The best candidate is refitted on all
    train rows and stored under ``model_path``.
    """
    from churnlens.models import tuning

    path = work_path(spark, "folds", fresh=True)
    folded_train(spark, data_dir).select("user_id", "x", "label", "fold").write.parquet(path)
    rows, rounds = spark.read.parquet(path), sorted({b.rounds for b in BOOSTING_GRID})
    long = [b for b in BOOSTING_GRID if b.rounds == max(rounds)]
    found = fit_boosted(rows, [(b, fold) for b in long for fold in range(5)], rounds)
    mean = {replace(b, rounds=n): float(np.mean([found[5 * i + fold][1][j] for fold in range(5)])) for i, b in enumerate(long) for j, n in enumerate(rounds)}
    res = [(b, mean[b]) for b in BOOSTING_GRID]
    flags = tuning.best_flags(res, lambda b: (b.rate, b.depth, b.rounds))
    fit_boosted(rows, [(BOOSTING_GRID[flags.index(True)], -1)])[0][0].save(spark, model_path or work_path(spark, "models", "boosting_grid", fresh=True))
    return spark.createDataFrame([(b.depth, b.rate, b.rounds, a, f) for (b, a), f in zip(res, flags)], "depth int, learning_rate double, rounds int, mean_accuracy double, best boolean")


def random_forest_grid_search(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Mean fold accuracy per forest size; the best (ties to fewer trees) is refitted and stored under ``model_path``.

    The first trees of the largest forest are the smaller forests, so one forest is grown per fold.
    """
    from churnlens.models import tuning

    path = work_path(spark, "folds", fresh=True)
    folded_train(spark, data_dir).select("user_id", "x", "label", "fold").write.parquet(path)
    rows = spark.read.parquet(path)
    right = [F.avg(((F.col("votes")[i] > 0.5) == (F.col("label") == 1)).cast("double")) for i in range(len(FOREST_TREES))]
    found = [forest.forest_votes(rows.withColumn("held_out", F.col("fold") == fold), FOREST_TREES).agg(F.array(*right)).first()[0] for fold in range(5)]
    res = [(trees, float(np.mean([of_fold[i] for of_fold in found]))) for i, trees in enumerate(FOREST_TREES)]
    flags = tuning.best_flags(res, lambda trees: (trees,))
    best_trees = FOREST_TREES[flags.index(True)]
    forest.forest_trees(rows, best_trees).write.parquet(model_path or work_path(spark, "models", "forest_grid", fresh=True))
    return spark.createDataFrame([(t, a, f) for (t, a), f in zip(res, flags)], "trees int, mean_accuracy double, best boolean")


def grid_search(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Mean fold accuracy of the neighbour vote for k = 1..50, ties to the smaller k.

    A neighbour model is its scaled rows and k; that of the best k, with the
    scaling learned from all train rows, is stored under ``model_path``.
    """
    from churnlens.models import tuning

    rows = folded_train(spark, data_dir).select("user_id", "x", F.col("label").cast("int").alias("label"), "fold")
    res = tuning.knn_grid(rows, NEIGHBOUR_COUNTS)
    flags = tuning.best_flags(res, lambda k: (k,))
    scaled, _ = _standardized_pair(rows, rows)
    scaled.withColumn("k", F.lit(NEIGHBOUR_COUNTS[flags.index(True)])).write.parquet(model_path or work_path(spark, "models", "neighbours_grid", fresh=True))
    return spark.createDataFrame([(k, a, f) for (k, a), f in zip(res, flags)], "k int, mean_accuracy double, best boolean")
