"""Monthly scoring in production, and a backtest of it.

A month is predicted by a model that learned only from outcomes known before
that month began.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.models import evaluation
from churnlens.models.churn_model import learn_models, load_model
from churnlens.operators import cleaning, drift, snapshot
from churnlens.operators.snapshot import CHURN_LABEL, shift_months
from churnlens.plans import snapshot_jobs as sj
from churnlens.session import work_path
from churnlens.sources.growing import GrowingTables

#: The end of the month after the last observed one.
NEXT_MONTH_END = date(2015, 2, 1)
#: Months of the backtest, by their evaluation end.
BACKTEST_AS_OF = [shift_months(date(2014, 7, 1), i) for i in range(7)]
PREDICTIONS = "churn_predictions"


def _stored_snapshots(spark: SparkSession, events: DataFrame, catalog: DataFrame, as_of: list[date], pre_months: int, eval_months: int) -> DataFrame:
    path = work_path(spark, "monthly_snapshots", fresh=True)
    snapshot.rolling_snapshots(events, catalog, as_of, pre_months, eval_months, sj.MIN_SPEND).write.parquet(path)
    return spark.read.parquet(path)


def score_month(store: GrowingTables, events: DataFrame, catalog: DataFrame, as_of: date, model_path: str) -> DataFrame:
    """Predict who goes quiet in the month that ends at ``as_of``, and put the predictions into ``store``.

    The model learns from the month before, is saved at ``model_path`` with its
    settings, and scores the paying users of the three months before the
    predicted one. Only this month's earlier predictions are replaced.
    """
    spark, learned_on = store.spark, shift_months(as_of, -1)
    rows = _stored_snapshots(spark, events, catalog, [learned_on, as_of], sj.SCORING_PRE_MONTHS, sj.SCORING_EVAL_MONTHS)
    settings = {"pre_months": sj.SCORING_PRE_MONTHS, "eval_months": sj.SCORING_EVAL_MONTHS, "min_spend": sj.MIN_SPEND}
    models = learn_models(rows.where(F.col("as_of") == F.lit(learned_on)), "as_of", settings)
    if learned_on not in models:
        raise ValueError(f"no paying user to learn from in the snapshot ending {learned_on}")
    models[learned_on].save(spark, model_path)
    model = load_model(spark, model_path, as_of=learned_on, **settings)
    scored = model.score(rows.where(F.col("as_of") == F.lit(as_of)), "as_of", "user_id")
    store.change([], [store.write(f"{PREDICTIONS}/{as_of}", scored)])
    return store.read(f"{PREDICTIONS}/{as_of}")


def predict_next_month(spark: SparkSession, data_dir: str, as_of: date = NEXT_MONTH_END, folder: str | None = None) -> DataFrame:
    """Churn probability of each current paying user in the month that ends at ``as_of``.

    With the ``folder`` of an earlier run, its predictions of other months stay.
    """
    root = folder or work_path(spark, "scoring", fresh=True)
    store = GrowingTables(spark, root)
    return score_month(store, sj.typed_events(spark, data_dir), sj.typed_catalog(spark, data_dir), as_of, f"{root}/models/{as_of}/{store.version()}")


def backtest_predictions(events: DataFrame, catalog: DataFrame, as_of: list[date], pre_months: int, eval_months: int) -> DataFrame:
    """``as_of``, ``trained_on``, ``user_id``, ``label`` and ``prediction`` for each user of each month's snapshot.

    The model of a month learns from the newest snapshot whose outcomes were
    complete when that month's evaluation period began. Months for which either
    snapshot is empty are left out. All models are fitted in the same passes.
    """
    spark = events.sparkSession
    earlier = {d: shift_months(d, -eval_months) for d in as_of}
    rows = _stored_snapshots(spark, events, catalog, sorted({*earlier, *earlier.values()}), pre_months, eval_months)
    models = learn_models(rows.where(F.col("as_of").isin(list(earlier.values()))), "as_of", {"pre_months": pre_months, "eval_months": eval_months})
    usable = {d: models[t] for d, t in earlier.items() if t in models}
    table = spark.createDataFrame(
        [(d, earlier[d], m.weights, m.intercept, m.only_label) for d, m in usable.items()],
        "as_of date, trained_on date, weights array<double>, intercept double, only_label int",
    )
    x = F.array(*[F.col(c).cast("double") for c in snapshot.FEATURES])
    score = F.aggregate(F.zip_with(x, "weights", lambda a, b: a * b), F.col("intercept"), lambda total, part: total + part)
    predicted = F.coalesce("only_label", (score > 0).cast("int"))  # above 0 exactly when the probability is above one half
    return rows.join(F.broadcast(table), "as_of").select("as_of", "trained_on", "user_id", F.col(CHURN_LABEL).alias("label"), predicted.alias("prediction"))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month from July 2014 on would have been predicted at the time."""
    scored = backtest_predictions(
        sj.typed_events(spark, data_dir), sj.typed_catalog(spark, data_dir), BACKTEST_AS_OF, sj.TRAINING_PRE_MONTHS, sj.TRAINING_EVAL_MONTHS
    )
    counts = evaluation.confusion_matrix(scored, by=["as_of", "trained_on"]).withColumn("users", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    return evaluation.classification_metrics(counts, keep=["as_of", "trained_on", "users", *evaluation.COUNTS])


def churn_risk_groups(spark: SparkSession, data_dir: str, as_of: date = sj.TRAINING_AS_OF, groups: int = 10) -> DataFrame:
    """Whom to contact first: paying users in ``groups`` of falling churn risk, and what each would have reached.

    ``captured_churners`` and ``captured_spend`` are the shares of all churned
    users, and of their lookback spend, in a group and all riskier ones.
    """
    trained_on = shift_months(as_of, -sj.TRAINING_EVAL_MONTHS)
    rows = _stored_snapshots(
        spark, sj.typed_events(spark, data_dir), sj.typed_catalog(spark, data_dir), [trained_on, as_of], sj.TRAINING_PRE_MONTHS, sj.TRAINING_EVAL_MONTHS
    )
    models = learn_models(rows.where(F.col("as_of") == F.lit(trained_on)), "as_of", {})
    if trained_on not in models:
        raise ValueError(f"no paying user to learn from in the snapshot ending {trained_on}")
    scored = models[trained_on].score(rows.where(F.col("as_of") == F.lit(as_of)), "user_id", CHURN_LABEL, "amount_purchase")
    return risk_groups(scored, groups)


def risk_groups(scored: DataFrame, groups: int) -> DataFrame:
    """Users ranked by ``probability``, ties by id, in ``groups`` of equal size; sorted over all tasks, without a window over all users."""
    ranked = cleaning.assign_event_ids(scored.orderBy(F.desc("probability"), "user_id").checkpoint(), 1).withColumnRenamed("event_id", "rank")
    group = F.ceil(F.lit(groups) * F.col("rank") / F.lit(scored.count())).cast("int")
    churned = F.col(CHURN_LABEL) == 1
    found = ranked.groupBy(group.alias("risk_group")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(churned).alias("churned"),
        F.coalesce(F.sum(F.when(churned, F.col("amount_purchase"))), F.lit(0)).alias("_spend"),
    )
    # One row per group from here on.
    upto, whole = Window.orderBy("risk_group"), Window.partitionBy()

    def captured(column: str) -> Column:
        return F.try_divide(F.sum(column).over(upto).cast("double"), F.sum(column).over(whole).cast("double"))

    return found.select(
        "risk_group", "users", "mean_probability", "churned", (F.col("churned") / F.col("users")).alias("churn_rate"),
        captured("churned").alias("captured_churners"), captured("_spend").alias("captured_spend"),
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the monthly snapshots has moved from the snapshot that the production model learned from."""
    rows = _stored_snapshots(
        spark, sj.typed_events(spark, data_dir), sj.typed_catalog(spark, data_dir), sj.ROLLING_AS_OF, sj.TRAINING_PRE_MONTHS, sj.TRAINING_EVAL_MONTHS
    )
    return drift.feature_drift(rows, snapshot.FEATURES, sj.ROLLING_AS_OF, sj.TRAINING_AS_OF)
