"""Jobs that profile and test the features of the production training snapshot.

Each job takes ``(spark, data_dir)``, builds the training snapshot (money as
doubles), and returns the numbers behind one exploration chart or test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.models import transforms
from churnlens.models.transforms import ZScore
from churnlens.operators import profiling, sampling, stats
from churnlens.operators.snapshot import CHURN_LABEL, FEATURES, SNAPSHOT_COLUMNS
from churnlens.plans.snapshot_jobs import training_snapshot
from churnlens.session import work_path

# Columns of the notebook's pairwise scatter chart.
PAIRWISE_COLUMNS = ["nb_visits", "nb_purchase", "amount_purchase", "nb_products_seen", "nb__distinct_products", "amount_purchase_evaluation_period"]


def snapshot_for_profiling(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.numeric_snapshot(training_snapshot(spark, data_dir))


def _computed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same snapshot, stored first, for jobs that read it more than once."""
    path = work_path(spark, "profiled_snapshot", fresh=True)
    snapshot_for_profiling(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(_computed_once(spark, data_dir), SNAPSHOT_COLUMNS)


def distinct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every snapshot column, user ids and labels included; all null without rows."""
    long = profiling.unpivot(_computed_once(spark, data_dir), SNAPSHOT_COLUMNS)
    names = spark.createDataFrame([(c,) for c in SNAPSHOT_COLUMNS], "column_name string")
    found = profiling.exact_quantiles(long, "column_name", "value", profiling.QUARTILES)
    return names.join(found, "column_name", "left").fillna(0, ["count"])


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_describe_columns(snapshot_for_profiling(spark, data_dir), SNAPSHOT_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(snapshot_for_profiling(spark, data_dir), CHURN_LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_computed_once(spark, data_dir), SNAPSHOT_COLUMNS[1:])


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_correlated(_computed_once(spark, data_dir), FEATURES, CHURN_LABEL, 10)


def pairwise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = snapshot_for_profiling(spark, data_dir)
    keep = sampling.seeded_uniform(sampling.SAMPLE_SEED, "user_id") < F.lit(0.05)
    return profiling.pairwise_points(s, PAIRWISE_COLUMNS, CHURN_LABEL, keep)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(snapshot_for_profiling(spark, data_dir), FEATURES, 10)


def log_histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    s = snapshot_for_profiling(spark, data_dir).select(
        F.col(CHURN_LABEL).cast("int").alias("label"), F.log1p(F.col("nb_visits").cast("double")).alias("log_visits")
    )
    return profiling.histogram(s, ["log_visits"], 10, by="label").drop("feature")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(_computed_once(spark, data_dir), "nb_visits", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = snapshot_for_profiling(spark, data_dir)
    return profiling.box_stats(s, F.log1p(F.col("nb_visits").cast("double")), CHURN_LABEL)


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.welch_ttest(snapshot_for_profiling(spark, data_dir), FEATURES, CHURN_LABEL)


def pooled_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    s = snapshot_for_profiling(spark, data_dir).select(
        CHURN_LABEL, F.log1p(F.col("amount_purchase_total")).alias("log_amount_purchase_total")
    )
    return stats.pooled_ttest(s, ["log_amount_purchase_total"], CHURN_LABEL)


def insignificant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.insignificant(welch_ttest(spark, data_dir))


def log_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.log1p_features(snapshot_for_profiling(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_rows(training_snapshot(spark, data_dir))


def split_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot (money as doubles) with ``split`` = train or test."""
    return sampling.train_test_split(snapshot_for_profiling(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_snapshot(spark, data_dir).select("user_id", F.col(CHURN_LABEL).cast("int").alias("label"), "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_snapshot(spark, data_dir).where(F.col("split") == "train")
    folds = sampling.stratified_folds(train.select("user_id", F.col(CHURN_LABEL).cast("int").alias("label")), "label")
    return folds.select("user_id", "label", "fold")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.feature_matrix(snapshot_for_profiling(spark, data_dir))


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("raw_features", array_to_vector(transforms.feature_array()))


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of all users with ``split``, stored first, for jobs that read them more than once."""
    path = work_path(spark, "split_features", fresh=True)
    split_snapshot(spark, data_dir).select("user_id", "split", *FEATURES).write.parquet(path)
    return spark.read.parquet(path)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of all rows with means and population deviations fitted on train rows."""
    from pyspark.ml.functions import vector_to_array

    rows = _vectors(_split_features(spark, data_dir))
    model = ZScore(inputCol="raw_features", outputCol="features").fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select("user_id", "split", vector_to_array("features").alias("features"))


def yeo_johnson(spark: SparkSession, data_dir: str, features_path: str | None = None) -> DataFrame:
    """Per feature: fitted power (NULL if constant), and the train mean and deviation of the transform.

    The transformed and standardized features of all rows are stored under ``features_path``.
    """
    from pyspark.ml.functions import vector_to_array

    rows = _vectors(_split_features(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    power = transforms.YeoJohnson(inputCol="raw_features", outputCol="power_features").fit(train)
    scaler = ZScore(inputCol="power_features", outputCol="features").fit(power.transform(train))
    ready = scaler.transform(power.transform(rows)).select("user_id", "split", vector_to_array("features").alias("features"))
    ready.write.parquet(features_path or work_path(spark, "yeo_johnson_features", fresh=True))
    lams = power.getOrDefault(power.lambdas)
    means, stds = scaler.getOrDefault(scaler.means), scaler.getOrDefault(scaler.stds)
    out = [
        (f, None if lam != lam else float(lam), float(m), float(s))
        for f, lam, m, s in zip(FEATURES, lams, means, stds)
    ]
    return spark.createDataFrame(out, "feature string, lambda double, mean double, std double")

