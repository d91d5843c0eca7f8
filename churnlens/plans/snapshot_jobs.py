"""Jobs over a data folder that build cleaned tables, snapshots and feature blocks.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a DataFrame; no rows are collected. The dates are
the settings of the production run: the training snapshot ends on
2014-11-01 with four lookback and three evaluation months, and monthly
scoring uses three lookback months and one evaluation month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cleaning, cohorts, snapshot
from churnlens.sources import tables

# Settings of the production training run.
TRAINING_AS_OF = date(2014, 11, 1)
TRAINING_PRE_MONTHS = 4
TRAINING_EVAL_MONTHS = 3
MIN_SPEND = 35
# Settings of monthly scoring.
SCORING_AS_OF = date(2015, 1, 1)
SCORING_PRE_MONTHS = 3
SCORING_EVAL_MONTHS = 1
# Month-start evaluation ends tracked by the rolling jobs.
ROLLING_AS_OF = [snapshot.shift_months(date(2014, 4, 1), i) for i in range(10)]


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(tables.activity_log(spark, data_dir))


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(tables.product_catalog(spark, data_dir))


def training_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training snapshot of the production run (31 columns)."""
    return snapshot.training_churn(
        typed_events(spark, data_dir),
        typed_catalog(spark, data_dir),
        TRAINING_AS_OF,
        TRAINING_PRE_MONTHS,
        TRAINING_EVAL_MONTHS,
        MIN_SPEND,
    )


def scoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with monthly scoring settings, ending 2015-01-01."""
    return snapshot.training_churn(
        typed_events(spark, data_dir),
        typed_catalog(spark, data_dir),
        SCORING_AS_OF,
        SCORING_PRE_MONTHS,
        SCORING_EVAL_MONTHS,
        MIN_SPEND,
    )


def monthly_snapshots(spark: SparkSession, data_dir: str, as_of: list[date] | None = None) -> DataFrame:
    """One training snapshot per evaluation end in ``as_of``; by default each month start, April 2014 to January 2015."""
    return snapshot.rolling_snapshots(
        typed_events(spark, data_dir),
        typed_catalog(spark, data_dir),
        as_of or ROLLING_AS_OF,
        TRAINING_PRE_MONTHS,
        TRAINING_EVAL_MONTHS,
        MIN_SPEND,
    )


def monthly_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, churned users and churn rate per monthly evaluation end; every date appears."""
    snaps = monthly_snapshots(spark, data_dir)
    dates = spark.createDataFrame([(d,) for d in ROLLING_AS_OF], "as_of date")
    counts = snaps.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col(snapshot.CHURN_LABEL) == 1).alias("churned"),
        F.count_if(F.col("no_purchase_evaluation_period") == 1).alias("no_purchase"),
    )
    out = dates.join(counts, "as_of", "left").select(
        "as_of",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
        F.coalesce("no_purchase", F.lit(0)).cast("bigint").alias("no_purchase"),
    )
    return out.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("users").cast("double")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue of each sign-up month, month by month."""
    return cohorts.cohort_retention(typed_events(spark, data_dir), typed_catalog(spark, data_dir))


def churn_definition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rates for lookbacks and evaluation periods of one to six months, ending 2014-11-01."""
    lengths = list(range(1, 7))
    return cohorts.churn_definition_sweep(
        typed_events(spark, data_dir), typed_catalog(spark, data_dir), TRAINING_AS_OF, lengths, lengths, MIN_SPEND
    )


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.churned_users(
        typed_events(spark, data_dir), typed_catalog(spark, data_dir), TRAINING_AS_OF, TRAINING_PRE_MONTHS, TRAINING_EVAL_MONTHS, MIN_SPEND
    )


def _training_periods() -> snapshot.Periods:
    return snapshot.Periods.ending(TRAINING_AS_OF, TRAINING_PRE_MONTHS, TRAINING_EVAL_MONTHS)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lookback measures for every user active in the four months before the cutoff."""
    p = _training_periods()
    return snapshot.period_activity(typed_events(spark, data_dir), typed_catalog(spark, data_dir), p.lookback_start, p.cutoff)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten measures over the last month before the cutoff, suffixed ``_last_month``."""
    p = _training_periods()
    return snapshot.period_activity(
        typed_events(spark, data_dir), typed_catalog(spark, data_dir), p.trend_start, p.cutoff, snapshot.TREND_SUFFIX
    )


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _training_periods()
    return snapshot.lifetime_features(typed_events(spark, data_dir), typed_catalog(spark, data_dir), p.cutoff)


def evaluation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _training_periods()
    return snapshot.evaluation_activity(tables.activity_log(spark, data_dir), p.cutoff, p.as_of)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.user_summary(typed_events(spark, data_dir), typed_catalog(spark, data_dir))


def average_activity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.average_activity_breaks(tables.activity_log(spark, data_dir))


def activity_breaks_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean break between active days on the generic event stream (``user_id``, ``ts``)."""
    return snapshot.average_activity_breaks(tables.shared_events(spark, data_dir), "user_id", "ts")


def approx_distinct_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _training_periods()
    return snapshot.approx_distinct_seen(typed_events(spark, data_dir), typed_catalog(spark, data_dir), p.lookback_start, p.cutoff)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_catalog(spark, data_dir)


def events_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.assign_event_ids(typed_events(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_dimension(tables.activity_log(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest typed events, ordered by time and then every other column."""
    order = ["event_timestamp", "user_id", "event_type", "product_id", "seller_id"]
    return cleaning.preview(typed_events(spark, data_dir), order, 5)
