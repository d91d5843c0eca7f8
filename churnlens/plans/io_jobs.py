"""Jobs that store and export: the ETL run, table reads, clustered layout and CSV exports.

Stored data goes under the shared checkpoint folder of the session
(``churnlens/...``); each job returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import sampling
from churnlens.plans import snapshot_jobs as sj
from churnlens.session import work_path
from churnlens.sources import tables, warehouse

DATABASE = "churn"


def run_etl(spark: SparkSession, data_dir: str, db: str = DATABASE, root: str | None = None) -> DataFrame:
    """Raw tables to typed tables and the stored 2014-11-01 training snapshot, read back."""
    return warehouse.run_etl(
        spark,
        tables.activity_log(spark, data_dir),
        tables.product_catalog(spark, data_dir),
        db,
        root or work_path(spark, "warehouse", db),
        sj.TRAINING_AS_OF,
        sj.TRAINING_PRE_MONTHS,
        sj.TRAINING_EVAL_MONTHS,
        sj.MIN_SPEND,
    )


def read_training_table(spark: SparkSession, data_dir: str, db: str = DATABASE) -> DataFrame:
    """The stored training snapshot, as the modelling step reads it from the table catalog."""
    run_etl(spark, data_dir, db)
    return warehouse.read_table(spark, db, "training_churn")


def write_clustered_events(spark: SparkSession, data_dir: str, db: str = DATABASE, buckets: int | None = None) -> DataFrame:
    """Typed events stored bucketed by user and sorted by time, read back; by default in as many buckets as their number asks for."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return warehouse.write_clustered_events(
        sj.typed_events(spark, data_dir), db, "clustered_events", work_path(spark, "warehouse", db),
        buckets or warehouse.bucket_count(tables.activity_log(spark, data_dir).count()),
    )


def export_prediction_data(spark: SparkSession, data_dir: str, prefix: str | None = None, single_file: bool = True) -> DataFrame:
    """The 2015-01-01 scoring snapshot exported as gzip CSV ``ChurnData_2015-01-01``, read back."""
    snap = sj.scoring_snapshot(spark, data_dir)
    path = warehouse.export_snapshot_csv(snap, prefix or work_path(spark, "exports"), sj.SCORING_AS_OF, single_file)
    return warehouse.read_snapshot_csv(spark, path, snap.schema)


def snapshot_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The training snapshot written as CSV with a header and read back with inferred types."""
    target = path or work_path(spark, "exports", "training_dataset", fresh=True)
    warehouse.write_dataset_csv(sj.training_snapshot(spark, data_dir), target)
    back = warehouse.read_dataset_csv(spark, target)
    return back.withColumn("user_id", F.col("user_id").cast("bigint"))


def shuffled_dataset_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Snapshot users in a seeded random order (position, user_id, h), also written as one CSV."""
    stored = work_path(spark, "exported_snapshot", fresh=True)
    sj.training_snapshot(spark, data_dir).write.parquet(stored)
    snap = spark.read.parquet(stored)
    order = sampling.shuffled_order(snap)
    target = path or work_path(spark, "exports", "shuffled_dataset", fresh=True)
    rows = order.join(snap, "user_id").orderBy("position")
    rows.coalesce(1).write.mode("overwrite").option("header", "true").csv(target)
    return order
