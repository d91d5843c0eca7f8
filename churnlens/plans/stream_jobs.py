"""Streaming jobs over a data folder: the raw tables are read as streams and processed to the end.

Each job starts a Structured Streaming query with its own checkpoint and
output folder under the shared checkpoint folder, runs it over everything
available, and returns the resulting table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans.snapshot_jobs import typed_catalog
from churnlens.session import work_path
from churnlens.sources import tables
from churnlens.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, fresh=True)
    return f"{base}/table", f"{base}/checkpoint"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, tables.ACTIVITY_LOG)
    return jobs.read_stream(spark, path, spark.read.parquet(path).schema)


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "clean_events")
    jobs.run_available(jobs.clean_events_stream(_log_stream(spark, data_dir), table, ckpt))
    return spark.read.parquet(table)


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "user_summary")
    jobs.run_available(jobs.user_summary_stream(_log_stream(spark, data_dir), typed_catalog(spark, data_dir), table, ckpt))
    return jobs.current_rows(spark.read.parquet(table), ["user_id"])


def stream_user_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "user_month_activity")
    jobs.run_available(jobs.user_month_activity_stream(_log_stream(spark, data_dir), table, ckpt))
    return jobs.current_rows(spark.read.parquet(table), ["user_id", "month_start"])


def stream_inactivity_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "last_events")
    jobs.run_available(jobs.last_event_stream(_log_stream(spark, data_dir), table, ckpt))
    return jobs.inactive_users(jobs.current_rows(spark.read.parquet(table), ["user_id"]), 3)


def stream_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "catalog_edits")
    path = tables.table_path(data_dir, tables.CATALOG_CHANGES)
    stream = jobs.read_stream(spark, path, spark.read.parquet(path).schema)
    jobs.run_available(jobs.catalog_edits_stream(stream, table, ckpt))
    return jobs.apply_edit_state(tables.product_catalog(spark, data_dir), jobs.current_rows(spark.read.parquet(table), ["product_id"]))
