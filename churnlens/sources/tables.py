"""Read the raw input tables from a folder of Parquet files.

Each raw table is one Parquet dataset named ``<folder>/<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it, so a job that needs four columns of the log reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG = "activity_log"
PRODUCT_CATALOG = "product_catalog"
CATALOG_CHANGES = "catalog_changes"
LOG_FILES = "log_files"
EVENTS = "events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LOG)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_CHANGES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_FILES)


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic event stream (``event_id, ts, user_id, event_type, value, props``)."""
    return read_table(spark, data_dir, EVENTS)
