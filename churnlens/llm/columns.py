"""Helpers for operators that pass all columns through and join small tables to large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_plain_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns numbered, and the new name of each."""
    plain = [f"_column_{i}" for i in range(len(df.columns))]
    return df.toDF(*plain), dict(zip(df.columns, plain))


def schema_with(df: DataFrame, added: str, left_out: int = 0) -> StructType:
    """The schema of ``df`` without its last ``left_out`` columns, and with those of the DDL string ``added``."""
    fields = df.schema.fields
    return StructType(fields[: len(fields) - left_out] + StructType.fromDDL(added).fields)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back, which cuts their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 300_000) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has few; else Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= most_rows else table
