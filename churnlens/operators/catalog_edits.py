"""Keyed table maintenance: newest row per key, delete-by-key and upserts.

These patterns keep the product catalog current from batches of proposed
edits. Every operator is a join or an aggregation, never a window over a
whole key: "newest row per key" is a ``max`` over a struct that leads with
the timestamp, which Spark aggregates map-side, so a key that holds a third
of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVED = "approved"


def latest_per_key(df: DataFrame, key: str, ts: str, where: Column | None = None) -> DataFrame:
    """Keep the newest row per ``key`` (by ``ts``) among the rows that pass ``where``.

    Rows with a NULL key or timestamp are ignored. Ties on the newest
    timestamp are broken by the remaining columns, so the result is
    deterministic; exact repeats collapse to one row.
    """
    rows = df if where is None else df.where(where)
    rows = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    others = [c for c in df.columns if c not in (key, ts)]
    newest = rows.groupBy(key).agg(F.max(F.struct(F.col(ts), *[F.col(c) for c in others])).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in [ts, *others]]).select(*df.columns)


def delete_matching_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key occurs nowhere in ``batch`` (a left anti-join).

    Unlike ``NOT IN``, a NULL key in the batch removes nothing, and a target
    row with a NULL key survives.
    """
    keys = batch.select(F.col(key)).where(F.col(key).isNotNull())
    return target.join(keys, key, "left_anti")


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """``SELECT DISTINCT`` over a projection; NULLs compare equal."""
    return df.select(*cols).distinct()


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, ts: str, where: Column | None = None) -> DataFrame:
    """Replace every key of ``batch`` in ``target`` by its newest passing batch row.

    Every key that appears in the batch is deleted first, so a key whose
    batch rows all fail ``where`` disappears. Applying the same batch twice
    gives the same result as applying it once.
    """
    survivors = delete_matching_keys(target, batch, key)
    newest = latest_per_key(batch, key, ts, where).select(*target.columns)
    return survivors.unionByName(newest)


def upsert_distinct(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete the batch's keys from ``target``, then insert the batch's distinct rows.

    Two different batch rows for one key both stay, so the key can repeat.
    """
    survivors = delete_matching_keys(target, batch, key)
    return survivors.unionByName(distinct_rows(batch, target.columns))


def approved(status: str = "status") -> Column:
    """Edits whose review status is exactly ``approved`` (case and spaces matter)."""
    return F.col(status) == F.lit(APPROVED)
