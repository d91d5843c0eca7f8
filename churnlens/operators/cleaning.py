"""Typing and cleaning of the staged activity log and product catalog.

The raw tables arrive as text-heavy exports: ids written as floats
(``'118464.0'``), blank prices, rows without a timestamp. These operators
turn them into typed tables with narrow, explicit rules. Malformed values
that the rules do not cover stop the job rather than becoming NULL, so a
change in the upstream export cannot silently corrupt the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import parse_price, parse_whole_number

EVENT_COLUMNS = ["user_id", "event_timestamp", "event_type", "product_id", "seller_id"]
PRODUCT_COLUMNS = ["product_id", "category_id_0", "category_id_1", "category_id_2", "price"]


def clean_events(staged: DataFrame) -> DataFrame:
    """Typed events: rows without a timestamp are dropped, the seller id is parsed.

    Exact repeats are kept and ``event_type`` is left exactly as written, so
    counts match the log as delivered. A map-only plan: no shuffle.
    """
    return staged.where(F.col("event_timestamp").isNotNull()).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("product_id").cast("bigint").alias("product_id"),
        parse_whole_number(F.col("seller_id").cast("string"), "seller_id").alias("seller_id"),
    )


def clean_products(staged: DataFrame, price_scale: int = 2, also: list[str] = ()) -> DataFrame:
    """Typed catalog: float-text top category to int, price text to decimal; no row dropped. Columns in ``also`` pass through.

    ``price_scale=0`` reproduces a whole-unit price, as a bare ``numeric``
    cast would; the default keeps cents.
    """
    return staged.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        parse_whole_number(F.col("category_id_0").cast("string"), "category_id_0", "int").alias("category_id_0"),
        F.col("category_id_1").cast("int").alias("category_id_1"),
        F.col("category_id_2").cast("int").alias("category_id_2"),
        parse_price(F.col("price").cast("string"), price_scale).alias("price"),
        *also,
    )


def assign_event_ids(events: DataFrame, start: int = 0) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without a global sort or window.

    Each input partition numbers its own rows (``monotonically_increasing_id``
    keeps the row index in its lower 33 bits); a tiny per-partition count
    table, one row per partition, gives each partition its offset and is
    joined back by broadcast. Only the partition counts are ordered, so the
    job scales with the data and no single task sees more than its own split.
    The input must be deterministic per partition (a file scan followed by
    map-only steps), as it is for the cleaned log.
    """
    tagged = events.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.lit(start) + F.col("_offset") + (F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)))
        .cast("bigint")
        .alias("event_id"),
        *[c for c in events.columns],
    )
    return numbered


def time_dimension(events: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """One row per distinct non-null timestamp with its calendar parts.

    ``week`` is the ISO-8601 week and ``weekday`` runs from 0 (Sunday) to
    6 (Saturday). The distinct is a hash aggregate with map-side combine.
    """
    t = F.col(ts)
    return (
        events.select(t.cast("timestamp_ntz").alias("event_timestamp"))
        .where(F.col("event_timestamp").isNotNull())
        .distinct()
        .select(
            "event_timestamp",
            F.hour("event_timestamp").alias("hour"),
            F.dayofmonth("event_timestamp").alias("day"),
            F.weekofyear("event_timestamp").alias("week"),
            F.month("event_timestamp").alias("month"),
            F.year("event_timestamp").alias("year"),
            (F.dayofweek("event_timestamp") - 1).alias("weekday"),
        )
    )


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stable order, numbered ``rank`` from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps only ``n`` rows.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*ordered).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"), *df.columns
    )
