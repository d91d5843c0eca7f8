"""Data-quality reports over raw tables: missing values, unknown keys, odd values, repeats.

Each report is a single aggregation per table (plus one anti-join for the
catalog lookups), returned in long form so that any number of columns or
tables stacks into one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from churnlens.functions.expressions import is_blank

# Event types the pipeline recognizes.
KNOWN_EVENT_TYPES = ["product_page", "seller_page", "buy_order"]


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row count, NULLs (NaN too for floating columns) and, for text, blank values.

    One pass over the table computes every column's counts.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"n_{field.name}"))
        if isinstance(field.dataType, StringType):
            exprs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"b_{field.name}"))
    wide = df.agg(*exprs)
    rows = []
    for field in df.schema.fields:
        blanks = F.col(f"b_{field.name}") if isinstance(field.dataType, StringType) else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n_{field.name}").alias("nulls"),
                blanks.alias("blanks"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def catalog_coverage(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Eleven quality counts over the raw log and catalog, one row per metric.

    ``log_repeated_rows`` is rows minus distinct rows with NULLs equal; the
    distinct is a hash aggregation over all columns.
    """
    cat = catalog.agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_if(is_blank("category_id_0")).alias("catalog_missing_category_0"),
        F.count_if(is_blank("price")).alias("catalog_missing_price"),
    )
    known = F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    logs = log.agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("log_missing_timestamp"),
        F.count_if(F.col("user_id").isNull()).alias("log_missing_user"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("log_other_event_type"),
    )
    keys = catalog.select("product_id").where(F.col("product_id").isNotNull())
    unknown = log.where(F.col("product_id").isNotNull()).join(keys, "product_id", "left_anti")
    unk = unknown.agg(
        F.count(F.lit(1)).alias("log_unknown_product"),
        F.count_distinct("product_id").alias("log_distinct_unknown_products"),
    )
    # Group identical rows (NULLs equal); repeats are rows beyond the first of each group.
    repeats = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("log_repeated_rows")
    )
    return cat.transform(_long).unionByName(logs.transform(_long)).unionByName(unk.transform(_long)).unionByName(repeats.transform(_long))


def _long(wide: DataFrame) -> DataFrame:
    """A one-row table of counts as (metric, value) rows."""
    entries = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in wide.columns]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
