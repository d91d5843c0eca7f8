"""Sales valued at the catalog entry that held when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import is_purchase
from churnlens.operators import cleaning
from churnlens.operators.catalog_edits import approved
from churnlens.operators.snapshot import MONEY


def catalog_history(changes: DataFrame) -> DataFrame:
    """Typed approved edits with the time for which each held: ``product_id, category_id_0, price, since, until``.

    Of edits at the same time, the one with the highest price holds, then the
    highest category; blanks are lowest. ``until`` is null for the newest.
    """
    rows = changes.where(approved() & F.col("product_id").isNotNull() & F.col("changed_at").isNotNull())
    typed = cleaning.clean_products(rows, also=["changed_at"])
    held = typed.groupBy("product_id", F.col("changed_at").cast("timestamp_ntz").alias("since")).agg(F.max(F.struct("price", "category_id_0")).alias("row"))
    following = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    return held.select("product_id", "row.category_id_0", "row.price", "since", following.alias("until"))


def monthly_category_sales(events: DataFrame, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per month and top category.

    ``events`` and ``catalog`` are typed, ``changes`` are the edits as delivered.
    A sale takes category and price from the product's newest approved edit at
    or before it, even where these are blank, else from the catalog.
    ``catalog_revenue`` values the same sales at the catalog's prices. Sales
    without a known category form a null category.

    Equal sales are counted before the joins; Spark splits the partition of a
    product with very many sales.
    """
    sales = events.where(is_purchase()).groupBy("product_id", "event_timestamp", "user_id").agg(F.count(F.lit(1)).alias("n"))
    edits = catalog_history(changes).select(F.col("product_id").alias("edited"), F.struct("category_id_0", "price").alias("edit"), "since", "until")
    at = F.col("event_timestamp")
    holds = (F.col("product_id") == F.col("edited")) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    listed = catalog.select(F.col("product_id").alias("listed"), F.struct("category_id_0", "price").alias("entry"))
    valued = sales.join(edits, holds, "left").join(listed, F.col("product_id") == F.col("listed"), "left").select(
        F.trunc(F.to_date("event_timestamp"), "month").alias("month"),
        F.when(F.col("edit").isNotNull(), F.col("edit")).otherwise(F.col("entry")).alias("row"),
        F.col("entry.price").alias("listed_price"),
        "user_id",
        "n",
    )

    def revenue(price: str, name: str):
        return F.coalesce(F.sum(F.col(price).cast(MONEY) * F.col("total")), F.lit(0)).cast(MONEY).alias(name)

    keys = ["month", "category_id_0"]
    per_user = valued.groupBy("month", "row.category_id_0", "user_id", "row.price", "listed_price").agg(F.sum("n").alias("total"))
    return per_user.groupBy(*keys).agg(
        F.sum("total").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        revenue("price", "revenue"),
        revenue("listed_price", "catalog_revenue"),
    )
