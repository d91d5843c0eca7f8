"""Repeatable sampling, splitting and fold assignment keyed by a hash of the user id.

``rand()`` and ``randomSplit`` depend on partitioning, so a rerun on a
different cluster could move users between train and test. Here every
decision is a function of ``(seed, user_id)`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import seeded_uniform

SPLIT_SEED = 42
SAMPLE_SEED = 5
FOLD_SEED = 7


def sample_rows(df: DataFrame, key: str = "user_id", fraction: float = 0.05, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli on the key hash)."""
    return df.where(seeded_uniform(seed, key) < F.lit(fraction))


def train_test_split(df: DataFrame, key: str = "user_id", test_size: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split``: ``test`` when the key hash is below ``test_size``, else ``train``."""
    return df.withColumn("split", F.when(seeded_uniform(seed, key) < F.lit(test_size), "test").otherwise("train"))


def stratified_folds(df: DataFrame, label: str, k: int = 5, key: str = "user_id", seed: int = FOLD_SEED, buckets: int = 256) -> DataFrame:
    """Adds ``fold`` in ``0..k-1`` so that fold sizes differ by at most one within each label.

    Rows are ordered by their key hash within each label. Instead of one
    window over a whole label, rows are split into ``buckets`` hash ranges;
    a window numbers rows inside each (label, bucket), and cumulative bucket
    sizes (a table of labels x buckets rows) turn that into the rank within
    the label. ``fold = rank mod k`` then balances the folds exactly.
    """
    h = seeded_uniform(seed, key)
    tagged = df.withColumn("_h", h).withColumn("_b", F.least(F.floor(F.col("_h") * buckets).cast("int"), F.lit(buckets - 1)))
    sizes = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        label,
        "_b",
        F.coalesce(F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key)) - 1
    ranked = tagged.withColumn("_r", within).join(F.broadcast(offsets), [label, "_b"])
    return ranked.withColumn("fold", ((F.col("_off") + F.col("_r")) % k).cast("int")).drop("_h", "_b", "_r", "_off")


def shuffled_order(df: DataFrame, key: str = "user_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Rows numbered 1..n in ascending key hash (ties by key): a seeded permutation.

    ``orderBy`` is a distributed range-partitioned sort; the numbering uses
    per-partition counts, not a single-partition window.
    """
    from churnlens.operators.cleaning import assign_event_ids

    # The sorted rows are checkpointed to the shared checkpoint folder so that
    # the count pass and the numbering pass see the same partitions.
    ordered = df.select(F.col(key), seeded_uniform(seed, key).alias("h")).orderBy("h", key).checkpoint(eager=True)
    numbered = assign_event_ids(ordered, start=1)
    return numbered.select(F.col("event_id").alias("position"), key, "h")
