"""How far the distributions of features have moved between monthly snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_drift(snapshots: DataFrame, features: list[str], months: list[date], baseline: date) -> DataFrame:
    """One row per month and feature: ``users``, ``distance`` and ``mean_shift`` against the ``baseline`` month.

    ``distance`` is the greatest difference between the shares of users with at
    most some value; ``mean_shift`` is the change of the mean in deviations of
    the baseline, null if that has none. Both are null if either side is empty.
    ``snapshots`` hold ``as_of`` and the features, and are read once.

    Users are first counted per feature and value, for all months together. The
    values are then sorted over all tasks, and each task sums up only its own
    range, from the totals of the ranges before it.
    """
    months = [*months, *([baseline] if baseline not in months else [])]
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("s")
    n = [f"n{i}" for i in range(len(months))]
    counted = snapshots.select("as_of", values).groupBy("s.feature", "s.value").agg(*[F.count_if(F.col("as_of") == F.lit(m)).alias(c) for m, c in zip(months, n)])
    # Checkpointed so that the totals and the running sums see the same ranges.
    ranges = counted.orderBy("feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    moments = [F.sum(F.col("value") * F.col(c)).alias(f"sum_{c}") for c in n] + [F.sum(F.col("value") * F.col("value") * F.col(n[months.index(baseline)])).alias("squares")]
    sizes = ranges.groupBy("feature", "range").agg(*[F.sum(c).alias(f"in_{c}") for c in n])
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "feature", "range",
        *[F.coalesce(F.sum(f"in_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in n],
        *[F.sum(f"in_{c}").over(Window.partitionBy("feature")).alias(f"all_{c}") for c in n],
    )
    upto = Window.partitionBy("feature", "range").orderBy("value")
    # One row per feature and range, so the broadcast does not grow with the values.
    shares = ranges.join(F.broadcast(offsets), ["feature", "range"]).select(
        "feature", *[F.try_divide(F.col(f"before_{c}") + F.sum(c).over(upto), F.col(f"all_{c}")).alias(f"share_{c}") for c in n]
    )
    base = n[months.index(baseline)]
    gaps = shares.groupBy("feature").agg(*[F.max(F.abs(F.col(f"share_{c}") - F.col(f"share_{base}"))).alias(f"gap_{c}") for c in n])
    totals = ranges.groupBy("feature").agg(*[F.sum(c).alias(c) for c in n], *moments)
    mean = {c: F.try_divide(F.col(f"sum_{c}"), F.col(c)) for c in n}
    spread = F.sqrt(F.greatest(F.try_divide(F.col("squares"), F.col(base)) - mean[base] * mean[base], F.lit(0.0)))
    # A constant feature may be left with a tiny spread by rounding.
    shift = {c: F.when(spread > 1e-7 * F.greatest(F.abs(mean[base]), F.lit(1e-300)), (mean[c] - mean[base]) / spread) for c in n}
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("as_of"), F.col(c).alias("users"), F.col(f"gap_{c}").alias("distance"), shift[c].alias("mean_shift")) for m, c in zip(months, n)
    ])).alias("r")
    names = snapshots.sparkSession.createDataFrame([(m, f) for m in months for f in features], "as_of date, feature string")
    found = totals.join(gaps, "feature").select("feature", each).select("feature", "r.*")
    return names.join(found, ["as_of", "feature"], "left").fillna(0, ["users"]).select("as_of", "feature", "users", "distance", "mean_shift")
