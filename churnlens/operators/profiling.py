"""Profiling of a snapshot: summaries, correlations, histograms, densities and box plots.

Every chart of the exploration notebook is re-aimed as the Spark job that
computes the numbers behind it. Wide tables are unpivoted to
``(column_name, value)`` rows so that one aggregation keyed by the column
name serves any number of columns. Only per-column statistics (a few
numbers per column) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form of ``cols`` as doubles: one row per (column name, value)."""
    return df.select([F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, name, value)


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles are exact, with linear interpolation between closest ranks; no
    task holds all values of a column.
    """
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = stats.join(exact_quantiles(long, "column_name", "value", QUARTILES).drop("count"), "column_name")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return names.join(stats, "column_name", "left").orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
    )


def approx_describe_columns(df: DataFrame, cols: list[str], relative_error: float = 0.001) -> DataFrame:
    """Exact count, mean, min and max; quartiles from ``percentile_approx``.

    The quantile sketch per column has a fixed size, so memory does not grow
    with the rows. Each returned quartile is a value of the column whose rank
    is within ``relative_error * n`` of the exact rank.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return stats.select(
        "column_name",
        F.col("count").cast("bigint"),
        "mean",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of all rows per label value (the share uses a window over the few label rows)."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("users"))
    return counts.select("label", "users", (F.col("users") / F.sum("users").over(Window.partitionBy())).alias("share"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``; NULL when a column is constant.

    MLlib's ``Correlation`` computes the column moments and co-moments in one
    distributed tree aggregation over the assembled vectors; only the small
    ``len(cols)``-square matrix returns to the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="skip").transform(
        df.select([F.col(c).cast("double").alias(c) for c in cols])
    )
    spread = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    live = [v is not None and v > 0 for v in spread]
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray() if any(live) else None
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(matrix[i][j]) if live[i] and live[j] else math.nan
            rows.append((a, b, None if math.isnan(r) else max(-1.0, min(1.0, r))))
    return spark.createDataFrame(rows, "var1 string, var2 string, corr double")


def top_correlated(df: DataFrame, features: list[str], label: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest absolute correlation with ``label``; ties by name."""
    corr = correlation_matrix(df, features + [label]).where((F.col("var2") == label) & (F.col("var1") != label))
    ranked = corr.where(F.col("corr").isNotNull()).orderBy(F.abs("corr").desc(), F.col("var1").asc()).limit(k)
    w = Window.orderBy(F.abs("corr").desc(), F.col("var1").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), F.col("var1").alias("feature"), "corr")


def _bin_of(value, lo, hi, bins: int):
    width_ok = hi > lo
    raw = F.floor((value - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1
    return F.when(~width_ok, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def histogram(df: DataFrame, cols: list[str], bins: int = 10, by: str | None = None) -> DataFrame:
    """Equal-width bin counts per column (and per ``by`` value), empty bins included.

    Bin ``b`` holds ``[m + (b-1)w, m + bw)`` and the last bin also holds the
    maximum; a constant column has a single bin with ``lo = hi = m``. The
    range per column is one aggregation; the counting is another; the grid
    of bins (columns x bins rows) supplies the empty ones.
    """
    ids = [by] if by else []
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(ids, cols, "feature", "value")
    long = long.where(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    counted = (
        long.join(ranges, "feature")
        .select(*ids, "feature", _bin_of(F.col("value"), F.col("lo_v"), F.col("hi_v"), bins).alias("bin"))
        .groupBy(*ids, "feature", "bin")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    groups = long.select(*ids, "feature").distinct() if by else ranges.select("feature")
    grid = groups.join(ranges, "feature").select(
        *ids,
        "feature",
        "lo_v",
        "hi_v",
        F.explode(F.when(F.col("hi_v") > F.col("lo_v"), F.sequence(F.lit(1), F.lit(bins))).otherwise(F.array(F.lit(1)))).alias("bin"),
    )
    width = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    return grid.join(counted, [*ids, "feature", "bin"], "left").select(
        *ids,
        "feature",
        F.col("bin").cast("int"),
        F.when(F.col("hi_v") > F.col("lo_v"), F.col("lo_v") + (F.col("bin") - 1) * width).otherwise(F.col("lo_v")).alias("lo"),
        F.when(F.col("hi_v") > F.col("lo_v"), F.col("lo_v") + F.col("bin") * width).otherwise(F.col("lo_v")).alias("hi"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth ``s * n^(-1/5)``.

    Values are first reduced to (value, frequency) pairs; each distinct value
    then adds its kernel to every grid point, and one aggregation by grid
    point sums them. Work is linear in the distinct values.
    """
    spark = df.sparkSession
    x = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = x.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    grid_step = 0.0 if n == 0 or points < 2 else (hi - lo) / (points - 1)
    if n is None or n < 2 or not s:
        rows = [(k, (lo + k * grid_step) if lo is not None else None, None) for k in range(points)]
        return spark.createDataFrame(rows, "point_index int, x double, density double")
    h = s * n ** (-0.2)
    freq = x.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    g = F.lit(lo) + F.col("k") * F.lit(grid_step)
    kernel = F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2) / F.lit(h * math.sqrt(2 * math.pi))
    dens = (
        freq.select("x", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
        .groupBy("k")
        .agg((F.sum(F.col("w") * kernel.alias("kv")) / F.lit(float(n))).alias("density"))
    )
    return dens.select(F.col("k").cast("int").alias("point_index"), g.alias("x"), "density")


def box_stats(df: DataFrame, value, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``value`` per ``by`` group."""
    v = df.select(F.col(by).cast("int").alias("label"), value.alias("v")).where(F.col("v").isNotNull())
    quartiles = exact_quantiles(v, "label", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    # One row per label: small enough to broadcast, so no label's rows meet in one task.
    q = F.broadcast(quartiles.withColumnRenamed("count", "users").withColumn("iqr", F.col("q3") - F.col("q1")))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = v.join(q, "label").groupBy("label").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
    )
    out = q.join(whiskers, "label")
    outliers = v.join(F.broadcast(out.select("label", "whisker_low", "whisker_high")), "label").groupBy("label").agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("outliers")
    )
    return out.join(outliers, "label").select(
        "label", F.col("users").cast("bigint"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", F.col("outliers").cast("bigint")
    )


def pairwise_points(df: DataFrame, cols: list[str], label: str, keep) -> DataFrame:
    """For each kept row, one row per ordered pair of distinct ``cols`` with both values."""
    pairs = [(a, b) for a in cols for b in cols if a != b]
    entries = [
        F.struct(F.lit(a).alias("x_name"), F.col(a).cast("double").alias("x"), F.lit(b).alias("y_name"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    return df.where(keep).select("user_id", F.col(label).cast("int").alias("label"), F.explode(F.array(*entries)).alias("p")).select(
        "user_id", "label", "p.x_name", "p.x", "p.y_name", "p.y"
    )
