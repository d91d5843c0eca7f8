"""Feature vectors and the fitted transforms used before modelling.

``ZScore`` and ``YeoJohnson`` are ``pyspark.ml`` estimators, so they sit in
a ``Pipeline`` with the classifier, are fitted on training rows only (and on
the training folds inside cross-validation), and save and load with it.
Fitting reads a handful of moments per feature back to the driver; the
transforms are native array expressions on the executors.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.snapshot import AMOUNT_COLUMNS, CHURN_LABEL, FEATURES


def numeric_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot with its money columns as doubles, as the modelling steps read it."""
    return snapshot.select(*[F.col(c).cast("double").alias(c) if c in AMOUNT_COLUMNS else F.col(c) for c in snapshot.columns])


def feature_array(cols: list[str] = FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_matrix(snapshot: DataFrame, cols: list[str] = FEATURES, label: str = CHURN_LABEL) -> DataFrame:
    """``user_id``, the features as one array in snapshot order, and the label."""
    return snapshot.select("user_id", feature_array(cols).alias("features"), F.col(label).cast("int").alias("label"))


def log1p_features(snapshot: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """``ln(1 + x)`` of every feature, as one array per user."""
    return snapshot.select("user_id", F.array(*[F.log1p(F.col(c).cast("double")) for c in cols]).alias("features"))


def _literal_array(values: list[float | None]) -> Column:
    return F.array(*[F.lit(None if v is None else float(v)).cast("double") for v in values])


def _elementwise(vec: Column, fn) -> Column:
    return array_to_vector(F.transform(vector_to_array(vec), fn))


class _HasVectors(HasInputCol, HasOutputCol):
    pass


class ZScoreModel(Model, _HasVectors, DefaultParamsReadable, DefaultParamsWritable):
    """Subtracts per-feature means and divides by per-feature deviations."""

    means = Param(Params._dummy(), "means", "per-feature means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "per-feature deviations (never 0)", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = _literal_array(self.getOrDefault(self.means))
        s = _literal_array(self.getOrDefault(self.stds))
        out = _elementwise(F.col(self.getInputCol()), lambda x, i: (x - F.get(m, i)) / F.get(s, i))
        return dataset.withColumn(self.getOutputCol(), out)


class ZScore(Estimator, _HasVectors, DefaultParamsReadable, DefaultParamsWritable):
    """Fits means and population deviations of each vector element; a zero deviation becomes 1."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ZScoreModel:
        arr = vector_to_array(F.col(self.getInputCol()))
        dim = dataset.select(F.size(arr).alias("d")).first()["d"]
        row = dataset.select(arr.alias("a")).agg(
            *[F.avg(F.col("a")[i]).alias(f"m{i}") for i in range(dim)],
            *[F.stddev_pop(F.col("a")[i]).alias(f"s{i}") for i in range(dim)],
        ).first()
        means = [row[f"m{i}"] or 0.0 for i in range(dim)]
        stds = [row[f"s{i}"] if row[f"s{i}"] else 1.0 for i in range(dim)]
        return self._copyValues(ZScoreModel(means=means, stds=stds))


def yeo_johnson_value(x: Column, lam: Column) -> Column:
    """The Yeo-Johnson power transform of ``x`` for power ``lam``."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


class YeoJohnsonModel(Model, _HasVectors, DefaultParamsReadable, DefaultParamsWritable):
    """Applies one fitted power per element; a NaN power (constant feature) leaves it unchanged."""

    lambdas = Param(Params._dummy(), "lambdas", "per-feature powers, NaN for none", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, lambdas=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lams = _literal_array(self.getOrDefault(self.lambdas))

        def one(x, i):
            lam = F.get(lams, i)
            return F.when(F.isnan(lam), x).otherwise(yeo_johnson_value(x, lam))

        return dataset.withColumn(self.getOutputCol(), _elementwise(F.col(self.getInputCol()), one))


class YeoJohnson(Estimator, _HasVectors, DefaultParamsReadable, DefaultParamsWritable):
    """Fits per-feature Yeo-Johnson powers by maximum likelihood.

    All features and a grid of powers are scored in one aggregation keyed by
    (feature, power). While a feature's best power lies on the edge of its grid,
    the grid moves there and its step doubles; then it narrows around the best
    power, twenty times finer per round, until the step is below ``tolerance``.
    """

    tolerance = Param(Params._dummy(), "tolerance", "final grid step", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, tolerance=0.001):
        super().__init__()
        self._setDefault(tolerance=0.001)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> YeoJohnsonModel:
        long = dataset.select(F.posexplode(vector_to_array(F.col(self.getInputCol()))).alias("i", "x")).cache()
        try:
            spread = {r["i"]: r["v"] for r in long.groupBy("i").agg(F.var_pop("x").alias("v")).collect()}
            dim = len(spread)
            live = [i for i in range(dim) if spread[i]]
            centre, step, half = {i: 1.0 for i in live}, {i: 0.25 for i in live}, 20
            while live:
                best = self._score(long, {i: [centre[i] + step[i] * k for k in range(-half, half + 1)] for i in live})
                still_live = []
                for i in live:
                    if i not in best:  # no power gives it a spread
                        del centre[i]
                        continue
                    at_edge = abs(best[i] - centre[i]) > step[i] * (half - 0.5)
                    centre[i] = best[i]
                    if at_edge or step[i] > self.getOrDefault(self.tolerance):
                        step[i] *= 2 if at_edge else 0.05
                        still_live.append(i)
                live = still_live
            lambdas = [centre.get(i, float("nan")) if i in centre else float("nan") for i in range(dim)]
        finally:
            long.unpersist()
        return self._copyValues(YeoJohnsonModel(lambdas=lambdas))

    @staticmethod
    def _score(long: DataFrame, grids: dict[int, list[float]]) -> dict[int, float]:
        spark = long.sparkSession
        grid = spark.createDataFrame([(i, lam) for i, lams in grids.items() for lam in lams], "i int, lam double")
        scored = (
            long.join(F.broadcast(grid), "i")
            .select("i", "lam", "x", yeo_johnson_value(F.col("x"), F.col("lam")).alias("t"))
            .groupBy("i", "lam")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.var_pop("t").alias("v"),
                F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("s"),
            )
            .collect()
        )
        best: dict[int, tuple[float, float]] = {}
        for r in scored:
            if r["v"] is None or not r["v"] > 0 or math.isinf(r["v"]):
                continue
            ll = -r["n"] / 2.0 * math.log(r["v"]) + (r["lam"] - 1) * r["s"]
            if r["i"] not in best or ll > best[r["i"]][0]:
                best[r["i"]] = (ll, r["lam"])
        return {i: lam for i, (_, lam) in best.items()}
