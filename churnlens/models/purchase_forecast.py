"""How many purchases each user will make: a penalized Poisson regression.

The expected count of a user is ``exp(b + w.z)``, where ``z`` are the features
with mean 0 and deviation 1 over the rows learned from. Each Newton step is one
pass over the rows that adds up loss, gradient and curvature; only these sums,
whose size depends on the number of features alone, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.models.logistic_newton import summed


@dataclass(frozen=True)
class PurchaseForecast:
    """A fitted forecast; ``weights`` belong to the standardized features. No ``intercept`` means no purchases."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    intercept: float | None

    def expected(self, x: Column) -> Column:
        """The expected count for the feature array ``x``."""
        if self.intercept is None:
            return F.lit(0.0)
        total = F.lit(self.intercept - float((self.weights / self.deviations) @ self.means))
        for j, w in enumerate(self.weights / self.deviations):
            total = total + F.get(x, j) * F.lit(float(w))
        return F.exp(total)


def damped_features(columns: list[str]) -> Column:
    """``ln(1 + x)`` of every column as one array, so that a few very active users do not decide the fit; below 0 counts as 0."""
    return F.array(*[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in columns])


def fit_purchases(rows: DataFrame, ridge: float = 1.0, tol: float = 1e-9, max_passes: int = 100) -> PurchaseForecast:
    """Minimize ``sum(exp(b + w.z) - y * (b + w.z)) + ridge * |w|^2 / 2`` over ``rows``.

    ``rows`` hold ``x`` (array of double) and ``label`` (the count ``y``). The
    intercept is not penalized, so the forecasts for ``rows`` add up to their
    purchases. Without rows or purchases every forecast is 0. Fails if the fit
    has not settled after ``max_passes``.
    """
    moments = rows.select(F.posexplode("x").alias("j", "v")).groupBy("j").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("j").collect()
    means, deviations = np.array([r["m"] for r in moments]), np.array([r["s"] or 1.0 for r in moments])
    d = len(moments) + 1
    average = rows.agg(F.avg("label")).first()[0]
    if not average:
        return PurchaseForecast(means, deviations, np.zeros(d - 1), None)
    penalty = np.append(np.full(d - 1, ridge), 0.0)
    current, step, best = np.append(np.zeros(d - 1), np.log(average)), np.zeros(d), np.inf
    for _ in range(max_passes):
        trial = current + step

        def totals(x: np.ndarray, y: np.ndarray, at: np.ndarray = trial) -> np.ndarray:
            z = np.column_stack([(x - means) / deviations, np.ones(len(x))])
            score = z @ at
            count = np.exp(np.minimum(score, 300.0))
            return np.concatenate([[(count - y * score).sum()], z.T @ (count - y), ((z * count[:, None]).T @ z).ravel()])

        found = summed(rows, totals, 1 + d + d * d)
        value = found[0] + (penalty * trial**2).sum() / 2
        if not value <= best + 1e-12 * abs(best):
            step /= 2  # too far: try half the way
            continue
        current, best = trial, value
        slope = found[1 : d + 1] + penalty * current
        step = -np.linalg.solve(found[d + 1 :].reshape(d, d) + np.diag(penalty + 1e-12), slope)
        if -(slope @ step) <= tol * (1 + abs(value)):
            current = current + step  # so near the optimum, the last step needs no check
            return PurchaseForecast(means, deviations, current[:-1], float(current[-1]))
    raise RuntimeError(f"the purchase forecast has not settled after {max_passes} passes")
