"""Feature drift by hand and against a plain count."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import drift

A, B, C = date(2014, 1, 1), date(2014, 2, 1), date(2014, 3, 1)


def test_drift_of_a_small_example(spark):
    rows = [(A, 1, 5), (A, 1, 5), (A, 2, 5), (B, 1, 5), (B, 2, 5), (B, 2, 5)]
    found = drift.feature_drift(spark.createDataFrame(rows, "as_of date, x int, same int"), ["x", "same"], [A, C], B).collect()
    got = {(r["as_of"], r["feature"]): tuple(r)[2:] for r in found}
    assert got[A, "x"] == (3, pytest.approx(1 / 3), pytest.approx(-0.7071067811865476))
    assert got[A, "same"] == (3, 0.0, None) and got[C, "x"] == (0, None, None)


def test_drift_equals_a_plain_count(spark):
    pick = np.random.default_rng(8)
    x = {m: pick.normal(i / 3, 1 + i, 300).round(1) for i, m in enumerate((A, B, C))}
    rows = spark.createDataFrame([(m, float(v)) for m, values in x.items() for v in values], "as_of date, x double").repartition(5)
    for data, name in ((rows, "x"), (rows.select("as_of", F.exp("x").alias("e")), "e")):
        found = {r["as_of"]: r for r in drift.feature_drift(data, [name], [A, B, C], A).collect()}
        for m, values in x.items():
            assert found[m]["distance"] == pytest.approx(max(abs((values <= v).mean() - (x[A] <= v).mean()) for v in np.concatenate([values, x[A]])))
