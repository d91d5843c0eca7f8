"""Monthly scoring and its backtest: only what was known before a month decides its predictions."""

from __future__ import annotations

import subprocess
import sys
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.operators import snapshot
from churnlens.plans import monthly_scoring, snapshot_jobs


@pytest.fixture(scope="module")
def inputs(spark, medium_dir):
    return snapshot_jobs.typed_events(spark, medium_dir), snapshot_jobs.typed_catalog(spark, medium_dir)


def test_backtest_ignores_events_after_the_cutoff(inputs):
    events, catalog = inputs
    months, last = [date(2014, 10, 1), date(2014, 11, 1)], date(2014, 11, 1)
    found = monthly_scoring.backtest_predictions(events, catalog, months, 4, 3).toPandas()
    known = events.where(F.col("event_timestamp") < F.lit("2014-08-01").cast("timestamp_ntz"))
    again = monthly_scoring.backtest_predictions(known, catalog, months, 4, 3).toPandas()
    key = ["user_id"]
    a, b = (f[f["as_of"] == last].sort_values(key).reset_index(drop=True) for f in (found, again))
    assert a[["trained_on", "user_id", "prediction"]].equals(b[["trained_on", "user_id", "prediction"]])
    assert set(a["trained_on"]) == {date(2014, 8, 1)} and not a["label"].equals(b["label"])


def test_risk_groups_by_hand(spark):
    """Four made-up users in two groups; the two riskiest hold one of two churners and a quarter of their spend."""
    rows = [(1, 0.9, 1, 10.0), (2, 0.2, 1, 30.0), (3, 0.5, 0, 99.0), (4, 0.2, 0, 5.0)]
    scored = spark.createDataFrame(rows, f"user_id bigint, probability double, {snapshot.CHURN_LABEL} int, amount_purchase double")
    found = [tuple(r) for r in monthly_scoring.risk_groups(scored, 2).orderBy("risk_group").collect()]
    assert found == [(1, 2, 0.7, 1, 0.5, 0.5, 0.25), (2, 2, 0.2, 1, 0.5, 1.0, 1.0)]
