"""Every job that has a plain-SQL statement equals it on the small and the odd tables."""

from __future__ import annotations

import pytest

from churnlens.plans import model_jobs, profiling_jobs, reference_queries

from conftest import assert_same, duck


def _rows(df):
    import numpy as np

    pdf = df.toPandas()
    for c in pdf.columns:
        if len(pdf) and isinstance(pdf[c].dropna().iloc[0] if pdf[c].notna().any() else None, (list, np.ndarray)):
            pdf[c] = pdf[c].map(lambda v: None if v is None else tuple(round(float(x), 6) for x in v))
    return pdf


@pytest.fixture(scope="module")
def with_snapshots(spark, tmp_path_factory):
    """A connection to a folder's tables and to its snapshots, which each folder stores once."""
    stored = {}

    def connect(data_dir):
        if data_dir not in stored:
            stored[data_dir] = tmp_path_factory.mktemp("snapshots")
            for name, job in reference_queries.SNAPSHOT_VIEWS.items():
                job(spark, data_dir).write.parquet(f"{stored[data_dir]}/{name}")
        con = duck(data_dir)
        for name in reference_queries.SNAPSHOT_VIEWS:
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{stored[data_dir]}/{name}/*.parquet'")
        return con

    return connect


def _rows_from_duck(con, sql):
    import numpy as np

    pdf = con.sql(sql).df()
    for c in pdf.columns:
        if len(pdf) and pdf[c].notna().any() and isinstance(pdf[c].dropna().iloc[0], (list, np.ndarray)):
            pdf[c] = pdf[c].map(lambda v: None if v is None else tuple(round(float(x), 6) for x in v))
    return pdf


def _canon(v):
    """One comparable form per value: dates and midnight timestamps as ISO dates, numbers as floats."""
    import datetime as dt
    import decimal
    import math

    import numpy as np
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, decimal.Decimal, np.integer, np.floating)):
        return float(v)
    if isinstance(v, tuple):
        return tuple(_canon(x) for x in v)
    return str(v)


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, want):
    got = _rows(spark_df)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    ra = sorted((tuple(_canon(v) for v in r) for r in got.astype(object).itertuples(index=False, name=None)), key=_sort_key)
    rb = sorted((tuple(_canon(v) for v in r) for r in want.astype(object).itertuples(index=False, name=None)), key=_sort_key)
    for x, y in zip(ra, rb):
        assert all(_eq(u, v) for u, v in zip(x, y)), (x, y)


def _eq(u, v):
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, float) and isinstance(v, float):
        return abs(u - v) <= 1e-6 * max(1.0, abs(v))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_eq(p, q) for p, q in zip(u, v))
    return u == v


def test_scoring_one_month_again_leaves_the_others(spark, small_dir, tmp_path):
    from datetime import date

    from churnlens.plans import model_jobs

    table, months = str(tmp_path / "scores"), [date(2014, 10, 1), date(2014, 11, 1)]
    before = model_jobs.rolling_predictions(spark, small_dir, table, as_of=months).toPandas()
    files = set((tmp_path / "scores" / "as_of=2014-10-01").glob("*.parquet"))
    after = model_jobs.rolling_predictions(spark, small_dir, table, as_of=months[1:]).toPandas()
    assert set(before["as_of"]) == set(months)
    assert files and files == set((tmp_path / "scores" / "as_of=2014-10-01").glob("*.parquet"))
    keys = ["as_of", "user_id"]
    assert before.sort_values(keys)[keys].values.tolist() == after.sort_values(keys)[keys].values.tolist()
