"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["activity_log", "product_catalog", "catalog_changes", "log_files", "events", "lineitem", "orders", "part"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalize(pdf, key=None, digits=6):
    """Sort rows and round floats so that two engines' results compare exactly."""
    import numpy as np
    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and not isinstance(sample.iloc[0], str):
                try:
                    out[c] = s.astype(float)
                except (TypeError, ValueError):
                    out[c] = s.astype(str)
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(digits)
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    cols = key or list(out.columns)
    out = out.sort_values(cols, na_position="first").reset_index(drop=True)
    return out.replace({np.nan: None})


def assert_same(spark_df, ref_pdf, key=None, digits=6):
    got = normalize(spark_df.toPandas(), key, digits)
    want = normalize(ref_pdf, key, digits)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        a, b = got[c].tolist(), want[c].tolist()
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if not (x == y or (x is None and y is None))]
        assert not bad, f"column {c}: {bad[:5]}"
