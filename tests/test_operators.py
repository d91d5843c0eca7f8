"""Operators on small rows built here, including odd ones (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.models.transforms import YeoJohnson, ZScore, yeo_johnson_value
from churnlens.operators import catalog_edits, cleaning, profiling, sampling, stats


def test_latest_per_key_breaks_ties_and_collapses_repeats(spark):
    t = dt.datetime
    rows = [
        (1, "a", t(2024, 1, 1), "approved"),
        (1, "b", t(2024, 1, 2), "approved"),
        (1, "c", t(2024, 1, 2), "approved"),
        (1, "z", t(2024, 1, 3), "rejected"),
        (2, "x", t(2024, 1, 1), "approved"),
        (2, "x", t(2024, 1, 1), "approved"),
        (None, "n", t(2024, 1, 1), "approved"),
    ]
    df = spark.createDataFrame(rows, "k long, v string, ts timestamp_ntz, status string")
    got = catalog_edits.latest_per_key(df, "k", "ts", catalog_edits.approved()).orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [(1, "c"), (2, "x")]


def test_upsert_latest_is_idempotent_and_drops_unapproved(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (3, "gone")], "k long, v string")
    batch = spark.createDataFrame(
        [(1, "new", dt.datetime(2024, 1, 1), "approved"), (3, "no", dt.datetime(2024, 1, 1), " approved"), (9, "add", dt.datetime(2024, 1, 1), "approved")],
        "k long, v string, ts timestamp_ntz, status string",
    )
    once = catalog_edits.upsert_latest(target, batch, "k", "ts", catalog_edits.approved())
    twice = catalog_edits.upsert_latest(once, batch, "k", "ts", catalog_edits.approved())
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.k, r.v) for r in once.collect()) == [(1, "new"), (2, "keep"), (9, "add")]


def test_upsert_distinct_keeps_both_rows_of_a_key(spark):
    target = spark.createDataFrame([(1, "old")], "k long, v string")
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a")], "k long, v string")
    got = sorted((r.k, r.v) for r in catalog_edits.upsert_distinct(target, batch, "k").collect())
    assert got == [(1, "a"), (1, "b")]


def test_seller_id_text_that_is_not_a_number_fails(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "x", 1, "12a")], "user_id long, event_timestamp timestamp_ntz, event_type string, product_id long, seller_id string")
    with pytest.raises(Exception):
        cleaning.clean_events(df).collect()


def test_event_ids_are_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 13).alias("v"))
    ids = [r.event_id for r in cleaning.assign_event_ids(df).collect()]
    assert sorted(ids) == list(range(1000))


def test_welch_and_pooled_match_published_vectors(spark):
    rows = [(0, float(v)) for v in (1, 2, 3, 4)] + [(1, float(v)) for v in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "g int, x double")
    w = stats.welch_ttest(df, ["x"], "g").first()
    assert w.tvalue == pytest.approx(-2.251436, abs=1e-6) and w.pvalue == pytest.approx(0.069134, abs=1e-6)
    p = stats.pooled_ttest(df, ["x"], "g").first()
    assert p.tvalue == pytest.approx(-2.057807, abs=1e-6) and p.df == 7 and p.pvalue == pytest.approx(0.078619, abs=1e-6)


def test_constant_feature_gives_null_test_and_single_bin(spark):
    df = spark.createDataFrame([(0, 5.0), (0, 5.0), (1, 5.0), (1, 5.0)], "g int, x double")
    assert stats.welch_ttest(df, ["x"], "g").first().tvalue is None
    hist = profiling.histogram(df, ["x"], 10).collect()
    assert [(r.bin, r.lo, r.hi, r.users) for r in hist] == [(1, 5.0, 5.0, 4)]
    corr = profiling.correlation_matrix(df.withColumn("g", F.col("g").cast("double")), ["g", "x"]).collect()
    assert {(r.var1, r.var2): r.corr for r in corr}[("g", "x")] is None


def test_folds_are_balanced_within_each_label(spark):
    df = spark.range(0, 503).select(F.col("id").alias("user_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    folds = sampling.stratified_folds(df, "label", buckets=16)
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        n = [r["count"] for r in sizes if r.label == lab]
        assert len(n) == 5 and max(n) - min(n) <= 1
    assert folds.count() == 503


def test_split_and_sample_do_not_depend_on_partitioning(spark):
    a = spark.range(0, 2000, numPartitions=3).withColumnRenamed("id", "user_id")
    b = spark.range(0, 2000, numPartitions=11).withColumnRenamed("id", "user_id")
    ta = sorted(r.user_id for r in sampling.train_test_split(a).where("split = 'test'").collect())
    tb = sorted(r.user_id for r in sampling.train_test_split(b).where("split = 'test'").collect())
    assert ta == tb and 300 < len(ta) < 500
    n = sampling.sample_rows(a).count()
    assert abs(n - 100) <= 4 * math.sqrt(2000 * 0.05 * 0.95)


def test_zscore_uses_population_deviation(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],)], "a array<double>").select(array_to_vector("a").alias("v"))
    out = ZScore(inputCol="v", outputCol="z").fit(df).transform(df).select(vector_to_array("z").alias("z")).collect()
    assert [round(r.z[0], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert all(r.z[1] == 0.0 for r in out)


def test_yeo_johnson_power_maximizes_likelihood(spark):
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(3)
    x = rng.exponential(5.0, 300)
    df = spark.createDataFrame([([float(v)],) for v in x], "a array<double>").select(array_to_vector("a").alias("v"))
    lam = YeoJohnson(inputCol="v", outputCol="t").fit(df).getOrDefault("lambdas")[0]

    def ll(l):
        t = np.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l
        return -len(x) / 2 * np.log(t.var()) + (l - 1) * np.sum(np.log1p(x))

    grid = np.arange(-2, 3, 0.0005)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert abs(lam - best) < 0.002
    val = spark.range(1).select(yeo_johnson_value(F.lit(-1.0), F.lit(0.5)).alias("t")).first().t
    assert val == pytest.approx(-((2.0 ** 1.5) - 1) / 1.5)


def test_white_space_of_any_kind_is_blank(spark):
    from churnlens.operators import cleaning, quality

    raw = spark.createDataFrame([(1, "\t", 1, 1, " \t"), (2, "3.0", 1, 1, "2.5")], "product_id bigint, category_id_0 string, category_id_1 int, category_id_2 int, price string")
    assert [r["price"] is None for r in cleaning.clean_products(raw).orderBy("product_id").collect()] == [True, False]
    assert {r["column_name"]: r["blanks"] for r in quality.null_counts(raw, "t").collect()}["price"] == 1


def test_correlation_is_null_for_constant_columns_and_single_rows(spark):
    from churnlens.operators import profiling

    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    found = {(r["var1"], r["var2"]): r["corr"] for r in profiling.correlation_matrix(rows, ["a", "b"]).collect()}
    assert found == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}
    assert all(r["corr"] is None for r in profiling.correlation_matrix(rows.limit(1), ["a", "b"]).collect())


def test_pooled_test_with_a_single_row_in_one_group(spark):
    from churnlens.operators import stats

    row = stats.pooled_ttest(spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 5.0)], "y int, a double"), ["a"], "y").first()
    assert row["df"] == 1 and abs(row["tvalue"] + 3 / 3**0.5) < 1e-9 and 0 < row["pvalue"] < 1


def test_cohorts_and_churn_definitions_by_hand(spark):
    from churnlens.operators import cohorts

    events = spark.createDataFrame(
        [
            (1, "2014-01-05", "buy_order", 10),
            (1, "2014-01-20", "buy_order", 10),
            (1, "2014-04-02", "product_page", 10),  # back after the end
            (2, "2014-01-31", "buy_order", 10),
            (2, "2014-02-01", "buy_order", 10),
            (2, "2014-03-01", "product_page", 99),
            (None, "2014-01-05", "buy_order", 10),
        ],
        "user_id long, t string, event_type string, product_id long",
    ).selectExpr("user_id", "cast(t as timestamp_ntz) event_timestamp", "event_type", "product_id", "cast(null as long) seller_id")
    catalog = spark.sql("SELECT 10L product_id, 1 category_id_0, 1 category_id_1, 1 category_id_2, cast(20 as decimal(18,2)) price")
    kept = {(str(r[0])[:7], r[1]): tuple(r)[2:] for r in cohorts.cohort_retention(events, catalog).collect()}
    assert {k: (v[0], v[1], v[2], float(v[3]), v[4]) for k, v in kept.items()} == {
        ("2014-01", 0): (2, 2, 3, 60.0, 1.0),
        ("2014-01", 1): (2, 1, 1, 20.0, 0.5),
        ("2014-01", 2): (2, 1, 0, 0.0, 0.5),
        ("2014-01", 3): (2, 1, 0, 0.0, 0.5),
    }
    sweep = cohorts.churn_definition_sweep(events, catalog, "2014-04-01", [1, 2], [1, 2], 35).collect()
    assert {tuple(r)[:5] for r in sweep} == {(1, 1, 0, 0, 0), (1, 2, 1, 1, 1), (2, 1, 2, 1, 1), (2, 2, 1, 1, 1)}
