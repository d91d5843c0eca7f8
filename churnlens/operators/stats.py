"""Two-sample t-tests of features between label groups, as one aggregation.

The feature columns are unpivoted so that a single ``groupBy`` over the
feature name gathers each group's size, mean and sample variance. The
two-sided p-value is the regularized incomplete beta function
``I(df / (df + t^2); df / 2, 1 / 2)``, evaluated on the executors by the
Apache Commons Math library that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.profiling import unpivot


def two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x.cast("double"), (df / 2).cast("double"), F.lit(0.5)
    )
    return F.when(t.isNotNull() & df.isNotNull(), beta.cast("double"))


def _moments(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    long = df.select(F.col(label).cast("int").alias("_g"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_g"], cols, "Var1", "v"
    ).where(F.col("v").isNotNull())
    g0, g1 = F.col("_g") == 0, F.col("_g") == 1
    return long.groupBy("Var1").agg(
        F.count_if(g0).cast("double").alias("n0"),
        F.count_if(g1).cast("double").alias("n1"),
        F.avg(F.when(g0, F.col("v"))).alias("m0"),
        F.avg(F.when(g1, F.col("v"))).alias("m1"),
        F.var_samp(F.when(g0, F.col("v"))).alias("v0"),
        F.var_samp(F.when(g1, F.col("v"))).alias("v1"),
    )


def _ordered(result: DataFrame, cols: list[str]) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("Var1"))
    return result.orderBy(pos)


def welch_ttest(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Unequal-variance t-test per column, group 0 minus group 1: ``Var1, Var2, tvalue, pvalue``."""
    m = _moments(df, cols, label)
    a, b = F.col("v0") / F.col("n0"), F.col("v1") / F.col("n1")
    valid = (F.col("n0") >= 2) & (F.col("n1") >= 2) & ((a + b) > 0)
    t = F.when(valid, (F.col("m0") - F.col("m1")) / F.sqrt(a + b))
    dof = F.when(valid, F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n0") - 1) + F.pow(b, 2) / (F.col("n1") - 1)))
    out = m.select("Var1", F.lit(label).alias("Var2"), t.alias("tvalue"), dof.alias("_df"))
    return _ordered(out.select("Var1", "Var2", "tvalue", two_sided_p(F.col("tvalue"), F.col("_df")).alias("pvalue")), cols)


def pooled_ttest(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Equal-variance t-test per column: ``Var1, Var2, tvalue, df, pvalue``."""
    m = _moments(df, cols, label)
    dof = F.col("n0") + F.col("n1") - 2
    # a group of one row has no variance of its own and adds nothing
    v0, v1 = F.coalesce("v0", F.lit(0.0)), F.coalesce("v1", F.lit(0.0))
    sp2 = F.try_divide((F.col("n0") - 1) * v0 + (F.col("n1") - 1) * v1, dof)
    valid = (dof >= 1) & (sp2 > 0) & (F.col("n0") >= 1) & (F.col("n1") >= 1)
    t = F.when(valid, (F.col("m0") - F.col("m1")) / F.sqrt(sp2 * (1 / F.col("n0") + 1 / F.col("n1"))))
    out = m.select("Var1", F.lit(label).alias("Var2"), t.alias("tvalue"), dof.alias("df"))
    return _ordered(out.select("Var1", "Var2", "tvalue", "df", two_sided_p(F.col("tvalue"), F.col("df")).alias("pvalue")), cols)


def insignificant(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Tests whose p-value is at least ``alpha``; NULL p-values are left out."""
    return tests.where(F.col("pvalue") >= F.lit(alpha))
