"""Retention by sign-up month, and how the churn rate depends on the churn definition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import month_key
from churnlens.operators.snapshot import MONEY, dealt_out, shift_months, single_activity, to_date, with_catalog


def cohort_retention(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active users, purchases and revenue per cohort (month of a user's first event) and month since then.

    The log is reduced to one row per user and month before any month is compared.
    """
    months = (
        dealt_out(with_catalog(single_activity(events), catalog))
        .groupBy("user_id", F.trunc("event_date", "month").alias("month"))
        .agg(F.sum("purchases").alias("purchases"), F.sum(F.col("price").cast(MONEY) * F.col("purchases")).alias("revenue"))
    )
    placed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = (month_key("month") - month_key("cohort_month")).cast("int")
    totals = placed.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    # Every user of a cohort is active in its first month.
    cohort_users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return totals.withColumn("cohort_users", cohort_users).select(
        "cohort_month", "months_since", "cohort_users", "active_users", "purchases", "revenue",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def churn_definition_sweep(
    events: DataFrame, catalog: DataFrame, as_of: date | str, pre_months: list[int], eval_months: list[int], min_spend: float = 35
) -> DataFrame:
    """Cohort size, churned users and those who came back, for every pair of lookback and evaluation length.

    ``as_of`` is the first day of a month, so every period consists of whole
    months: one aggregation keeps each user's spend per month, which serves
    all pairs.
    """
    end = to_date(as_of)
    if end.day != 1:
        raise ValueError(f"as_of must be the first day of a month: {end}")
    span = max(pre_months) + max(eval_months)
    rows = dealt_out(with_catalog(single_activity(events, since=shift_months(end, -span)), catalog))
    # 1 is the month before as_of; 0 or less is as_of and later.
    ago = F.lit(end.year * 12 + end.month) - month_key("event_date")
    spend = F.col("price").cast(MONEY) * F.col("purchases")
    users = rows.groupBy("user_id").agg(
        F.min(F.when(ago > 0, ago)).alias("last_active"),
        F.max(ago <= 0).alias("came_back"),
        *[F.coalesce(F.sum(F.when(ago == m, spend)), F.lit(0)).cast(MONEY).alias(f"spend_{m}") for m in range(1, span + 1)],
    )
    pairs = [(p, e) for p in pre_months for e in eval_months]
    entries = []
    for p, e in pairs:
        total = sum((F.col(f"spend_{m}") for m in range(e + 1, e + p + 1)), F.lit(0))
        entries.append(F.struct(F.lit(p).alias("pre_months"), F.lit(e).alias("eval_months"), (total > min_spend).alias("member")))
    members = users.select("last_active", "came_back", F.explode(F.array(*entries)).alias("d")).where("d.member")
    churned = F.col("last_active") > F.col("d.eval_months")
    counts = members.groupBy("d.pre_months", "d.eval_months").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(churned).alias("churned"), F.count_if(churned & F.col("came_back")).alias("returned")
    )
    wanted = events.sparkSession.createDataFrame(pairs, "pre_months int, eval_months int")
    return (
        wanted.join(counts, ["pre_months", "eval_months"], "left")
        .fillna(0, ["users", "churned", "returned"])
        .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("users")))
        .withColumn("return_rate", F.try_divide(F.col("returned").cast("double"), F.col("churned")))
    )
