"""The training snapshot against worked rows and a plain per-user calculation."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, snapshot
from churnlens.plans import io_jobs
from churnlens.plans import snapshot_jobs as sj

# Made-up events on the borders of all periods, and catalog rows with gaps.
CATALOG = [(1, "9.0", 38, 166, "20.04"), (2, "5.0", 37, 109, "14.96"), (3, None, 37, 110, "35.01"), (4, "5.0", 40, 200, "\t")]
EVENTS = """1,2014-01-31 09:00:00,product_page,1|1,2014-04-01 00:00:00,buy_order,1|1,2014-07-01 00:00:00,buy_order,1|1,2014-07-01 00:00:00,seller_page,
1,2014-08-01 00:00:00,buy_order,2|2,2014-05-10 12:00:00,buy_order,1|2,2014-05-11 12:00:00,buy_order,2|3,2014-06-30 23:59:59,buy_order,3
3,2014-11-01 00:00:00,product_page,1|4,2013-07-15 08:00:00,buy_order,2|4,2014-06-05 10:00:00,buy_order,4|4,2014-07-20 10:00:00,buy_order,99
4,2014-07-31 23:00:00,buy_order,1|4,2014-07-31 23:00:00,buy_order,1|4,2014-10-31 23:59:59,seller_page,|5,2014-06-01 10:00:00,buy_order,4
6,2014-03-31 23:59:59,buy_order,3|6,2014-05-01 10:00:00,product_page,3|7,,buy_order,3|,2014-06-01 10:00:00,buy_order,3"""
# User, lookback, last month, lifetime and labels, worked out by hand.
WORKED = [
    "1 3 2 40.08 2 1 1 1 1 1 1 2 1 20.04 1 1 1 1 1 1 1 6 31 31 3 2 2 40.08 0 1 0",
    "3 1 1 35.01 1 1 0 1 1 1 0 0 0 0.00 0 0 0 0 0 0 0 0 32 32 1 1 1 35.01 1 0 1",
    "4 4 4 40.08 3 2 2 2 2 2 2 3 3 40.08 2 1 1 1 1 1 1 12 1 1 3 3 5 55.04 0 0 1",
]


def test_snapshot_gives_the_worked_rows(spark):
    rows = [line.split(",") for line in EVENTS.replace("\n", "|").split("|")]
    events = [(int(u) if u else None, datetime.fromisoformat(t) if t else None, kind, int(p) if p else None, "10.0") for u, t, kind, p in rows]
    log = spark.createDataFrame(events, "user_id bigint, event_timestamp timestamp_ntz, event_type string, product_id bigint, seller_id string")
    catalog = spark.createDataFrame(CATALOG, "product_id bigint, category_id_0 string, category_id_1 int, category_id_2 int, price string")
    found = snapshot.training_churn(cleaning.clean_events(log), cleaning.clean_products(catalog), "2014-11-01", 4, 3, 35)
    assert found.columns == snapshot.SNAPSHOT_COLUMNS
    assert sorted(" ".join(map(str, row)) for row in found.collect()) == WORKED


def _period(events: list, prices: dict) -> list:
    """The ten measures of one user's events in one period."""
    known = [(p, prices[p]) for _, _, p in events if p in prices]
    bought = [(p, prices[p]) for _, kind, p in events if kind == "buy_order" and p in prices]
    kinds = lambda rows, i: len({c[i] for _, c in rows} - {None})
    amounts = [c[3] for _, c in bought if c[3] is not None]
    return [len(events), sum(k == "buy_order" for _, k, _ in events), sum(amounts, Decimal(0)), len(known), len(dict(known)),
            *[kinds(known, i) for i in range(3)], len(dict(bought)), kinds(bought, 0)]


def _by_hand(spark, data_dir: str, as_of: date, cutoff: date, start: date, trend: date) -> set:
    prices = {r["product_id"]: tuple(r)[1:] for r in sj.typed_catalog(spark, data_dir).collect()}
    users = defaultdict(list)
    for r in sj.typed_events(spark, data_dir).collect():
        if r["user_id"] is not None and r["event_timestamp"].date() < as_of:
            users[r["user_id"]].append((r["event_timestamp"].date(), r["event_type"], r["product_id"]))
    out = set()
    for user, events in users.items():
        past = [e for e in events if e[0] < cutoff]
        recent = _period([e for e in past if e[0] >= start], prices)
        if recent[2] <= 35:
            continue
        days, buys = [e[0] for e in past], [e[0] for e in past if e[1] == "buy_order"]
        month = lambda d: d.year * 12 + d.month
        total, later = _period(past, prices), [e for e in events if e[0] >= cutoff]
        purchases = sum(e[1] == "buy_order" for e in later)
        lifetime = [month(max(days)) - month(min(days)), (cutoff - max(days)).days, (cutoff - max(buys)).days,
                    len(set(map(month, days))), len(set(map(month, buys))), total[1], total[2]]
        row = [user, *recent, *_period([e for e in past if e[0] >= trend], prices), *lifetime, int(not later), purchases, int(not purchases)]
        out.add(tuple(float(v) for v in row))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_snapshots_match_a_calculation_per_user(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _by_hand(spark, data_dir, date(2014, 11, 1), date(2014, 8, 1), date(2014, 4, 1), date(2014, 7, 1))
    found = [tuple(map(float, r)) for r in sj.training_snapshot(spark, data_dir).collect()]
    assert len(found) == len(want) > 10 and set(found) == want


def test_feature_blocks_equal_the_snapshot(spark, small_dir):
    whole = sj.training_snapshot(spark, small_dir)
    for block in (sj.activity_features, sj.trend_features, sj.lifetime_features):
        part = block(spark, small_dir)
        # the snapshot has 0 where a block has no amount
        of_users = part.join(whole.select("user_id"), "user_id").select([F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in part.dtypes])
        assert of_users.count() > 10 and of_users.exceptAll(whole.select(part.columns)).count() == 0


def test_exported_scoring_rows_equal_the_scoring_snapshot(spark, small_dir):
    exported, wanted = io_jobs.export_prediction_data(spark, small_dir), sj.scoring_snapshot(spark, small_dir)
    assert exported.columns == wanted.columns
    assert {tuple(map(str, r)) for r in exported.collect()} == {tuple(map(str, r)) for r in wanted.collect()}


def test_snapshot_has_no_nulls(spark, odd_dir):
    got = sj.training_snapshot(spark, odd_dir)
    nulls = got.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in got.columns]).first().asDict()
    assert all(v == 0 for v in nulls.values())


def test_rolling_snapshots_equal_single_runs(spark, small_dir):
    ev, cat = sj.typed_events(spark, small_dir), sj.typed_catalog(spark, small_dir)
    dates = ["2014-06-01", "2014-09-01", "2014-11-01"]
    rolled = snapshot.rolling_snapshots(ev, cat, dates)
    for d in dates:
        single = snapshot.training_churn(ev, cat, d)
        one = rolled.where(F.col("as_of") == F.lit(d).cast("date")).drop("as_of")
        assert one.exceptAll(single).count() == 0 and single.exceptAll(one).count() == 0


def test_events_after_evaluation_end_change_nothing(spark, small_dir):
    ev, cat = sj.typed_events(spark, small_dir), sj.typed_catalog(spark, small_dir)
    late = ev.where(F.col("event_timestamp") >= F.lit("2014-11-01").cast("timestamp_ntz"))
    base = snapshot.training_churn(ev, cat, "2014-11-01")
    doubled = snapshot.training_churn(ev.unionByName(late), cat, "2014-11-01")
    assert base.exceptAll(doubled).count() == 0 and doubled.exceptAll(base).count() == 0


def test_trend_never_exceeds_lookback(spark, small_dir):
    got = sj.training_snapshot(spark, small_dir)
    bad = got.where(
        (F.col("nb_visits_last_month") > F.col("nb_visits"))
        | (F.col("nb__distinct_products_last_month") > F.col("nb__distinct_products"))
        | ((F.col("no_activity_evaluation_period") == 1) & (F.col("amount_purchase_evaluation_period") > 0))
    )
    assert bad.count() == 0


def test_month_shift_clamps_to_month_end():
    from datetime import date

    assert snapshot.shift_months(date(2014, 5, 31), -3) == date(2014, 2, 28)
    p = snapshot.Periods.ending("2014-11-01", 4, 3)
    assert (p.cutoff, p.lookback_start, p.trend_start) == (date(2014, 8, 1), date(2014, 4, 1), date(2014, 7, 1))


def test_plan_needs_no_python_and_no_cross_join(spark, small_dir):
    plan = sj.training_snapshot(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rolling_snapshots_move_no_copies_per_value(spark, small_dir):
    dates = [date(2014, 9, 1), date(2014, 10, 1), date(2014, 11, 1)]
    rolled = snapshot.rolling_snapshots(sj.typed_events(spark, small_dir), sj.typed_catalog(spark, small_dir), dates)
    plan = rolled._jdf.queryExecution().executedPlan().toString()
    dealt_by = {tuple(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)}
    assert ("user_id",) in dealt_by
    assert dealt_by <= {("product_id",), ("catalog_product_id",), ("user_id",), ("as_of", "cutoff", "user_id")}


def test_many_dates_are_dealt_with_in_turn(spark, small_dir, monkeypatch):
    ev, cat = sj.typed_events(spark, small_dir), sj.typed_catalog(spark, small_dir)
    dates = [date(2014, 9, 1), date(2014, 9, 15), date(2014, 11, 1)]
    at_once = sorted(snapshot.rolling_snapshots(ev, cat, dates).collect())
    monkeypatch.setattr(snapshot, "MOST_BOUNDS", 5)
    assert at_once and sorted(snapshot.rolling_snapshots(ev, cat, dates).collect()) == at_once


def test_users_with_many_events_get_the_same_counts_without_meeting_in_one_task(spark, medium_dir):
    activity = snapshot.single_activity(sj.typed_events(spark, medium_dir))
    most = activity.groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    busy = snapshot.busy_users(activity)
    assert most in busy
    periods = [snapshot.Periods.ending(d) for d in ("2014-10-01", "2014-11-01")]
    rows = snapshot.with_catalog(activity, sj.typed_catalog(spark, medium_dir))
    apart, together = (snapshot.snapshots_from_activity(rows, periods, None, some) for some in (busy, []))
    assert apart.count() == together.count() > 0 == apart.exceptAll(together).count()


@pytest.mark.parametrize("dates", [["2014-11-01"], ["2014-10-01", "2014-11-01"]])
def test_users_are_dealt_to_a_set_number_of_tasks(spark, medium_dir, dates):
    found = snapshot.rolling_snapshots(sj.typed_events(spark, medium_dir), sj.typed_catalog(spark, medium_dir), dates)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_snapshot_moves_events_by_user_once(spark, small_dir):
    events, catalog = sj.typed_events(spark, small_dir), sj.typed_catalog(spark, small_dir)
    activity = snapshot.single_activity(events)
    periods = [snapshot.Periods.ending("2014-11-01")]
    built = snapshot.snapshots_from_activity(snapshot.with_catalog(activity, catalog), periods)
    assert built._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 1
    assert len(re.findall(r"FileScan .*event_timestamp", built._jdf.queryExecution().executedPlan().toString())) == 1
