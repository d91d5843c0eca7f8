"""Per-user churn features and labels: the training snapshot and its building blocks.

Plan shape
----------
Snapshots are built from single events, since few repeat within a day:

1. Each event is matched with the typed catalog on ``product_id``. The join
   carries no broadcast hint: Spark broadcasts the catalog only while its measured
   size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks
   at run time), and falls back to a skew-aware sort-merge join beyond it.
2. The narrow rows are dealt out by user once, to as many tasks as the session has
   shuffle partitions. Sums and distinct values are then collected together, per user
   and segment of time, and only these are copied for each requested date
   (see ``_segment_aggregates``).
3. Users with a large share of all events, such as crawler accounts, have their
   products spread over all tasks, so no task holds such a user's set.

Period rules (``as_of`` is the end of the evaluation period)::

    cutoff   = as_of  - eval_months
    lookback = [cutoff - pre_months, cutoff)
    trend    = [cutoff - 1 month,    cutoff)
    lifetime = everything before cutoff
    evaluate = [cutoff, as_of)
"""

from __future__ import annotations

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import is_purchase, month_key, months_between_keys

# Measure names of the lookback block, in snapshot order; the trend block
# repeats them with the suffix ``_last_month``.
PERIOD_MEASURES = [
    "nb_visits",
    "nb_purchase",
    "amount_purchase",
    "nb_products_seen",
    "nb__distinct_products",
    "nb_distinct_category0",
    "nb_distinct_category1",
    "nb_distinct_category2",
    "nb_distinct_product_purchased",
    "nb_distinct_category_purchased",
]
TREND_SUFFIX = "_last_month"
LIFETIME_MEASURES = [
    "nb_associated_months",
    "nb_days_last_activity",
    "nb_days_last_purchase",
    "nb_active_months",
    "nb_active_purchase_months",
    "nb_purchase_total",
    "amount_purchase_total",
]
LABELS = [
    "no_activity_evaluation_period",
    "amount_purchase_evaluation_period",
    "no_purchase_evaluation_period",
]
# The 27 model features, in snapshot order.
FEATURES = PERIOD_MEASURES + [m + TREND_SUFFIX for m in PERIOD_MEASURES] + LIFETIME_MEASURES
SNAPSHOT_COLUMNS = ["user_id"] + FEATURES + LABELS
AMOUNT_COLUMNS = ["amount_purchase", "amount_purchase" + TREND_SUFFIX, "amount_purchase_total"]
CHURN_LABEL = "no_activity_evaluation_period"

MONEY = "decimal(28,2)"
# Recency given to a user who never bought anything.
NO_PURCHASE_DAYS = 99999
# The segments between so many dates fit the bits of a bigint.
MOST_BOUNDS = 62
# Users with more than one in so many events are busy.
BUSY_SHARE = 1000


def shift_months(d: date, months: int) -> date:
    """Calendar month arithmetic that clamps to the month's last day (31 May - 3 = 28 Feb)."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def to_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


@dataclass(frozen=True)
class Periods:
    """The four periods of one snapshot, as dates (half-open ranges)."""

    as_of: date
    cutoff: date
    lookback_start: date
    trend_start: date

    @classmethod
    def ending(cls, as_of: date | str, pre_months: int = 4, eval_months: int = 3) -> "Periods":
        end = to_date(as_of)
        cutoff = shift_months(end, -eval_months)
        return cls(end, cutoff, shift_months(cutoff, -pre_months), shift_months(cutoff, -1))


def daily_activity(events: DataFrame, before: date | None = None, since: date | None = None) -> DataFrame:
    """One row per (user, product, day): ``events`` and ``purchases`` counts.

    Rows without a user or timestamp are dropped; repeats count. The optional
    bounds become scan filters that Parquet can use to skip row groups.
    """
    ts = F.col("event_timestamp")
    cond = F.col("user_id").isNotNull() & ts.isNotNull()
    if before is not None:
        cond = cond & (ts < F.lit(before).cast("timestamp_ntz"))
    if since is not None:
        cond = cond & (ts >= F.lit(since).cast("timestamp_ntz"))
    return (
        events.where(cond)
        .groupBy("user_id", "product_id", F.to_date(ts).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_purchase()).alias("purchases"))
    )


def single_activity(events: DataFrame, before: date | None = None, since: date | None = None) -> DataFrame:
    """The columns of ``daily_activity``, with one row per event."""
    ts = F.col("event_timestamp")
    cond = F.col("user_id").isNotNull() & ts.isNotNull()
    if before is not None:
        cond = cond & (ts < F.lit(before).cast("timestamp_ntz"))
    if since is not None:
        cond = cond & (ts >= F.lit(since).cast("timestamp_ntz"))
    return events.where(cond).select(
        "user_id", "product_id", F.to_date(ts).alias("event_date"), F.lit(1).cast("bigint").alias("events"), is_purchase().cast("bigint").alias("purchases")
    )


def dealt_out(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """All rows of a user, or other key, in one task; in as many tasks as the session has shuffle partitions.

    With the number left open, adaptive execution joins parts up to a size that
    is measured compressed, and the aggregation of one takes gigabytes.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def busy_users(activity: DataFrame) -> list[int]:
    """The users with more than a thousandth of all events, a thousand at most; estimated in one pass that moves no events."""
    found = activity.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(user_id, {BUSY_SHARE}, {16 * BUSY_SHARE})").alias("top")).first()
    return sorted(t["item"] for t in found["top"] or [] if t["count"] * BUSY_SHARE > found["n"])


def with_catalog(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join activity with the typed catalog.

    ``catalog_product_id`` is the catalog-side key: non-null exactly when the
    product is known. Unknown and missing products keep their rows.
    """
    cat = catalog.select(
        F.col("product_id").alias("catalog_product_id"),
        "category_id_0",
        "category_id_1",
        "category_id_2",
        "price",
    )
    return daily.join(cat, daily["product_id"] == cat["catalog_product_id"], "left")


# Distinct-count measures of a period: (name, which rows count, value column).
_DISTINCT_PERIOD = [
    ("nb__distinct_products", "matched", "catalog_product_id"),
    ("nb_distinct_category0", "matched", "category_id_0"),
    ("nb_distinct_category1", "matched", "category_id_1"),
    ("nb_distinct_category2", "matched", "category_id_2"),
    ("nb_distinct_product_purchased", "bought", "catalog_product_id"),
    ("nb_distinct_category_purchased", "bought", "category_id_0"),
]


def _period_sums(inside: Column, suffix: str = "") -> list[Column]:
    """The four additive activity measures over the rows where ``inside`` holds."""
    matched = inside & F.col("catalog_product_id").isNotNull()
    priced = inside & F.col("price").isNotNull()
    return [
        F.sum(F.when(inside, F.col("events")).otherwise(0)).alias("nb_visits" + suffix),
        F.sum(F.when(inside, F.col("purchases")).otherwise(0)).alias("nb_purchase" + suffix),
        F.sum(F.when(priced, F.col("price").cast(MONEY) * F.col("purchases"))).cast(MONEY).alias("amount_purchase" + suffix),
        F.sum(F.when(matched, F.col("events")).otherwise(0)).alias("nb_products_seen" + suffix),
    ]


def _lifetime_sums(inside: Column) -> list[Column]:
    bought = inside & (F.col("purchases") > 0)
    priced = inside & F.col("price").isNotNull()
    return [
        F.min(F.when(inside, F.col("event_date"))).alias("_first_date"),
        F.max(F.when(inside, F.col("event_date"))).alias("_last_date"),
        F.max(F.when(bought, F.col("event_date"))).alias("_last_purchase_date"),
        F.sum(F.when(inside, F.col("purchases"))).alias("nb_purchase_total"),
        F.sum(F.when(priced, F.col("price").cast(MONEY) * F.col("purchases"))).cast(MONEY).alias("amount_purchase_total"),
    ]


def _distinct_pairs(periods: list[tuple[Column, str]], lifetime: Column | None) -> tuple[Column, list[str]]:
    """The (measure, value) pairs one activity row adds to the distinct counts.

    Only pairs whose condition holds and whose value is non-null are emitted,
    so a row yields a few pairs instead of one copy per measure.
    """
    names: list[str] = []
    entries: list[Column] = []

    def add(name: str, cond: Column, value: Column) -> None:
        names.append(name)
        pair = F.struct(F.lit(len(names) - 1).alias("m"), value.cast("bigint").alias("v"))
        entries.append(F.when(cond & value.isNotNull(), pair))

    for inside, suffix in periods:
        matched = inside & F.col("catalog_product_id").isNotNull()
        bought = matched & (F.col("purchases") > 0)
        for name, kind, value in _DISTINCT_PERIOD:
            add(name + suffix, matched if kind == "matched" else bought, F.col(value))
    if lifetime is not None:
        month = month_key("event_date")
        add("nb_active_months", lifetime, month)
        add("nb_active_purchase_months", lifetime & (F.col("purchases") > 0), month)
    return F.array_compact(F.array(*entries)), names


def distinct_counts(rows: DataFrame, keys: list[str], pairs: Column, names: list[str]) -> DataFrame:
    """Exact distinct counts per key: dedupe (key, measure, value), then count per measure.

    Both steps are hash aggregations with map-side combine on keys that
    include the value, so a user with millions of distinct products is
    spread over many tasks and no task holds a user's set of values.
    """
    exploded = rows.select(*keys, F.explode(pairs).alias("p")).select(*keys, F.col("p.m").alias("m"), F.col("p.v").alias("v"))
    unique = exploded.distinct()
    return unique.groupBy(*keys).agg(*[F.count_if(F.col("m") == i).alias(n) for i, n in enumerate(names)])


def _lifetime_columns(cutoff: Column, purchase_default: int | None) -> list[Column]:
    last_purchase = F.datediff(cutoff, F.col("_last_purchase_date")).cast("bigint")
    if purchase_default is not None:
        last_purchase = F.coalesce(last_purchase, F.lit(purchase_default).cast("bigint"))
    return [
        months_between_keys("_first_date", "_last_date").alias("nb_associated_months"),
        F.datediff(cutoff, F.col("_last_date")).cast("bigint").alias("nb_days_last_activity"),
        last_purchase.alias("nb_days_last_purchase"),
        F.coalesce(F.col("nb_active_months"), F.lit(0)).cast("bigint").alias("nb_active_months"),
        F.coalesce(F.col("nb_active_purchase_months"), F.lit(0)).cast("bigint").alias("nb_active_purchase_months"),
        F.col("nb_purchase_total").cast("bigint").alias("nb_purchase_total"),
        F.col("amount_purchase_total").cast(MONEY).alias("amount_purchase_total"),
    ]


def _bounds(periods: list[Periods]) -> list[date]:
    """The dates at which any period begins or ends."""
    return sorted({b for p in periods for b in (p.lookback_start, p.trend_start, p.cutoff, p.as_of)})


def _segment_aggregates(enriched: DataFrame, periods: list[Periods], keys: list[str], busy: list[int]) -> DataFrame:
    """Sums and distinct counts of snapshots, from what each user did in each segment of time.

    A segment runs from one date at which any period begins or ends to the next,
    so it lies wholly inside or outside each period. A distinct value is kept once
    per user, with a bit for each segment in which it was seen. The rows are dealt
    out by user once, before they are copied per value or snapshot, so no copy is moved.
    The products of ``busy`` users are dealt out by product; they have few other values.
    """
    bounds = _bounds(periods)
    segment = sum(((F.col("event_date") >= F.lit(b)).cast("int") for b in bounds), F.lit(0))
    rows = enriched.withColumn("segment", segment)
    always = F.lit(True)

    def bits(since: date, until: date) -> Column:
        """The segments from one bound to another."""
        return F.lit(sum(1 << i + 1 for i, b in enumerate(bounds) if since <= b < until)).cast("bigint")

    def for_each_period(df: DataFrame, segments: Callable[[Column], Column]) -> DataFrame:
        """A copy of each row for every snapshot in whose ``segments`` it was seen."""
        dated = F.array(
            *[
                F.struct(
                    F.lit(p.as_of).alias("as_of"),
                    F.lit(p.cutoff).alias("cutoff"),
                    bits(p.lookback_start, p.cutoff).alias("lookback"),
                    bits(p.trend_start, p.cutoff).alias("trend"),
                    (bits(date.min, p.cutoff) + 1).alias("lifetime"),
                    (bits(date.min, p.as_of) + 1).alias("whole"),
                )
                for p in periods
            ]
        )
        chosen = F.filter(dated, lambda p: F.col("seen").bitwiseAND(segments(p)) != 0)
        return df.select("*", F.explode(chosen).alias("_p")).select(*df.columns, "_p.*")

    def within(seen: str, period: str) -> Column:
        return F.col(seen).bitwiseAND(F.col(period)) != 0

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("segment"))
    in_lookback, in_trend, in_lifetime = (within("seen", p) for p in ("lookback", "trend", "lifetime"))
    # Products and categories count only in the lookback of some snapshot.
    looked = [i + 1 for i, b in enumerate(bounds) if any(min(p.lookback_start, p.trend_start) <= b < p.cutoff for p in periods)]
    known = F.col("catalog_product_id").isNotNull() & F.col("segment").isin(looked)
    bought, day = F.col("purchases") > 0, F.col("event_date")
    # What a user's rows are gathered by: values whose distinct numbers are counted (categories
    # only of known products), and sums per segment. All share one narrow row: (kind, value, number).
    values = {v: F.when(known, F.col(v)) for v in ("catalog_product_id", "category_id_0", "category_id_1", "category_id_2")} | {"month": month_key(day)}
    sums = {
        "nb_visits": F.col("events"),
        "nb_purchase": F.when(bought, F.col("purchases")),
        "nb_products_seen": F.when(known, F.col("events")),
        "amount_purchase": F.when(bought, (F.col("price").cast(MONEY) * 100).cast("bigint") * F.col("purchases")),  # in cents
    }
    is_busy = F.col("user_id").isin(busy)
    if busy:
        values["catalog_product_id"] = F.when(known & ~is_busy, F.col("catalog_product_id"))
    kinds = {name: F.col("m") == i for i, name in enumerate([*values, *sums])}
    summed = F.col("m") >= len(values)
    entries = [(v, v, F.lit(0)) for v in values.values()] + [(n, F.col("segment"), n) for n in sums.values()]
    pairs = F.array_compact(F.array(*[
        F.when(given.isNotNull(), F.struct(F.lit(i).alias("m"), v.cast("bigint").alias("v"), n.cast("bigint").alias("n"))) for i, (given, v, n) in enumerate(entries)
    ]))

    def total(inside: Column, name: str) -> Column:
        whole = F.sum(F.when(kinds[name] & inside, F.col("n")))
        return (whole.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY) if name == "amount_purchase" else F.coalesce(whole, F.lit(0))

    def count(value: str, seen: str, period: str) -> Column:
        return F.count_if(kinds[value] & within(seen, period))

    marks = [F.bit_or(bit).alias("seen"), F.bit_or(F.when(bought, bit).otherwise(0)).alias("bought")]
    exploded = dealt_out(rows).select("user_id", "segment", "event_date", "purchases", F.explode(pairs).alias("p"))
    gathered = exploded.groupBy("user_id", F.col("p.m").alias("m"), F.col("p.v").alias("v")).agg(
        *marks, F.sum("p.n").alias("n"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    measures = ["nb_visits", "nb_purchase", "amount_purchase", "nb_products_seen"]
    found = for_each_period(gathered, lambda p: F.when(summed, p["whole"]).when(kinds["month"], p["lifetime"]).otherwise(p["lookback"])).groupBy(*keys).agg(
        *[total(in_lookback, m).alias(m) for m in measures],
        *[total(in_trend, m).alias(m + TREND_SUFFIX) for m in measures],
        F.min(F.when(kinds["nb_visits"] & in_lifetime, F.col("first"))).alias("_first_date"),
        F.max(F.when(kinds["nb_visits"] & in_lifetime, F.col("last"))).alias("_last_date"),
        F.max(F.when(kinds["nb_purchase"] & in_lifetime, F.col("last"))).alias("_last_purchase_date"),
        total(in_lifetime, "nb_purchase").alias("nb_purchase_total"),
        total(in_lifetime, "amount_purchase").alias("amount_purchase_total"),
        total(~in_lifetime, "nb_visits").alias("_eval_events"),
        total(~in_lifetime, "nb_purchase").alias("_eval_purchases"),
        *[
            count(value, "seen" if kind == "matched" else "bought", period).alias(name + suffix)
            for period, suffix in (("lookback", ""), ("trend", TREND_SUFFIX))
            for name, kind, value in _DISTINCT_PERIOD
        ],
        count("month", "seen", "lifetime").alias("nb_active_months"),
        count("month", "bought", "lifetime").alias("nb_active_purchase_months"),
    )
    if not busy:
        return found
    products = dealt_out(rows.where(is_busy & known), "catalog_product_id").groupBy("user_id", "catalog_product_id").agg(*marks)
    by_product = {
        name + suffix: F.count_if(within("seen" if kind == "matched" else "bought", period))
        for period, suffix in (("lookback", ""), ("trend", TREND_SUFFIX))
        for name, kind, value in _DISTINCT_PERIOD
        if value == "catalog_product_id"
    }
    # One row per busy user and snapshot, so the broadcast does not grow with the events.
    more = for_each_period(products, lambda p: p["lookback"]).groupBy(*keys).agg(*[n.alias(f"_busy_{name}") for name, n in by_product.items()])
    return found.join(F.broadcast(more), keys, "left").withColumns({name: F.col(name) + F.coalesce(f"_busy_{name}", F.lit(0)) for name in by_product})


def snapshots_from_activity(
    enriched: DataFrame,
    periods: list[Periods],
    min_spend: float | None = 35,
    busy: list[int] = (),
) -> DataFrame:
    """Labelled snapshots for one or more evaluation ends, from catalog-enriched activity.

    The activity is first added up per user between the dates at which any
    period begins or ends (see ``_segment_aggregates``); only these sums and
    distinct values are copied per requested date. More dates than one number
    has bits for are dealt with in turn.
    """
    if len(periods) > 1 and len(_bounds(periods)) > MOST_BOUNDS:
        half = len(periods) // 2
        parts = [snapshots_from_activity(enriched, part, min_spend, busy) for part in (periods[:half], periods[half:])]
        return parts[0].union(parts[1])
    keys = ["as_of", "cutoff", "user_id"]
    found = _segment_aggregates(enriched, periods, keys, list(busy))
    agg = found.where(F.col("amount_purchase") > F.lit(min_spend) if min_spend is not None else F.col("nb_visits") > 0)

    lookback = [
        (F.coalesce(F.col(m), F.lit(0)).cast(MONEY) if m.startswith("amount") else F.coalesce(F.col(m), F.lit(0)).cast("bigint")).alias(m)
        for m in PERIOD_MEASURES
    ]
    trend = [
        (F.coalesce(F.col(m + TREND_SUFFIX), F.lit(0)).cast(MONEY) if m.startswith("amount") else F.coalesce(F.col(m + TREND_SUFFIX), F.lit(0)).cast("bigint")).alias(m + TREND_SUFFIX)
        for m in PERIOD_MEASURES
    ]
    lifetime = _lifetime_columns(F.col("cutoff"), NO_PURCHASE_DAYS)
    lifetime = [
        F.coalesce(c, F.lit(0).cast(MONEY) if name == "amount_purchase_total" else F.lit(0).cast("bigint")).alias(name)
        for c, name in zip(lifetime, LIFETIME_MEASURES)
    ]
    eval_events = F.coalesce(F.col("_eval_events"), F.lit(0))
    eval_purchases = F.coalesce(F.col("_eval_purchases"), F.lit(0)).cast("bigint")
    labels = [
        F.when(eval_events == 0, 1).otherwise(0).cast("int").alias("no_activity_evaluation_period"),
        eval_purchases.alias("amount_purchase_evaluation_period"),
        F.when(eval_purchases == 0, 1).otherwise(0).cast("int").alias("no_purchase_evaluation_period"),
    ]
    return agg.select("as_of", F.col("user_id").cast("bigint").alias("user_id"), *lookback, *trend, *lifetime, *labels)


def training_churn(
    events: DataFrame,
    catalog: DataFrame,
    as_of: date | str,
    pre_months: int = 4,
    eval_months: int = 3,
    min_spend: float | None = 35,
) -> DataFrame:
    """The labelled snapshot: one row per user whose lookback spend exceeds ``min_spend``.

    ``events`` are typed events (``clean_events``) and ``catalog`` the typed
    catalog (``clean_products``). Output: ``user_id``, the 27 features and
    the three labels, with no NULLs. ``min_spend=None`` admits every user
    active in the lookback period.
    """
    return rolling_snapshots(events, catalog, [as_of], pre_months, eval_months, min_spend).drop("as_of")


def rolling_snapshots(
    events: DataFrame,
    catalog: DataFrame,
    as_of_dates: list[date | str],
    pre_months: int = 4,
    eval_months: int = 3,
    min_spend: float | None = 35,
) -> DataFrame:
    """One snapshot per evaluation end, computed in one pass: ``as_of`` then the 31 columns.

    Each date's rows equal a separate ``training_churn`` run for that date.
    """
    periods = [Periods.ending(d, pre_months, eval_months) for d in as_of_dates]
    activity = single_activity(events, before=max(p.as_of for p in periods))
    return snapshots_from_activity(with_catalog(activity, catalog), periods, min_spend, busy_users(activity))


def period_activity(
    events: DataFrame,
    catalog: DataFrame,
    start: date | str,
    end: date | str,
    suffix: str = "",
) -> DataFrame:
    """The ten activity measures over ``[start, end)`` for every user active in it.

    No spend filter. Spend is NULL only when none of the user's events in the
    period has a catalog price.
    """
    lo, hi = to_date(start), to_date(end)
    daily = daily_activity(events, before=hi, since=lo)
    enriched = with_catalog(daily, catalog)
    everything = F.lit(True)
    pairs, names = _distinct_pairs([(everything, suffix)], None)
    sums = enriched.groupBy("user_id").agg(*_period_sums(everything, suffix))
    out = sums.join(distinct_counts(enriched, ["user_id"], pairs, names), "user_id", "left")
    cols = [
        (F.col(m + suffix).cast(MONEY) if m.startswith("amount") else F.coalesce(F.col(m + suffix), F.lit(0)).cast("bigint")).alias(m + suffix)
        for m in PERIOD_MEASURES
    ]
    return out.select(F.col("user_id").cast("bigint"), *cols)


def lifetime_features(events: DataFrame, catalog: DataFrame, cutoff: date | str) -> DataFrame:
    """Tenure, recency and lifetime purchase measures over all events before ``cutoff``.

    ``nb_days_last_purchase`` is NULL for a user who never bought.
    """
    c = to_date(cutoff)
    enriched = dealt_out(with_catalog(single_activity(events, before=c), catalog))
    months = enriched.groupBy("user_id", month_key("event_date").alias("month")).agg(*_lifetime_sums(F.lit(True)))
    users = months.groupBy("user_id").agg(
        F.min("_first_date").alias("_first_date"),
        *[F.max(d).alias(d) for d in ("_last_date", "_last_purchase_date")],
        *[F.sum(n).alias(n) for n in ("nb_purchase_total", "amount_purchase_total")],
        F.count(F.lit(1)).alias("nb_active_months"),
        F.count("_last_purchase_date").alias("nb_active_purchase_months"),
    )
    return users.select(F.col("user_id").cast("bigint"), *_lifetime_columns(F.lit(c), None))


def evaluation_activity(events: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Users active in ``[start, end)`` with their event and purchase counts."""
    ts = F.col("event_timestamp")
    lo = F.lit(to_date(start)).cast("timestamp_ntz")
    hi = F.lit(to_date(end)).cast("timestamp_ntz")
    return (
        events.where(F.col("user_id").isNotNull() & (ts >= lo) & (ts < hi))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_purchase()).alias("purchases"))
        .select(F.col("user_id").cast("bigint"), "events", "purchases")
    )


def churned_users(events: DataFrame, catalog: DataFrame, as_of: date | str, pre_months: int = 4, eval_months: int = 3, min_spend: float | None = 35) -> DataFrame:
    """Cohort members with no event in the evaluation period, with spend and last active date."""
    p = Periods.ending(as_of, pre_months, eval_months)
    snap = training_churn(events, catalog, as_of, pre_months, eval_months, min_spend)
    return snap.where(F.col(CHURN_LABEL) == 1).select(
        "user_id",
        "amount_purchase",
        F.date_sub(F.lit(p.cutoff), F.col("nb_days_last_activity").cast("int")).alias("last_activity_date"),
    )


def user_summary(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-user lifetime summary: first/last activity and purchase dates, spend and visits.

    ``total_purchase`` sums the catalog prices of purchases and is NULL when
    no purchase has a price.
    """
    enriched = with_catalog(daily_activity(events), catalog)
    bought = F.col("purchases") > 0
    return enriched.groupBy("user_id").agg(
        F.min("event_date").alias("first_activity_date"),
        F.min(F.when(bought, F.col("event_date"))).alias("first_purchase_date"),
        F.max("event_date").alias("last_activity_date"),
        F.max(F.when(bought, F.col("event_date"))).alias("last_purchase_date"),
        F.sum(F.when(bought & F.col("price").isNotNull(), F.col("price").cast(MONEY) * F.col("purchases"))).cast(MONEY).alias("total_purchase"),
        F.sum("events").cast("bigint").alias("total_visit"),
    ).select(F.col("user_id").cast("bigint"), "first_activity_date", "first_purchase_date", "last_activity_date", "last_purchase_date", "total_purchase", "total_visit")


def average_activity_breaks(events: DataFrame, user: str = "user_id", ts: str = "event_timestamp") -> DataFrame:
    """Mean gap in days between a user's consecutive distinct active dates.

    The gaps telescope, so their mean is ``(last - first) / (active dates - 1)``:
    two aggregations (dedupe to user-days, then per user) and no window, which
    keeps a very active user from landing whole in one task. NULL with one date.
    """
    days = (
        events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(user).alias("user_id"), F.to_date(F.col(ts)).alias("d"))
        .distinct()
    )
    per_user = days.groupBy("user_id").agg(F.min("d").alias("first"), F.max("d").alias("last"), F.count(F.lit(1)).alias("n"))
    return per_user.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.when(F.col("n") > 1, F.datediff("last", "first").cast("double") / (F.col("n") - 1)).alias("average_activity_breaks"),
    )


def approx_distinct_seen(events: DataFrame, catalog: DataFrame, start: date | str, end: date | str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct products and categories seen per user in ``[start, end)``.

    A one-level aggregation with sketches of bounded size per user, for logs
    whose extreme users make exact distinct counts expensive. Small sketches
    list what they have seen, so small counts are exact; with 2^14 registers
    larger ones are within 5%.
    """
    lo, hi = to_date(start), to_date(end)
    daily = daily_activity(events, before=hi, since=lo)
    matched = with_catalog(daily, catalog).where(F.col("catalog_product_id").isNotNull())
    counted = {
        "nb__distinct_products": "catalog_product_id",
        "nb_distinct_category0": "category_id_0",
        "nb_distinct_category1": "category_id_1",
        "nb_distinct_category2": "category_id_2",
    }
    return matched.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).cast("bigint").alias(name) for name, column in counted.items()]
    )
