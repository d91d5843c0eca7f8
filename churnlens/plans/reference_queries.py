"""Plain-SQL statements of the jobs whose result SQL can state, keyed by job name.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as independent checks of the Spark plans: the
SQL follows the definitions block by block, while the Spark jobs use fused,
pre-aggregated plans.
"""

from __future__ import annotations

from churnlens import reference_sql
from churnlens.operators import snapshot
from churnlens.plans import snapshot_jobs as sj

OPS = "churnlens.operators"
SOURCES = "churnlens.sources"


def event_lines_sql(kind: str) -> str:
    classified = reference_sql.load(SOURCES, "event_lines")
    if kind == "rejects":
        return f"SELECT file_name, line_number, line, reason FROM ({classified}) WHERE reason IS NOT NULL"
    return f"""
SELECT file_name, line_number,
       CAST(nullif(replace(f1, '"', ''), '') AS BIGINT) AS user_id,
       CASE WHEN f2 <> '' THEN ts END AS event_timestamp,
       nullif(f3, '') AS event_type,
       CAST(nullif(f4, '') AS BIGINT) AS product_id,
       CAST(nullif(regexp_extract(f5, '^([0-9]*)', 1), '') AS BIGINT) AS seller_id
FROM ({classified}) WHERE reason IS NULL
"""


#: Views over stored snapshots that a caller adds to the raw tables, with the jobs that make them.
SNAPSHOT_VIEWS = {"training_churn": sj.training_snapshot, "rolling_snapshots": sj.monthly_snapshots}


def training_snapshot_sql() -> str:
    return "SELECT * FROM training_churn"


def needs_snapshot(sql: str) -> bool:
    """Whether a statement reads one of ``SNAPSHOT_VIEWS``."""
    return any(f"FROM {name}" in sql for name in SNAPSHOT_VIEWS)


def monthly_churn_rates_sql() -> str:
    dates = ", ".join(f"(DATE '{d}')" for d in sj.ROLLING_AS_OF)
    return f"""
WITH snaps AS (SELECT * FROM rolling_snapshots),
dates(as_of) AS (VALUES {dates}),
counts AS (
    SELECT as_of, count(*) AS users,
           count(*) FILTER (WHERE no_activity_evaluation_period = 1) AS churned,
           count(*) FILTER (WHERE no_purchase_evaluation_period = 1) AS no_purchase
    FROM snaps GROUP BY as_of
)
SELECT d.as_of,
       CAST(coalesce(users, 0) AS BIGINT) AS users,
       CAST(coalesce(churned, 0) AS BIGINT) AS churned,
       CAST(coalesce(no_purchase, 0) AS BIGINT) AS no_purchase,
       CASE WHEN coalesce(users, 0) = 0 THEN NULL ELSE CAST(churned AS DOUBLE) / users END AS churn_rate
FROM dates d LEFT JOIN counts c ON c.as_of = d.as_of
"""


def churned_users_sql() -> str:
    p = snapshot.Periods.ending(sj.TRAINING_AS_OF, sj.TRAINING_PRE_MONTHS, sj.TRAINING_EVAL_MONTHS)
    return f"""
WITH s AS ({training_snapshot_sql()})
SELECT s.user_id, s.amount_purchase,
       CAST(max(a.event_timestamp) AS DATE) AS last_activity_date
FROM s JOIN activity_log a ON a.user_id = s.user_id AND a.event_timestamp < TIMESTAMP '{p.cutoff}'
WHERE s.no_activity_evaluation_period = 1
GROUP BY s.user_id, s.amount_purchase
"""


def all_statements() -> dict[str, str]:
    p = snapshot.Periods.ending(sj.TRAINING_AS_OF, sj.TRAINING_PRE_MONTHS, sj.TRAINING_EVAL_MONTHS)
    out = {
        "monthly_churn_rates": monthly_churn_rates_sql(),
        "churned_users": churned_users_sql(),
        "evaluation_activity": reference_sql.load(OPS, "evaluation_activity", start=p.cutoff, end=p.as_of),
        "user_summary": reference_sql.load(OPS, "user_summary"),
        "average_activity_breaks": reference_sql.load(
            OPS, "average_activity_breaks", table="activity_log", user="user_id", ts="event_timestamp"
        ),
        "activity_breaks_on_events": reference_sql.load(OPS, "average_activity_breaks", table="events", user="user_id", ts="ts"),
        "clean_events": reference_sql.load(OPS, "clean_events"),
        "clean_products": reference_sql.load(OPS, "clean_products"),
        "time_dimension": reference_sql.load(OPS, "time_dimension"),
        "preview_events": reference_sql.load(OPS, "preview_events"),
        "latest_change_per_product": reference_sql.load(OPS, "latest_change_per_product"),
        "delete_changed_products": reference_sql.load(OPS, "delete_changed_products"),
        "distinct_changes": reference_sql.load(OPS, "distinct_changes"),
        "catalog_upsert_latest": reference_sql.load(OPS, "catalog_upsert_latest"),
        "catalog_upsert_distinct": reference_sql.load(OPS, "catalog_upsert_distinct"),
        "latest_event_per_user": reference_sql.load(OPS, "latest_event_per_user"),
        "catalog_coverage": reference_sql.load(OPS, "catalog_coverage"),
        "load_event_files": event_lines_sql("events"),
        "event_load_rejects": event_lines_sql("rejects"),
    }
    out.update(profiling_statements())
    out["confusion_matrix"] = confusion_matrix_sql()
    out["classification_metrics"] = classification_metrics_sql()
    out["knn_classify"] = knn_classify_sql()
    out["stream_clean_events"] = out["clean_events"]
    out["stream_user_summary"] = out["user_summary"]
    out["stream_catalog_changes"] = out["catalog_upsert_latest"]
    out["stream_user_month_activity"] = """
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event_type = 'buy_order') AS BIGINT) AS purchases
FROM activity_log WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2"""
    out["stream_inactivity_watch"] = """
WITH l AS (SELECT user_id, max(event_timestamp) AS last_event FROM activity_log
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id),
t AS (SELECT max(last_event) AS t FROM l)
SELECT CAST(user_id AS BIGINT) AS user_id, last_event, CAST(date_diff('day', CAST(last_event AS DATE), CAST(t.t AS DATE)) AS INTEGER) AS idle_days
FROM l, t WHERE last_event < t.t - INTERVAL 3 MONTH"""
    out["run_etl"] = training_snapshot_sql()
    out["read_training_table"] = training_snapshot_sql()
    out["write_clustered_events"] = reference_sql.load(OPS, "clean_events")
    out["shuffled_dataset_export"] = _snapshot_cte() + f"""SELECT CAST(row_number() OVER (ORDER BY {_hash(42)}, user_id) AS BIGINT) AS position,
       user_id, {_hash(42)} AS h FROM s"""
    return out


# ---------------------------------------------------------------------------
# Profiling and sampling statements over the training snapshot.

def _snapshot_cte() -> str:
    amounts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in snapshot.AMOUNT_COLUMNS)
    return f"WITH s AS (SELECT * REPLACE ({amounts}) FROM ({training_snapshot_sql()}))\n"


def _hash(seed: int, key: str = "user_id") -> str:
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


def describe_columns_sql() -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, {i} AS pos, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean,
                   stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
                   quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
                   CAST(max({c}) AS DOUBLE) AS max FROM s"""
        for i, c in enumerate(snapshot.SNAPSHOT_COLUMNS)
    ]
    return _snapshot_cte() + "SELECT * EXCLUDE (pos) FROM (" + "\nUNION ALL\n".join(parts) + ") ORDER BY pos"


def class_balance_sql() -> str:
    return _snapshot_cte() + f"""
SELECT CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY 1"""


def _corr_expr(a: str, b: str) -> str:
    return (
        f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
        f"ELSE greatest(-1.0, least(1.0, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)))) END"
    )


def correlation_matrix_sql() -> str:
    cols = snapshot.SNAPSHOT_COLUMNS[1:]
    parts = [f"SELECT '{a}' AS var1, '{b}' AS var2, {_corr_expr(a, b)} AS corr FROM s" for a in cols for b in cols]
    return _snapshot_cte() + "\nUNION ALL\n".join(parts)


def top_correlated_sql() -> str:
    label = snapshot.CHURN_LABEL
    parts = [f"SELECT '{f}' AS feature, {_corr_expr(f, label)} AS corr FROM s" for f in snapshot.FEATURES]
    return _snapshot_cte() + f""", c AS ({' UNION ALL '.join(parts)})
SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, feature) AS INTEGER) AS rank, feature, corr
FROM c WHERE corr IS NOT NULL ORDER BY rank LIMIT 10"""


def _histogram_sql(value_sql: dict[str, str], by: str | None, bins: int = 10) -> str:
    group = f"{by}, " if by else ""
    long = " UNION ALL ".join(f"SELECT {group}'{f}' AS feature, CAST({v} AS DOUBLE) AS value FROM s" for f, v in value_sql.items())
    groups = f"SELECT DISTINCT {by}, feature FROM long" if by else "SELECT feature FROM r"
    join_by = f"AND g.{by} = c.{by}" if by else ""
    return f""", long AS ({long}),
r AS (SELECT feature, min(value) AS lo_v, max(value) AS hi_v FROM long GROUP BY feature),
c AS (
    SELECT {('l.' + by + ', ') if by else ''}l.feature,
           CASE WHEN r.hi_v > r.lo_v THEN least(CAST(floor((l.value - r.lo_v) * {float(bins)} / (r.hi_v - r.lo_v)) AS INTEGER) + 1, {bins}) ELSE 1 END AS bin,
           count(*) AS users
    FROM long l JOIN r ON r.feature = l.feature GROUP BY ALL
),
g AS (
    SELECT {('x.' + by + ', ') if by else ''}x.feature, r.lo_v, r.hi_v, b.bin
    FROM ({groups}) x JOIN r ON r.feature = x.feature
    JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1})) b ON (r.hi_v > r.lo_v OR b.bin = 1)
)
SELECT {('g.' + by + ', ') if by else ''}g.feature, g.bin,
       CASE WHEN g.hi_v > g.lo_v THEN g.lo_v + (g.bin - 1) * ((g.hi_v - g.lo_v) / {float(bins)}) ELSE g.lo_v END AS lo,
       CASE WHEN g.hi_v > g.lo_v THEN g.lo_v + g.bin * ((g.hi_v - g.lo_v) / {float(bins)}) ELSE g.lo_v END AS hi,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM g LEFT JOIN c ON c.feature = g.feature AND c.bin = g.bin {join_by}"""


def feature_histogram_sql() -> str:
    return _snapshot_cte() + _histogram_sql({f: f for f in snapshot.FEATURES}, None)


def log_histogram_by_label_sql() -> str:
    body = _histogram_sql({"log_visits": "ln(1 + nb_visits)"}, "label")
    sql = f"WITH s0 AS (SELECT * FROM ({training_snapshot_sql()})), s AS (SELECT CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label, nb_visits FROM s0)\n"
    return f"SELECT label, bin, lo, hi, users FROM ({sql}, dummy AS (SELECT 1){body})"


def box_stats_sql() -> str:
    return _snapshot_cte() + f""", v AS (SELECT CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label, ln(1 + nb_visits) AS v FROM s),
q AS (
    SELECT label, count(*) AS users, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY label
),
w AS (
    SELECT q.label, min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
           max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high
    FROM v JOIN q ON q.label = v.label GROUP BY q.label
)
SELECT q.label, CAST(q.users AS BIGINT) AS users, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high,
       CAST((SELECT count(*) FROM v WHERE v.label = q.label AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS BIGINT) AS outliers
FROM q JOIN w ON w.label = q.label"""


def sample_rows_sql() -> str:
    return _snapshot_cte() + f"SELECT * FROM s WHERE {_hash(5)} < 0.05"


def train_test_split_sql() -> str:
    return _snapshot_cte() + f"""
SELECT user_id, CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label,
       CASE WHEN {_hash(42)} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM s"""


def pairwise_points_sql() -> str:
    from churnlens.plans.profiling_jobs import PAIRWISE_COLUMNS

    parts = [
        f"SELECT user_id, CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label, '{a}' AS x_name, CAST({a} AS DOUBLE) AS x, "
        f"'{b}' AS y_name, CAST({b} AS DOUBLE) AS y FROM s WHERE {_hash(5)} < 0.05"
        for a in PAIRWISE_COLUMNS for b in PAIRWISE_COLUMNS if a != b
    ]
    return _snapshot_cte() + "\nUNION ALL\n".join(parts)


def feature_matrix_sql() -> str:
    arr = ", ".join(f"CAST({f} AS DOUBLE)" for f in snapshot.FEATURES)
    return _snapshot_cte() + f"SELECT user_id, [{arr}] AS features, CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label FROM s"


def log_transform_features_sql() -> str:
    arr = ", ".join(f"ln(1 + CAST({f} AS DOUBLE))" for f in snapshot.FEATURES)
    return _snapshot_cte() + f"SELECT user_id, [{arr}] AS features FROM s"


def standardize_sql() -> str:
    stats = ", ".join(
        f"avg({f}) FILTER (WHERE split = 'train') AS m{i}, stddev_pop({f}) FILTER (WHERE split = 'train') AS s{i}"
        for i, f in enumerate(snapshot.FEATURES)
    )
    arr = ", ".join(f"({f} - st.m{i}) / (CASE WHEN st.s{i} = 0 OR st.s{i} IS NULL THEN 1 ELSE st.s{i} END)" for i, f in enumerate(snapshot.FEATURES))
    return _snapshot_cte() + f""", t AS (SELECT *, CASE WHEN {_hash(42)} < 0.2 THEN 'test' ELSE 'train' END AS split FROM s),
st AS (SELECT {stats} FROM t)
SELECT user_id, split, [{arr}] AS features FROM t, st"""


def density_curve_sql() -> str:
    return _snapshot_cte() + """, x AS (SELECT CAST(nb_visits AS DOUBLE) AS x FROM s),
st AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT CAST(range AS INTEGER) AS k, st.lo + range * (st.hi - st.lo) / 199.0 AS gx, st.sd * pow(st.n, -0.2) AS h, st.n AS n, st.sd AS sd
      FROM range(0, 200), st)
SELECT g.k AS point_index, g.gx AS x,
       CASE WHEN g.n < 2 OR g.sd = 0 THEN NULL
            ELSE sum(exp(-pow((g.gx - x.x) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) / g.n END AS density
FROM g, x GROUP BY g.k, g.gx, g.h, g.n, g.sd"""


def profiling_statements() -> dict[str, str]:
    return {
        "describe_columns": describe_columns_sql(),
        "class_balance": class_balance_sql(),
        "correlation_matrix": correlation_matrix_sql(),
        "top_correlated_features": top_correlated_sql(),
        "feature_histogram": feature_histogram_sql(),
        "log_histogram_by_label": log_histogram_by_label_sql(),
        "box_stats": box_stats_sql(),
        "sample_rows": sample_rows_sql(),
        "train_test_split": train_test_split_sql(),
        "pairwise_points": pairwise_points_sql(),
        "feature_matrix": feature_matrix_sql(),
        "log_transform_features": log_transform_features_sql(),
        "standardize": standardize_sql(),
        "density_curve": density_curve_sql(),
    }


# ---------------------------------------------------------------------------
# Rule-based evaluation and exact nearest neighbours.

def _split_cte() -> str:
    return _snapshot_cte() + f", t AS (SELECT *, CASE WHEN {_hash(42)} < 0.2 THEN 'test' ELSE 'train' END AS split, CAST({snapshot.CHURN_LABEL} AS INTEGER) AS label FROM s)\n"


def confusion_matrix_sql() -> str:
    return _split_cte() + """, r AS (SELECT label, CASE WHEN nb_days_last_activity > 30 THEN 1 ELSE 0 END AS p FROM t WHERE split = 'test')
SELECT CAST(count(*) FILTER (WHERE label = 0 AND p = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 0 AND p = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND p = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 1 AND p = 1) AS BIGINT) AS tp
FROM r"""


def classification_metrics_sql() -> str:
    return f"""WITH c AS ({confusion_matrix_sql()})
SELECT CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2 AS auc,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision
FROM c"""


def knn_classify_sql(k: int = 24) -> str:
    feats = snapshot.FEATURES
    stats = ", ".join(
        f"avg({f}) FILTER (WHERE split = 'train') AS m{i}, stddev_pop({f}) FILTER (WHERE split = 'train') AS s{i}" for i, f in enumerate(feats)
    )
    z = ", ".join(f"({f} - st.m{i}) / (CASE WHEN st.s{i} = 0 OR st.s{i} IS NULL THEN 1 ELSE st.s{i} END) AS z{i}" for i, f in enumerate(feats))
    dist = " + ".join(f"(a.z{i} - b.z{i}) * (a.z{i} - b.z{i})" for i in range(len(feats)))
    return _split_cte() + f""", st AS (SELECT {stats} FROM t),
zz AS (SELECT user_id, split, label, {z} FROM t, st),
pairs AS (
    SELECT a.user_id, a.label AS y, b.user_id AS cand, b.label AS cl, sqrt({dist}) AS d
    FROM zz a JOIN zz b ON a.split = 'test' AND b.split = 'train'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, cand) AS rn FROM pairs)
SELECT user_id, any_value(y) AS label, avg(cl) AS probability,
       CAST(CASE WHEN sum(cl) * 2 > count(*) THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ranked WHERE rn <= {k} GROUP BY user_id"""
