"""Structured Streaming jobs over the activity log and catalog edits.

Each job reads a streaming DataFrame, keeps its state in Spark's state
store under a checkpoint folder, and writes to a table folder:

* cleaning is a stateless append to a Parquet file sink, whose commit log
  makes each micro-batch visible exactly once, also after a restart;
* summaries are streaming aggregations keyed by user (or user and month,
  or product): the state store holds one row per key, and each batch appends
  only the keys that it changed, with its number. ``current_rows`` reads the
  newest row of each key. A batch that is repeated after a stop appends the
  same rows again, which changes nothing for readers.

No watermark is set, because late rows of any age must still count; the
state is bounded by the number of keys, not by the number of rows.
``run_available`` processes everything available now and stops, so the
same code serves scheduled catch-up runs and continuous runs.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.expressions import is_purchase
from churnlens.operators import catalog_edits, cleaning, snapshot


#: Bytes of files that one batch takes, so that its tasks do not grow with what has arrived; a larger file is a batch of its own.
BATCH_BYTES = 512 * 1024 * 1024


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder of arriving files, or a single file.

    A single file is watched through a one-file pattern over its folder,
    since the file source tracks folders. A batch takes ``files_per_batch`` files, or
    as many as ``BATCH_BYTES`` allow.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    folder, _, name = path.rstrip("/").rpartition("/")
    if any(unquote(file).endswith(f"/{name}") for file in spark.read.schema(schema).parquet(path).inputFiles()):
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_changes(summary: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append the keys that each batch changes, with the batch's number, to the table."""

    def write(changed: DataFrame, number: int) -> None:
        changed.withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(table_path)

    return (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def current_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table of changes."""
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


def clean_events_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append typed events (``clean_events`` rules) to a Parquet table, exactly once per row."""
    return (
        cleaning.clean_events(stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def user_summary_stream(stream: DataFrame, catalog: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Per-user lifetime summary over the rows received so far; the catalog is a static side."""
    typed = cleaning.clean_events(stream).where(F.col("user_id").isNotNull())
    priced = typed.join(
        catalog.select(F.col("product_id").alias("_pid"), "price"), F.col("product_id") == F.col("_pid"), "left"
    )
    d = F.to_date("event_timestamp")
    buy = is_purchase()
    money = snapshot.MONEY
    summary = priced.groupBy("user_id").agg(
        F.min(d).alias("first_activity_date"),
        F.min(F.when(buy, d)).alias("first_purchase_date"),
        F.max(d).alias("last_activity_date"),
        F.max(F.when(buy, d)).alias("last_purchase_date"),
        F.sum(F.when(buy, F.col("price").cast(money))).cast(money).alias("total_purchase"),
        F.count(F.lit(1)).alias("total_visit"),
    )
    return _keep_changes(summary, table_path, checkpoint)


def user_month_activity_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Events and purchases per user and calendar month over the rows received so far."""
    rows = stream.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    counts = rows.groupBy(F.col("user_id").cast("bigint").alias("user_id"), F.trunc(F.to_date("event_timestamp"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_purchase()).alias("purchases")
    )
    return _keep_changes(counts, table_path, checkpoint)


def last_event_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Each user's latest event time, kept as streaming state."""
    rows = stream.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    last = rows.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(F.max("event_timestamp").alias("last_event"))
    return _keep_changes(last, table_path, checkpoint)


def inactive_users(last_events: DataFrame, months: int = 3) -> DataFrame:
    """Users whose last event is earlier than the latest event overall minus ``months``."""
    t = last_events.agg(F.max("last_event")).scalar()
    cutoff = t - F.make_ym_interval(F.lit(0), F.lit(months))
    return last_events.where(F.col("last_event") < cutoff).select(
        "user_id", "last_event", F.datediff(F.to_date(t), F.to_date("last_event")).cast("int").alias("idle_days")
    )


def catalog_edits_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Per product: whether it was edited at all, and its newest approved edit so far."""
    cols = ["category_id_0", "category_id_1", "category_id_2", "price"]
    newest = F.max(F.when(catalog_edits.approved(), F.struct("changed_at", *cols)))
    state = stream.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(newest.alias("newest"))
    return _keep_changes(state, table_path, checkpoint)


def apply_edit_state(catalog: DataFrame, state: DataFrame) -> DataFrame:
    """The catalog after the edits: untouched products keep their row, edited ones take their newest approved edit."""
    survivors = catalog.join(state.select("product_id"), "product_id", "left_anti")
    replaced = state.where(F.col("newest").isNotNull()).select(
        "product_id", *[F.col(f"newest.{c}").alias(c) for c in ["category_id_0", "category_id_1", "category_id_2", "price"]]
    )
    return survivors.unionByName(replaced)
