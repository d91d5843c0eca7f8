"""Streaming summaries: few rows per batch, and restarts without loss or doubled counts."""

from __future__ import annotations

import pytest

from churnlens.streaming import jobs

SCHEMA = "user_id bigint, event_timestamp timestamp_ntz, event_type string, product_id bigint, seller_id string"


def _arrive(spark, folder, users, day):
    """Made-up events: one per user and call."""
    rows = spark.createDataFrame([(u, f"2014-05-{day:02d} 10:00:00") for u in users], "user_id bigint, t string")
    rows.selectExpr("user_id", "CAST(t AS TIMESTAMP_NTZ) event_timestamp", "'buy_order' event_type", "1L product_id", "'8.0' seller_id").coalesce(1).write.mode("append").parquet(folder)


def test_summaries_append_only_changed_keys_and_survive_a_stop(spark, tmp_path, monkeypatch):
    folder, table, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "table", "checkpoint"))

    def run():
        jobs.run_available(jobs.user_month_activity_stream(jobs.read_stream(spark, folder, spark.read.parquet(folder).schema), table, checkpoint))

    def counts():
        return {r["user_id"]: r["events"] for r in jobs.current_rows(spark.read.parquet(table), ["user_id", "month_start"]).collect()}

    _arrive(spark, folder, range(50), 1)
    run()
    _arrive(spark, folder, [3, 4], 2)
    run()
    changes = spark.read.parquet(table)
    assert changes.count() == 52 and counts() == {u: 1 + (u in (3, 4)) for u in range(50)}

    _arrive(spark, folder, [4, 77], 3)
    real = jobs.F.lit

    def stop_after_writing(changed, number):
        changed.withColumn("batch", real(number).cast("bigint")).write.mode("append").parquet(table)
        raise OSError("stopped before the batch was noted as done")

    stream = jobs.read_stream(spark, folder, spark.read.parquet(folder).schema)
    kept = type(stream.writeStream).foreachBatch
    monkeypatch.setattr(type(stream.writeStream), "foreachBatch", lambda self, write: kept(self, stop_after_writing))
    with pytest.raises(Exception, match="stopped before"):
        jobs.run_available(jobs.user_month_activity_stream(stream, table, checkpoint))
    monkeypatch.undo()
    run()
    assert counts() == {u: 1 + (u == 3) + 2 * (u == 4) for u in range(50)} | {77: 1}


def test_a_batch_takes_a_bounded_part_of_what_has_arrived(spark, tmp_path, monkeypatch):
    folder = f"{tmp_path}/in"
    for day in (1, 2, 3):
        _arrive(spark, folder, range(5), day)
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    stream = jobs.read_stream(spark, folder, spark.read.parquet(folder).schema)
    jobs.run_available(jobs.user_month_activity_stream(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint"))
    changes = spark.read.parquet(f"{tmp_path}/table")
    assert changes.select("batch").distinct().count() == 3
    assert {r["events"] for r in jobs.current_rows(changes, ["user_id", "month_start"]).collect()} == {3}
