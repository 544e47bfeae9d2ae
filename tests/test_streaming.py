"""Delivery laws of the streaming jobs: each message once, restarts add nothing, rejects set aside."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_decoder
from tests.compare import assert_same_rows
from tidewater.streaming import aggregates, ingest


def _accepted_readings(*paths):
    """Expected ingest result: accepted messages among distinct (partition, offset) of all landings."""
    import pandas as pd

    seen = {}
    for path in paths:
        for row in pq.read_table(path).to_pylist():
            seen.setdefault((row["partition_no"], row["msg_offset"]), row["value"])
    rows = [plain_decoder.decode(v) for v in seen.values()]
    return pd.DataFrame(
        [r[1:] for r in rows if r[0] is None],
        columns=["device_id", "event_ts", "temperature", "humidity", "record_id"],
    )


def test_ingest_appends_each_accepted_message_once(spark, odd):
    got = ingest.ingest_topic_to_table(spark, odd)
    assert got.columns == ["device_id", "event_ts", "temperature", "humidity", "record_id"]
    assert_same_rows(got, _accepted_readings(f"{odd}/sensor_messages.parquet"))


def test_resume_skips_messages_already_appended(spark, odd):
    got = ingest.resume_ingest_after_stop(spark, odd)
    expected = _accepted_readings(f"{odd}/sensor_messages.parquet", f"{odd}/sensor_messages_next.parquet")
    assert_same_rows(got, expected)


def test_replayed_batch_rewrites_its_own_rows(spark, tiny, tmp_path):
    from tidewater.sources import catalog
    from tidewater.sources.topic import read_landed
    from tidewater.streaming.delivery import TopicDelivery

    table = "default.replay_check"
    catalog.create_table_if_absent(spark, table, str(tmp_path / "table"))
    delivery = TopicDelivery(str(tmp_path / "ledger"), [ingest.table_sink(spark, table)])
    batch = read_landed(spark, tiny, "sensor_messages")
    delivery(batch, 0)
    first = spark.table(table).count()
    delivery(batch, 0)  # the same batch again, as after a crash before the commit
    assert spark.table(table).count() == first
    delivery(batch, 1)  # the same messages in a later batch are below the marks
    assert spark.table(table).count() == first
    spark.sql(f"DROP TABLE {table}")


def test_quarantine_and_ingest_cover_every_message(spark, odd):
    rejects = ingest.quarantine_rejected_messages(spark, odd)
    decoded = plain_decoder.decoded_topic(f"{odd}/sensor_messages.parquet")
    expected = decoded[decoded["reason"].notna()]
    assert rejects.count() == len(expected)
    assert rejects.select("partition_no", "msg_offset").distinct().count() == len(expected)
    got = {(r["partition_no"], r["msg_offset"]): r["reason"] for r in rejects.collect()}
    want = {(r.partition_no, r.msg_offset): r.reason for r in expected.itertuples()}
    assert got == want
    nulls = rejects.where(F.col("value_text").isNull()).count()
    assert nulls >= 1


def test_show_and_describe_after_ingest(spark, tiny):
    shown = ingest.show_tables(spark, tiny).collect()
    assert [(r["namespace"], r["tableName"], r["isTemporary"]) for r in shown] == [
        ("default", "iot_events_iceberg", False)
    ]
    described = [(r["col_name"], r["data_type"]) for r in ingest.describe_table(spark, tiny).collect()]
    assert described == [
        ("device_id", "string"),
        ("event_ts", "timestamp_ntz"),
        ("temperature", "double"),
        ("humidity", "double"),
        ("record_id", "bigint"),
    ]
    assert len(ingest.show_tables(spark, tiny).collect()) == 1


def test_streaming_counts_equal_batch_counts(spark, odd):
    from tidewater.plans import topic

    streamed = aggregates.streaming_rejection_counts(spark, odd)
    batch = topic.rejection_counts_by_reason(spark, odd).select("reason", "n_messages")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_streaming_device_counts(spark, odd):
    acc = _accepted_readings(f"{odd}/sensor_messages.parquet")
    expected = acc.groupby("device_id", dropna=False).agg(
        n_messages=("event_ts", "size"), last_event_ts=("event_ts", "max")
    ).reset_index()
    assert_same_rows(aggregates.streaming_device_message_counts(spark, odd), expected)


def test_streaming_hourly_stats_equal_batch_stats(spark, odd):
    from tidewater.plans import readings

    streamed = aggregates.streaming_hourly_device_stats(spark, odd)
    table = ingest.ingest_topic_to_table(spark, odd)
    batch = readings.device_hour_stats(table)
    assert_same_rows(streamed, batch.toPandas(), rel=1e-9, abs_tol=1e-9)


def test_streaming_dedup_keeps_one_row_per_key(spark, odd):
    got = aggregates.streaming_dedup_readings(spark, odd)
    acc = _accepted_readings(f"{odd}/sensor_messages.parquet")
    keys = acc[["device_id", "event_ts", "record_id"]].drop_duplicates()
    assert got.count() == len(keys)
    assert got.select("device_id", "event_ts", "record_id").distinct().count() == len(keys)


def test_upsert_keeps_newest_reading_per_device(spark, odd):
    decoded = plain_decoder.decoded_topic(f"{odd}/sensor_messages.parquet")
    acc = decoded[decoded["reason"].isna()].copy()
    acc = acc.sort_values(
        ["device_id", "event_ts", "record_id", "broker_ts", "partition_no", "msg_offset"],
        ascending=[True, False, False, True, True, True],
    )
    expected = acc.groupby("device_id", dropna=False).head(1)[
        ["device_id", "event_ts", "temperature", "humidity", "record_id", "partition_no", "msg_offset"]
    ]
    assert_same_rows(aggregates.upsert_latest_reading_stream(spark, odd), expected)


def test_partials_fold_and_read_back(spark, odd, tmp_path):
    """Folding every two batches gives the same answer as counting in one batch job."""
    from dataclasses import replace

    from tidewater.plans import topic
    from tidewater.sources.topic import read_landed
    from tidewater.streaming.delivery import TopicDelivery

    folding = replace(aggregates.REJECTIONS, fold_every=2)
    location = str(tmp_path / "partials")
    delivery = TopicDelivery(str(tmp_path / "ledger"), [folding.sink(spark, location)])
    landed = read_landed(spark, odd, "sensor_messages")
    # Five batches by offset range, so offsets rise from batch to batch within each partition.
    offsets = sorted(r[0] for r in landed.select("msg_offset").distinct().collect())
    edges = [offsets[len(offsets) * i // 5] for i in range(5)] + [offsets[-1] + 1]
    for batch_id in range(5):
        in_range = (F.col("msg_offset") >= edges[batch_id]) & (F.col("msg_offset") < edges[batch_id + 1])
        delivery(landed.where(in_range), batch_id)
    got = sorted(folding.read(spark, location, 4).collect())
    want = sorted(topic.rejection_counts_by_reason(spark, odd).select("reason", "n_messages").collect())
    assert got == want
    assert (tmp_path / "partials" / "fold-000000000003").exists()


def test_replay_scan_and_ensure_jobs(spark, tiny):
    landed = spark.read.parquet(f"{tiny}/sensor_messages.parquet")
    replayed = ingest.stream_replay_earliest(spark, tiny)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, landed.collect()))
    expected = _accepted_readings(f"{tiny}/sensor_messages.parquet")
    assert_same_rows(ingest.table_scan(spark, tiny), expected)
    assert_same_rows(ingest.create_table_if_absent(spark, tiny), expected)


def test_ingest_over_many_micro_batches(spark, odd, tmp_path):
    """Landing files read one per micro-batch give the same table as one big batch."""
    from tidewater.sources.topic import read_landed, read_landed_stream

    landing = tmp_path / "landing"
    landed = read_landed(spark, odd, "sensor_messages")
    offsets = sorted(r[0] for r in landed.select("msg_offset").distinct().collect())
    edges = [offsets[len(offsets) * i // 4] for i in range(4)] + [offsets[-1] + 1]
    for i in range(4):
        part = landed.where((F.col("msg_offset") >= edges[i]) & (F.col("msg_offset") < edges[i + 1]))
        part.coalesce(1).write.mode("append").parquet(str(landing / "sensor_messages.parquet"))
    # A loader copy of the first file's messages lands again at the end.
    first = landed.where(F.col("msg_offset") < edges[1]).limit(50)
    first.coalesce(1).write.mode("append").parquet(str(landing / "sensor_messages.parquet"))

    stream = read_landed_stream(spark, str(landing), "sensor_messages", max_files_per_trigger=1)
    table = "default.many_batches_check"
    try:
        query = ingest.start_ingest(
            spark, stream, table, str(tmp_path / "table"), str(tmp_path / "checkpoint"), ingest.AVAILABLE_NOW
        )
        query.awaitTermination()
        assert query.lastProgress["batchId"] >= 4
        assert_same_rows(spark.table(table), _accepted_readings(f"{odd}/sensor_messages.parquet"))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_broker_batches_skip_copy_removal(spark, tiny, tmp_path):
    """Without landed copies the new messages need no shuffle and give the same table."""
    from tidewater.sources import catalog
    from tidewater.sources.topic import read_landed
    from tidewater.streaming.delivery import TopicDelivery, new_messages

    batch = read_landed(spark, tiny, "sensor_messages").dropDuplicates(["partition_no", "msg_offset"])
    marks = spark.createDataFrame([], "partition_no int, high_water bigint")
    from tidewater.sources.topic import decoded_landing

    raw = spark.read.parquet(f"{tiny}/sensor_messages.parquet")

    def exchanges(landed_copies):
        df = new_messages(decoded_landing(raw), marks, landed_copies=landed_copies)
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert exchanges(False) == exchanges(True) - 1
    table = "default.broker_check"
    try:
        catalog.create_table_if_absent(spark, table, str(tmp_path / "table"))
        TopicDelivery(str(tmp_path / "ledger"), [ingest.table_sink(spark, table)], landed_copies=False)(batch, 0)
        assert_same_rows(spark.table(table), _accepted_readings(f"{tiny}/sensor_messages.parquet"))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_a_late_offset_reads_only_the_history_near_it(spark, tmp_path):
    from tidewater.streaming.delivery import OffsetLedger

    ledger = OffsetLedger(spark, str(tmp_path / "ledger"))
    offsets = lambda *parts: spark.createDataFrame([(1, n) for part in parts for n in part], "partition_no int, msg_offset bigint")
    marks, far = ledger.marks_before(0), 5 << 20
    ledger.record(0, marks, offsets(range(0, 3000), range(far, far + 10)))
    ledger.record(1, ledger.marks_before(1), offsets(range(3005, 3010)))
    left = ledger.not_delivered(offsets([5, 1024, 3003, 3005]), 2)
    assert [row.msg_offset for row in left.collect()] == [3003]
    read = [file for file in left.inputFiles() if "_offsets" in file]
    assert read and all("block=0/" in file for file in read)
    # The same batch again still lacks its own messages; nothing was ever delivered from the last stretch.
    assert sorted(row.msg_offset for row in ledger.not_delivered(offsets([7, 3006]), 1).collect()) == [3006]
    assert ledger.not_delivered(offsets([9 << 20]), 2).count() == 1
