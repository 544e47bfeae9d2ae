"""Hours, sessions and silences are published once and completely, however the topic is read."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import plain_decoder
from tests.compare import assert_same_rows
from tidewater.plans import readings
from tidewater.session import new_run_dir
from tidewater.sources.topic import read_landed_stream
from tidewater.streaming import closing
from tidewater.streaming.delivery import run_delivery
from tidewater.streaming.ingest import AVAILABLE_NOW, read_batches


def _punctual(data_dir):
    """Accepted messages at most two hours late, their ``event_ts`` in UTC by their device's clock."""
    decoded = plain_decoder.decoded_topic(f"{data_dir}/sensor_messages.parquet")
    acc = decoded[decoded["reason"].isna()].copy()
    # Seconds as numbers: clock resets and odd years may lie outside pandas' range of times.
    ahead = pd.Series([(e - b).total_seconds() for e, b in zip(acc["event_ts"], acc["broker_ts"])], acc.index)
    clock = ahead.groupby(acc["device_id"]).transform("median").fillna(0)
    late = (((clock / 900 + 0.5) // 1 * 900) - ahead).clip(lower=0)
    acc = acc[late <= 7200].copy()
    acc["event_ts"] = acc["broker_ts"] - pd.to_timedelta(late[late <= 7200].round(6), unit="s").dt.round("us")
    return acc


def _as_readings(spark, frame):
    columns = ["device_id", "event_ts", "temperature", "humidity", "record_id"]
    rows = [
        (None if d != d else d, e.to_pydatetime(), *(None if v is None else float(v) for v in (t, h)), None)
        for d, e, t, h, _ in frame[columns].itertuples(index=False)
    ]
    return spark.createDataFrame(
        rows, "device_id string, event_ts timestamp_ntz, temperature double, humidity double, record_id bigint"
    )


def _clock(data_dir):
    """The broker time that every partition has reached."""
    return plain_decoder.decoded_topic(f"{data_dir}/sensor_messages.parquet").groupby("partition_no")["broker_ts"].max().min()


def test_windows_equal_closed_hours_of_the_batch_stats(spark, odd):
    hourly = readings.device_hour_stats(_as_readings(spark, _punctual(odd))).toPandas()
    expected = hourly[hourly["window_end"] <= _clock(odd) - dt.timedelta(hours=2)]
    assert 0 < len(expected) < len(hourly)
    got = closing.windowed_stats_with_watermark(spark, odd)
    assert dict(got.dtypes)["window_start"] == "timestamp_ntz"
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9)


def test_sessions_equal_closed_batch_sessions(spark, odd):
    batch = readings.sessions(_as_readings(spark, _punctual(odd))).toPandas()
    expected = batch[batch["session_end"] + dt.timedelta(minutes=30) <= _clock(odd) - dt.timedelta(hours=2)]
    assert 0 < len(expected) < len(batch)
    assert_same_rows(closing.streaming_device_sessions(spark, odd), expected, rel=1e-9, abs_tol=1e-9)


def _silences(data_dir):
    decoded = plain_decoder.decoded_topic(f"{data_dir}/sensor_messages.parquet")
    seen, day = {}, dt.timedelta(days=1)
    for device, at in decoded[decoded["reason"].isna()][["device_id", "broker_ts"]].itertuples(index=False):
        seen.setdefault(device, set()).add(at)
    rows = []
    for device, times in seen.items():
        times = sorted(times)
        for at, following in zip(times, [*times[1:], None]):
            if (following is None or following > at + day) and at + day < _clock.at:
                rows.append((device, at, at + day))
    return pd.DataFrame(rows, columns=["device_id", "last_seen", "alert_at"])


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_alerts_equal_the_silences_of_the_whole_topic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _clock.at = _clock(data_dir)
    expected = _silences(data_dir)
    assert len(expected)
    assert_same_rows(closing.device_silence_alerts_stream(spark, data_dir), expected)


def test_the_way_a_backlog_is_read_changes_nothing(spark, tiny, tmp_path):
    """Some partitions long before others, and those bit by bit, give the results of one large batch."""
    landed = spark.read.parquet(f"{tiny}/sensor_messages.parquet")
    middle = landed.agg(F.percentile_approx(F.unix_micros("broker_ts"), 0.5)).first()[0]
    part = F.when(F.col("partition_no") % 2 == 0, 0).when(F.unix_micros("broker_ts") <= middle, 1).otherwise(2)
    for i in range(3):
        landed.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_messages.parquet"))
    for job in (closing.windowed_stats_with_watermark, closing.device_silence_alerts_stream):
        whole = job(spark, tiny)
        assert whole.count()
        assert_same_rows(job(spark, str(tmp_path), max_files_per_trigger=1), whole.toPandas(), rel=1e-9, abs_tol=1e-9)


def test_restarts_and_devices_first_seen_while_streaming(spark, tmp_path):
    """A device that no one knew, five hours behind UTC, keeps its readings; a restart repeats nothing."""
    start = dt.datetime(2026, 3, 2)
    message = lambda device, at: f'{{"device_id":"{device}","timestamp":"{at.isoformat()}","temperature":1,"humidity":2,"record_id":3}}'
    # Made-up messages every ten minutes from two devices, the second only in the second file.
    rows = [
        (n % 2, n, start + dt.timedelta(minutes=10 * n), message("b", start + dt.timedelta(minutes=10 * n - 300)) if n % 3 == 0 and n > 60
         else message("a", start + dt.timedelta(minutes=10 * n)))
        for n in range(120)
    ]
    messages = spark.createDataFrame(rows, "partition_no int, msg_offset bigint, broker_ts timestamp, value string")
    messages = messages.withColumn("value", F.col("value").cast("binary"))
    clocks = spark.createDataFrame([("a", 0)], "device_id string, clock_offset bigint")
    root, hour = new_run_dir(spark, "restart"), 3_600_000_000
    stats = closing.HOURLY_STATS
    sink = closing.closing_sink(
        spark, root, [0, 1], lambda m: stats.partial(closing.punctual(m, clocks, hour)),
        lambda hours, clock: stats.combine(hours).withColumn("is_final", closing.wallclock_micros("window_start") + 2 * hour <= clock),
        stats.schema, stats.finish,
    )
    for low, high in ((0, 60), (60, 60), (60, 120)):
        messages.where((F.col("msg_offset") >= low) & (F.col("msg_offset") < high)).coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_messages.parquet"))
        stream = read_landed_stream(spark, str(tmp_path), "sensor_messages")
        run_delivery(stream, f"{root}/checkpoint", [sink], trigger=AVAILABLE_NOW).awaitTermination()
    found = read_batches(spark, f"{root}/results")
    assert found.select("device_id", "window_start").distinct().count() == found.count()
    n_rows = {row.device_id: row.n for row in found.groupBy("device_id").agg(F.sum("n_rows").alias("n")).collect()}
    closed = [n for n in range(120) if n < 19 * 6 - 6]
    expected_b = sum(n % 3 == 0 and n > 60 for n in closed)
    assert n_rows == {"a": len(closed) - expected_b, "b": expected_b}
