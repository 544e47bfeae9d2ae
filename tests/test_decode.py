"""The decoder's coercion rules, case by case and over every landed message."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_decoder
from tidewater.functions.decode import decode
from tidewater.plans import topic
from tidewater.session import apply_decoder_conf

BASE = {
    "device_id": "sensor_1",
    "timestamp": "2025-05-01T10:00:00.123456",
    "temperature": 21.5,
    "humidity": 55.25,
    "record_id": 7,
}


def with_field(key, raw):
    """The base message text with one field's raw JSON replaced (None removes the key)."""
    parts = []
    for k, v in BASE.items():
        if k != key:
            parts.append(f'"{k}":{json.dumps(v)}')
        elif raw is not None:
            parts.append(f'"{k}":{raw}')
    return "{" + ",".join(parts) + "}"


FIELD_CASES = [
    ("device_id", "null", "device_id", "null"),
    ("device_id", "42", "device_id", "42"),
    ("device_id", '{"x":1}', "device_id", ""),
    ("device_id", None, "reason", "missing_device_id"),
    ("temperature", '"19.5"', "temperature", 19.5),
    ("temperature", '"warm"', "temperature", 0.0),
    ("temperature", "null", "temperature", 0.0),
    ("temperature", "true", "temperature", 1.0),
    ("temperature", "-400", "temperature", -400.0),
    ("temperature", "NaN", "reason", "malformed_json"),
    ("humidity", "[1]", "humidity", 0.0),
    ("humidity", None, "reason", "missing_humidity"),
    ("record_id", "7.9", "record_id", 7),
    ("record_id", "-7.9", "record_id", -7),
    ("record_id", '"12"', "record_id", 12),
    ("record_id", '" 7.9 "', "record_id", 7),
    ("record_id", "null", "record_id", 0),
    ("record_id", "9007199254740993", "record_id", 9007199254740993),
    ("timestamp", '"2025-05-01T10:00:00"', "event_ts", "2025-05-01 10:00:00"),
    ("timestamp", '"2025-05-01T10:00"', "event_ts", "2025-05-01 10:00:00"),
    ("timestamp", '"2025-05-01t10:00:00Z"', "event_ts", "2025-05-01 10:00:00"),
    ("timestamp", '"2025-05-01T10:00:00+07:00"', "event_ts", "2025-05-01 10:00:00"),
    ("timestamp", '"2025-05-01T10:00:00+07:00[Asia/Bangkok]"', "event_ts", "2025-05-01 10:00:00"),
    ("timestamp", '"2025-05-01T10:00:00.123456789Z"', "event_ts", "2025-05-01 10:00:00.123456"),
    ("timestamp", '"2025-05-01 10:00:00"', "reason", "bad_timestamp"),
    ("timestamp", '"2025-05-01"', "reason", "bad_timestamp"),
    ("timestamp", '"2025-02-30T10:00:00"', "reason", "bad_timestamp"),
    ("timestamp", "null", "reason", "bad_timestamp"),
    ("timestamp", "1746093600", "reason", "bad_timestamp"),
]

MESSAGE_CASES = [
    (with_field(None, None), None),
    (with_field(None, None)[:-1] + ',"extra":{"a":[1,2]}}', None),
    (with_field(None, None)[:-1] + ',"temperature":30}', None),
    (with_field(None, None) + " trailing text", None),
    (with_field(None, None)[:-1], "malformed_json"),
    (with_field(None, None).replace('"', "'"), "malformed_json"),
    ("[" + with_field(None, None) + "]", "malformed_json"),
    ("", "malformed_json"),
    (with_field(None, None).replace("device_id", "Device_Id"), "missing_device_id"),
    (None, "malformed_json"),
]


def _decode_texts(spark, texts):
    apply_decoder_conf(spark)
    rows = [(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, value binary")
    return {r["i"]: r for r in decode(df, keep=("i",)).collect()}


def test_field_coercions(spark):
    texts = [with_field(key, raw) for key, raw, _, _ in FIELD_CASES]
    out = _decode_texts(spark, texts)
    for i, (key, raw, column, expected) in enumerate(FIELD_CASES):
        got = out[i][column]
        if column == "event_ts":
            got = str(got).rstrip("0").rstrip(".") if "." in str(got) else str(got)
            expected = expected.rstrip("0").rstrip(".") if "." in expected else expected
        assert got == expected, (key, raw, column, out[i])
        if column != "reason":
            assert out[i]["reason"] is None


def test_whole_message_cases(spark):
    out = _decode_texts(spark, [text for text, _ in MESSAGE_CASES])
    for i, (text, reason) in enumerate(MESSAGE_CASES):
        assert out[i]["reason"] == reason, (text, out[i])
    assert out[2]["temperature"] == 30.0
    rejected = [out[i] for i, (_, reason) in enumerate(MESSAGE_CASES) if reason]
    assert all(r["device_id"] is None and r["event_ts"] is None for r in rejected)


def _expected_messages(path):
    table = pq.read_table(path).to_pylist()
    seen = {}
    for row in table:
        seen[(row["partition_no"], row["msg_offset"])] = row
    return {key: plain_decoder.decode(row["value"]) for key, row in seen.items()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_landed_message_matches_plain_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _expected_messages(f"{data_dir}/sensor_messages.parquet")
    got = topic.decode_messages(spark, data_dir).collect()
    assert len(got) == len(expected)
    fields = ("reason", "device_id", "event_ts", "temperature", "humidity", "record_id")
    mismatches = []
    for row in got:
        want = expected[(row["partition_no"], row["msg_offset"])]
        have = tuple(row[f] for f in fields)
        if not all(_same(a, b) for a, b in zip(have, want)):
            mismatches.append((row["partition_no"], row["msg_offset"], have, want))
    assert not mismatches, mismatches[:5]


def test_decode_keeps_one_parse_per_message(spark, tiny):
    decoded = topic.decode_messages(spark, tiny)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_accepted_plus_rejected_is_all_messages(spark, odd):
    decoded = topic.decode_messages(spark, odd)
    n = decoded.count()
    assert decoded.where(F.col("reason").isNull()).count() + decoded.where(F.col("reason").isNotNull()).count() == n
    assert n == decoded.select("partition_no", "msg_offset").distinct().count()


def test_streaming_decode_equals_batch_decode(spark, tmp_path):
    """The edge cases give the same rows when decoded from a stream as from a batch."""
    from tidewater.sources.topic import decoded_landing

    apply_decoder_conf(spark)
    texts = [with_field(key, raw) for key, raw, _, _ in FIELD_CASES] + [t for t, _ in MESSAGE_CASES]
    rows = [(0, i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    landed = spark.createDataFrame(rows, "partition_no int, msg_offset bigint, value binary").withColumn(
        "broker_ts", F.current_timestamp()
    ).select("partition_no", "msg_offset", "broker_ts", "value")
    landed.write.parquet(str(tmp_path / "landing"))

    batch = decoded_landing(spark.read.parquet(str(tmp_path / "landing"))).drop("broker_ts")
    stream = spark.readStream.schema(landed.schema).parquet(str(tmp_path / "landing"))
    query = (
        decoded_landing(stream).drop("broker_ts")
        .writeStream.format("memory").queryName("decoded_edge_cases")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    streamed = spark.table("decoded_edge_cases")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert streamed.count() == len(texts)
