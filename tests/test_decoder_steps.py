"""The per-step decoder jobs agree with the full decode and with each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import plain_decoder
from tidewater.plans import decoding, topic


def test_steps_agree_with_full_decode(spark, odd):
    full = topic.decode_messages(spark, odd)
    accepted = full.where(F.col("reason").isNull())
    readings = sorted(map(tuple, decoding.json_decode_readings(spark, odd).collect()), key=repr)
    expected = sorted(
        map(tuple, accepted.select("device_id", "event_ts", "temperature", "humidity", "record_id").collect()), key=repr
    )
    assert readings == expected
    assert decoding.drop_invalid_messages(spark, odd).count() == accepted.count()
    rejected = decoding.rejected_messages(spark, odd)
    assert rejected.count() == full.where(F.col("reason").isNotNull()).count()

    texts = decoding.coerce_text_field(spark, odd).join(accepted, ["partition_no", "msg_offset"])
    assert texts.where(F.col("device_id_text") != F.col("device_id")).count() == 0
    longs = decoding.coerce_long_field(spark, odd).alias("c").join(accepted.alias("a"), ["partition_no", "msg_offset"])
    assert longs.where(F.col("c.record_id") != F.col("a.record_id")).count() == 0
    doubles = decoding.coerce_double_fields(spark, odd).alias("c").join(accepted.alias("a"), ["partition_no", "msg_offset"])
    assert doubles.where(~F.col("c.temperature").eqNullSafe(F.col("a.temperature"))).count() == 0
    times = decoding.parse_iso_timestamp(spark, odd).alias("c").join(accepted.alias("a"), ["partition_no", "msg_offset"])
    assert times.where(F.col("c.event_ts") != F.col("a.event_ts")).count() == 0
    assert decoding.conform_to_schema(spark, odd).schema == decoding.json_decode_readings(spark, odd).schema


def test_value_text_replaces_invalid_bytes(spark, odd):
    got = {(r["partition_no"], r["msg_offset"]): r["value_text"] for r in decoding.message_value_decode(spark, odd).collect()}
    import pyarrow.parquet as pq

    for row in pq.read_table(f"{odd}/sensor_messages.parquet").to_pylist():
        want = None if row["value"] is None else bytes(row["value"]).decode("utf-8", "replace")
        assert got[(row["partition_no"], row["msg_offset"])] == want
    assert plain_decoder.decode(None)[0] == "malformed_json"
