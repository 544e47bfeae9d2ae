"""Debug lines and the pressure column, checked message by message against the plain decoder."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import plain_decoder
from tidewater.plans import maintenance
from tidewater.streaming import ingest


def _ts_text(ts):
    text = ts.strftime("%Y-%m-%dT%H:%M")
    if ts.second or ts.microsecond:
        text += ts.strftime(":%S")
        if ts.microsecond:
            text += f".{ts.microsecond // 1000:03d}" if ts.microsecond % 1000 == 0 else f".{ts.microsecond:06d}"
    return text


def _temp_text(x):
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_debug_lines_match_plain_formatting(spark, odd):
    decoded = plain_decoder.decoded_topic(f"{odd}/sensor_messages.parquet")
    acc = decoded[decoded["reason"].isna()]
    want = sorted(
        f"DEBUG POJO: ID={r.device_id}, TS={_ts_text(r.event_ts)}, Temp={_temp_text(r.temperature)}, "
        f"RecordID={int(r.record_id)}"
        for r in acc.itertuples()
    )
    got = sorted(r["line"] for r in ingest.debug_format_readings(spark, odd).collect())
    assert got == want


def test_pressure_is_filled_only_from_json_numbers(spark, tiny, tmp_path):
    from tidewater.sources import catalog
    from tidewater.sources.tables import load_readings

    table = "default.pressure_check"
    load_readings(spark, tiny).write.parquet(str(tmp_path / "table"))
    catalog.create_table_if_absent(spark, table, str(tmp_path / "table"))
    try:
        result = maintenance.ingest_with_pressure(spark, tiny, table, str(tmp_path / "checkpoint"))
        got = sorted(
            (r["device_id"], r["event_ts"], r["record_id"], r["pressure"])
            for r in result.where(F.col("pressure").isNotNull()).collect()
        )
        want = []
        seen = {}
        for row in pq.read_table(f"{tiny}/sensor_messages.parquet").to_pylist():
            seen[(row["partition_no"], row["msg_offset"])] = row["value"]
        for payload in seen.values():
            decoded = plain_decoder.decode(payload)
            if decoded[0] is not None:
                continue
            doc = plain_decoder.parse_object(bytes(payload).decode("utf-8", "replace"))
            p = doc.get("pressure")
            if isinstance(p, (int, float)) and not isinstance(p, bool):
                want.append((decoded[1], decoded[2], decoded[5], float(p)))
        assert got == sorted(want)
        assert json.dumps(result.columns) == json.dumps(
            ["device_id", "event_ts", "temperature", "humidity", "record_id", "pressure"]
        )
    finally:
        spark.sql(f"DROP TABLE {table}")
