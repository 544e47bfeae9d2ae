"""Debug lines and JSON messages."""

from __future__ import annotations

import datetime as dt
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.decode import decode
from tidewater.functions.format import debug_line, local_datetime_text, one_decimal_text
from tidewater.plans.maintenance import encode_readings
from tidewater.schema import READING_SCHEMA
from tidewater.session import apply_decoder_conf


def test_local_datetime_text(spark):
    cases = [
        (dt.datetime(2025, 5, 1, 10, 0), "2025-05-01T10:00"),
        (dt.datetime(2025, 5, 1, 10, 0, 5), "2025-05-01T10:00:05"),
        (dt.datetime(2025, 5, 1, 10, 0, 5, 120000), "2025-05-01T10:00:05.120"),
        (dt.datetime(2025, 5, 1, 10, 0, 5, 123), "2025-05-01T10:00:05.000123"),
        (dt.datetime(2025, 5, 1, 10, 0, 0, 1000), "2025-05-01T10:00:00.001"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ts timestamp_ntz")
    got = [r[0] for r in df.select(local_datetime_text("ts")).collect()]
    assert got == [want for _, want in cases]


def test_one_decimal_text(spark):
    cases = [(21.25, "21.3"), (-0.05, "-0.1"), (21.24, "21.2"), (0.0, "0.0"), (1e20, "100000000000000000000.0"),
             (float("nan"), "NaN"), (float("inf"), "Infinity"), (float("-inf"), "-Infinity"), (35.0, "35.0")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "x double")
    got = [r[0] for r in df.select(one_decimal_text("x")).collect()]
    assert got == [want for _, want in cases]


def test_debug_line(spark):
    df = spark.createDataFrame(
        [("thm-1", dt.datetime(2026, 3, 2, 1, 45, 38, 803890), 27.55, 1.0, 12)], READING_SCHEMA
    )
    line = df.select(debug_line()).first()[0]
    assert line == "DEBUG POJO: ID=thm-1, TS=2026-03-02T01:45:38.803890, Temp=27.6, RecordID=12"


# Any double but NaN, whose payload bits no text form carries; NaN is checked on its own below.
finite = st.floats(allow_nan=False)
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20)
times = st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31))
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, times, finite, finite, longs), min_size=1, max_size=20))
def test_encode_then_decode_returns_the_readings(spark, rows):
    apply_decoder_conf(spark)
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    messages = encode_readings(readings).select(F.encode("value", "UTF-8").alias("value"))
    decoded = decode(messages).collect()
    assert all(r["reason"] is None for r in decoded)
    got = sorted((r["device_id"], r["event_ts"], r["temperature"], r["humidity"], r["record_id"]) for r in decoded)
    want = sorted(rows)
    def bits(row):
        return row[:2] + (struct.pack("<d", row[2]), struct.pack("<d", row[3]), row[4])

    assert sorted(map(bits, got)) == sorted(map(bits, want))


def test_encoding_writes_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None, None)], READING_SCHEMA)
    value = encode_readings(df).first()[0]
    assert value == '{"device_id":null,"timestamp":null,"temperature":null,"humidity":null,"record_id":null}'


def test_nan_survives_encoding(spark):
    apply_decoder_conf(spark)
    df = spark.createDataFrame([("d", dt.datetime(2026, 3, 2), float("nan"), 1.0, 1)], READING_SCHEMA)
    messages = encode_readings(df).select(F.encode("value", "UTF-8").alias("value"))
    row = decode(messages).first()
    assert row["reason"] is None and row["temperature"] != row["temperature"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_zoneless_times_ignore_the_session_zone(spark, zone):
    """Hours that a changeover skips or repeats elsewhere stay as they are."""
    from tidewater.functions.timecols import seconds_between, wallclock_hour, wallclock_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql(
            "select cast(t as timestamp_ntz) t, cast('2026-03-08 01:00:00' as timestamp_ntz) start "
            "from values ('2026-03-08 02:30:00.5'), ('2026-03-29 02:10:00') v(t)"
        )
        rows = times.select(
            wallclock_hour("t").cast("string"), wallclock_micros("t"), seconds_between("start", "t"), local_datetime_text("t")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(row) for row in rows] == [
        ("2026-03-08 02:00:00", 1772937000500000, 5400.5, "2026-03-08T02:30:00.500"),
        ("2026-03-29 02:00:00", 1774750200000000, 1818600.0, "2026-03-29T02:10"),
    ]


def test_one_decimal_rounds_once_and_holds_any_double(spark):
    values = {21.2499999: "21.2", 21.25: "21.3", -0.35: "-0.4", 1e35: "1" + "0" * 35 + ".0", -2.5e17: "-25" + "0" * 16 + ".0", 1e-9: "0.0"}
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", one_decimal_text("x").alias("text")).collect()
    assert {row.x: row.text for row in rows} == values
