"""Readings on the UTC time line: written zone offsets hold, device clocks fill in."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from tidewater.plans import series, topic


@pytest.mark.parametrize(
    "suffix, seconds",
    [("", None), ("Z", 0), ("+07:00", 25200), ("-05:30", -19800), ("+01:00[Europe/Berlin]", 3600), ("[Europe/Berlin]", None)],
)
def test_written_offset(spark, suffix, seconds):
    row = spark.createDataFrame([(suffix,)], "s string").select(series.written_offset(F.col("s"))).first()
    assert row[0] == seconds


def test_clock_offsets_fill_in_for_missing_zones(spark, tiny):
    found = series.align_readings_to_utc(spark, tiny).collect()
    messages = topic.decode_messages(spark, tiny).where("reason is null").collect()
    assert len(found) == len(messages)
    ahead = {}
    for row in messages:
        ahead.setdefault(row["device_id"], []).append((row["event_ts"] - row["broker_ts"]).total_seconds())
    written = 0
    for row in found:
        assert (row["event_ts"] - row["event_utc"]).total_seconds() == row["offset_seconds"]
        if abs(row["offset_seconds"] - median(ahead[row["device_id"]])) > 450.001:
            written += 1
    assert written < len(found) / 10
