"""Level shifts, active devices over ranges and patterns of rejected texts against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tests import plain_decoder
from tidewater.plans import sketches, templates
from tidewater.sources.tables import load_readings


def plain_shifts(rows: list) -> dict:
    """The best split of every device, trying all of them."""
    by_device = {}
    for row in rows:
        if row.device_id is not None and row.event_ts is not None and row.temperature is not None and math.isfinite(row.temperature):
            by_device.setdefault(row.device_id, {}).setdefault(row.event_ts.date(), []).append(row.temperature)
    spread = lambda values: math.fsum((v - math.fsum(values) / len(values)) ** 2 for v in values)
    found = {}
    for device, days in by_device.items():
        dates, splits = sorted(days), []
        for at in range(7, len(dates) - 6):
            sides = [[v for day in part for v in days[day]] for part in (dates[:at], dates[at:])]
            splits.append((spread(sides[0]) + spread(sides[1]), dates[at], *(math.fsum(side) / len(side) for side in sides)))
        if splits:
            least = min(splits)[0]
            _, day, before, after = min((s for s in splits if s[0] <= least * (1 + 1e-9)), key=lambda s: s[1])
            if abs(after - before) >= 0.01:
                found[device] = day, before, after
    return found


def test_active_devices_of_any_range(spark, odd):
    readings = load_readings(spark, odd)
    seen = {}
    for row in readings.dropna(subset=["device_id", "event_ts"]).collect():
        seen.setdefault(row.event_ts.date(), set()).add(row.device_id)
    rows = sketches.distinct_devices_any_range(spark, odd).collect()
    assert {(row.to_date, row.n_days) for row in rows} == {(day, n) for day in seen for n in (1, 7, 30)}
    for row in rows:
        exact = len(set().union(*(seen.get(row.to_date - dt.timedelta(days=n), ()) for n in range(row.n_days))))
        assert abs(row.n_devices_est - exact) <= max(0.05 * exact, 2)

    # Sketches brought up to date with later readings answer like those of all readings at once.
    late = F.col("event_ts") > "2026-03-20"
    old = sketches.daily_device_sketches(readings.where(~late | (F.col("record_id") % 2 == 0)))
    new = sketches.with_new_readings(old, readings.where(late))
    assert 0 < new.count() < old.count()
    merged = old.join(new.select("event_date"), "event_date", "left_anti").unionByName(new)
    assert sorted(sketches.distinct_devices_up_to(merged, [1, 7, 30]).collect()) == sorted(rows)


def test_every_rejected_message_has_one_matching_pattern(spark, odd):
    found = templates.rejected_payload_templates(spark, odd).collect()
    decoded = plain_decoder.decoded_topic(f"{odd}/sensor_messages.parquet")
    expected = decoded["reason"].dropna().value_counts().to_dict()
    counts = {}
    for row in found:
        counts[row.reason] = counts.get(row.reason, 0) + row.n_messages
        if row.pattern is None:
            assert row.example is None
        else:
            assert re.fullmatch(".*".join(map(re.escape, row.pattern.split("*"))), row.example, re.DOTALL), row
    assert counts == expected
    assert len(found) < sum(expected.values()) / 2
    assert len({(row.reason, row.pattern) for row in found}) == len(found)
