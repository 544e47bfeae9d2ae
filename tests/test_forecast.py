"""Forecasts of the next day's temperatures on devices with a known daily course."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tidewater.plans import forecast
from tidewater.schema import READING_SCHEMA
from tidewater.sources.tables import load_readings

DAY = date(2026, 3, 30)


def course(level: float, at: datetime) -> float:
    return level + 3 * math.sin(at.hour * math.pi / 12)


def test_forecast_follows_level_and_daily_course(spark):
    start = datetime(2026, 3, 10)
    times = [start + timedelta(hours=i) for i in range(20 * 24)]
    rows = [(f"d{n}", at, course(20.0 + n, at), 50.0, 0) for n in range(4) for at in times]
    # A device whose level rose by eight degrees, one with a single reading, and one last seen long ago.
    rows += [("moved", at, course(15.0 if at.day < 15 else 23.0, at), 50.0, 0) for at in times]
    rows += [("once", datetime(2026, 3, 29, 6), 33.0, 50.0, 0), ("old", datetime(2000, 1, 1), 12.0, 50.0, 0)]
    # Rows that take no part, and one of the day itself.
    rows += [(None, start, 1.0, 1.0, 0), ("none", None, 1.0, 1.0, 0), ("none", start, None, 1.0, 0)]
    rows += [("none", start, float("nan"), 1.0, 0), ("none", start, float("inf"), 1.0, 0)]
    rows += [("later", datetime(2026, 3, 30), 1.0, 1.0, 0), ("d0", datetime(2026, 3, 30, 5), 1000.0, 1.0, 0)]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    found = forecast.forecast_day(readings, DAY).collect()
    by_device = {}
    for row in found:
        by_device.setdefault(row.device_id, {})[row.hour_ts] = row.temperature
    assert set(by_device) == {"d0", "d1", "d2", "d3", "moved", "once", "old"}
    hours = {datetime(2026, 3, 30, hour) for hour in range(24)}
    assert all(set(temperatures) == hours for temperatures in by_device.values()) and len(found) == 7 * 24
    for n in range(4):
        assert all(value == pytest.approx(course(20.0 + n, at), abs=0.5) for at, value in by_device[f"d{n}"].items())
    assert all(abs(value - course(23.0, at)) < 2.5 for at, value in by_device["moved"].items())
    assert by_device["once"][datetime(2026, 3, 30, 6)] == pytest.approx(33.0, abs=0.5)
    assert all(value is not None for value in by_device["old"].values())
    assert forecast.forecast_day(readings.limit(0), DAY).isEmpty()


def test_forecast_beats_each_devices_mean(spark, sf001, tiny):
    for folder in (sf001, tiny):
        readings = load_readings(spark, folder)
        error = forecast.forecast_error(readings, forecast.forecast_next_day_temperature(spark, folder), DAY).first()
        assert error.n_rows > 0 and error.error <= 0.75 * error.mean_error
