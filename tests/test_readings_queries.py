"""Readings-table queries agree with their expected-result SQL on the test tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tidewater.plans import readings, readings_sql, series

CASES = [
    (readings.avg_temperature_by_device, readings_sql.MEAN_TEMPERATURE_PER_DEVICE),
    (readings.count_readings, readings_sql.ROW_COUNT),
    (readings.humidity_stats_by_device, readings_sql.HUMIDITY_PROFILE_PER_DEVICE),
    (readings.device_first_last_seen, readings_sql.FIRST_LAST_SEEN_PER_DEVICE),
    (readings.distinct_devices_per_day, readings_sql.DEVICES_PER_DAY),
    (readings.readings_rollup_device_day, readings_sql.ROLLUP_DEVICE_DAY_TOTAL),
    (readings.top_devices_by_readings, readings_sql.TEN_BUSIEST_DEVICES),
    (readings.hottest_readings_top_k, readings_sql.HUNDRED_HOTTEST_READINGS),
    (readings.hourly_device_stats, readings_sql.DEVICE_HOUR_STATS),
    (readings.sliding_avg_temperature, readings_sql.SLIDING_HOUR_MEAN_EVERY_15_MINUTES),
    (readings.temperature_histogram, readings_sql.ONE_DEGREE_HISTOGRAM),
    (readings.hourly_fleet_summary, readings_sql.FLEET_HOUR_SUMMARY),
    (readings.rank_devices_by_avg_temperature, readings_sql.DEVICES_BY_MEAN_TEMPERATURE_RANK),
    (readings.temperature_humidity_correlation, readings_sql.TEMPERATURE_HUMIDITY_CORRELATION),
    (readings.temperature_zscore_anomalies, readings_sql.TEMPERATURE_FOUR_SIGMA_OUTLIERS),
    (readings.daily_device_extremes, readings_sql.DAILY_TEMPERATURE_EXTREMES),
    (readings.latest_reading_per_device, readings_sql.NEWEST_READING_PER_DEVICE),
    (readings.stale_devices, readings_sql.DEVICES_SILENT_OVER_A_DAY),
    (readings.reading_deltas, readings_sql.TEMPERATURE_CHANGE_SINCE_PREVIOUS),
    (readings.moving_avg_temperature, readings_sql.FIVE_READING_MOVING_MEAN),
    (readings.record_id_resets, readings_sql.COUNTER_FALLS),
    (readings.counter_gaps, readings_sql.COUNTER_JUMPS),
    (readings.reporting_gaps, readings_sql.SILENCES_OVER_AN_HOUR),
    (readings.device_sessions, readings_sql.SESSIONS_SPLIT_BY_30_MINUTE_SILENCE),
    (series.resample_readings_hourly, readings_sql.HOURLY_GRID),
    (series.out_of_range_episodes, readings_sql.OUT_OF_RANGE_STRETCHES),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(sql, data_dir, ["device_readings"])
    assert_same_rows(job(spark, data_dir), expected, rel=1e-9, abs_tol=1e-9)


def test_preview_rows_come_from_the_table(spark, odd):
    table = readings.load_readings(spark, odd)
    preview = readings.preview_limit(spark, odd)
    assert preview.count() == 10
    assert preview.exceptAll(table).count() == 0
