"""Physical plans: pruned scans, no Python on the data path, shuffles only where needed."""

from __future__ import annotations

import pytest

from tidewater.functions.timecols import wallclock_micros
from tidewater.plans import arrivals, readings, series, topic
from tidewater.session import new_run_dir
from tidewater.sources.topic import decoded_messages
from tidewater.streaming.aggregates import HOURLY_STATS
from tidewater.streaming.aggregates import HOURLY_STATS
from tidewater.streaming.closing import known_clocks, punctual, runs_of
from tidewater.streaming.corrections import changes_by_load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns_and_aggregates_partially(spark, tiny):
    plan = _plan(readings.avg_temperature_by_device(spark, tiny))
    assert "ReadSchema: struct<device_id:string,temperature:double>" in plan
    assert "partial_avg" in plan
    assert plan.count("Exchange") == 1


def test_decode_runs_without_python(spark, tiny):
    plan = _plan(topic.decode_messages(spark, tiny))
    assert "Python" not in plan
    assert plan.count("parseJson") == 1


def test_copy_removal_reuses_the_key_partitioning(spark, tiny):
    plan = _plan(topic.decode_messages(spark, tiny))
    # At most the one exchange that spreads a narrow scan by message key.
    assert plan.count("Exchange") <= 1


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(readings.hottest_readings_top_k(spark, tiny))
    assert "PushedFilters: [IsNotNull(temperature)]" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "limit" in plan.lower()


def test_per_device_scans_never_window_a_whole_device(spark, tiny):
    """Windows over the readings are keyed by device and time bucket; the only window keyed by
    the device alone runs over one carried row per bucket, ordered by the bucket."""
    import re

    for job in (readings.reading_deltas, readings.moving_avg_temperature, readings.device_sessions):
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", _plan(job(spark, tiny)))
        assert specs
        assert all("_scan_bucket" in spec for spec in specs), specs


@pytest.mark.parametrize("job", [series.align_readings_to_utc, arrivals.arrival_lag_by_device, arrivals.device_clock_offsets])
def test_figures_of_all_devices_are_not_broadcast(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("opened", [lambda rows: runs_of(rows, wallclock_micros("event_ts"), 60), HOURLY_STATS.partial])
def test_clocks_of_all_devices_are_not_broadcast_to_each_batch(spark, tiny, opened):
    clocks = known_clocks(spark, tiny, new_run_dir(spark, "clocks"))
    plan = _plan(opened(punctual(decoded_messages(spark, tiny), clocks, 0)))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_changes_by_load_deal_out_new_and_earlier_totals_once(spark, tmp_path):
    spark.createDataFrame([], HOURLY_STATS.schema).write.parquet(f"{tmp_path}/totals")
    totals = spark.read.parquet(f"{tmp_path}/totals")
    gained = totals.selectExpr("*", "1L AS commit_id", "TIMESTAMP '2026-03-20 00:00:00' AS committed_at")
    changes = changes_by_load(gained.hint("merge"), totals)
    assert _plan(changes).count("Exchange hashpartitioning") == 2
