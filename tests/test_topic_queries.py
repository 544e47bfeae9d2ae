"""Topic questions agree with expected-result SQL over a plainly decoded copy of the topic."""

from __future__ import annotations

import math

import duckdb
import pytest

from tests import plain_decoder
from tests.compare import assert_same_rows
from tidewater.plans import arrivals, reconcile, sketches, topic, topic_sql

CASES = [
    (topic.rejection_counts_by_reason, topic_sql.REJECTIONS_PER_REASON),
    (topic.rejection_rate_by_hour, topic_sql.REJECTED_SHARE_PER_BROKER_HOUR),
    (topic.hourly_message_volume, topic_sql.VOLUME_PER_BROKER_HOUR),
    (reconcile.dedup_decoded_readings, topic_sql.FIRST_ARRIVAL_PER_READING),
    (reconcile.reconcile_topic_with_table, topic_sql.TOPIC_AGAINST_TABLE_PER_DEVICE_DAY),
    (arrivals.late_arrivals, topic_sql.MESSAGES_LATER_THAN_SIX_HOURS),
    (arrivals.arrival_lag_by_device, topic_sql.ARRIVAL_LAG_PER_DEVICE),
    (arrivals.out_of_order_arrivals, topic_sql.OUT_OF_ORDER_PER_DEVICE),
    (topic.zone_suffix_usage, topic_sql.ZONE_SUFFIXES_PER_DEVICE),
    (topic.field_kind_counts, topic_sql.JSON_KINDS_PER_FIELD),
    (topic.device_id_variants, topic_sql.DEVICE_IDS_DIFFERING_IN_CASE_OR_SPACE),
    (topic.oversized_messages, topic_sql.PAYLOADS_OVER_1024_BYTES),
    (topic.schema_drift_keys, topic_sql.TOP_LEVEL_KEY_INVENTORY),
    (topic.partition_offset_summary, topic_sql.PARTITION_OFFSET_SUMMARY),
    (topic.offset_gaps, topic_sql.MISSING_OFFSET_RUNS),
    (topic.duplicate_offset_copies, topic_sql.LOADER_COPIES),
    (topic.producer_retry_duplicates, topic_sql.IDENTICAL_PAYLOAD_GROUPS),
    (arrivals.device_clock_offsets, topic_sql.CLOCK_OFFSET_PER_DEVICE),
]

_DECODED = {}


def connection(data_dir: str):
    if data_dir not in _DECODED:
        _DECODED[data_dir] = plain_decoder.decoded_topic(f"{data_dir}/sensor_messages.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("decoded_messages", _DECODED[data_dir])
    for name in ("device_readings", "sensor_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = connection(data_dir).execute(sql).fetchdf()
    assert_same_rows(job(spark, data_dir), expected, rel=1e-9, abs_tol=1e-6)


def _accepted(data_dir):
    connection(data_dir)
    frame = _DECODED[data_dir]
    return frame[frame["reason"].isna()]


def _rank_ok(values, q, got, n_tol=0.01, rel=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - n_tol * n)), min(n, math.ceil(target + n_tol * n))
    if any(v == got for v in values[lo - 1:hi]):
        return True
    exact = values[max(target, 1) - 1]
    return abs(got - exact) <= rel * abs(exact)


def test_approx_distinct_devices_per_hour(spark, sf001):
    acc = _accepted(sf001)
    exact = acc.assign(h=acc["broker_ts"].dt.floor("h")).groupby("h")["device_id"].nunique()
    got = {r["hour_start"]: r["n_devices_est"] for r in sketches.approx_distinct_devices_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact.index.to_pydatetime())
    for hour, n in exact.items():
        assert abs(got[hour.to_pydatetime()] - n) <= max(0.05 * n, 2)


def test_heavy_hitters_bounds(spark, odd):
    acc = _accepted(odd)
    counts = acc.groupby("device_id").size()
    total = counts.sum()
    got = {r["device_id"]: r["est_count"] for r in sketches.approx_heavy_hitter_devices(spark, odd).collect()}
    for device, n in counts.items():
        if n >= 0.01 * total:
            assert device in got
        if n < 0.005 * total:
            assert device not in got
    for device, est in got.items():
        assert abs(est - counts[device]) <= 0.002 * total


def test_temperature_quantiles_by_rank(spark, odd):
    import pandas as pd

    table = pd.read_parquet(f"{odd}/device_readings.parquet")
    table = table[table["temperature"].notna()]
    got = sketches.approx_temperature_quantiles_by_device(spark, odd).collect()
    groups = {k: g["temperature"].tolist() for k, g in table.groupby("device_id", dropna=False)}
    assert len(got) == len(groups)
    for row in got:
        key = row["device_id"] if row["device_id"] is not None else float("nan")
        values = groups.get(row["device_id"]) if row["device_id"] is not None else [
            v for k, vs in groups.items() if not isinstance(k, str) for v in vs]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, row[name]), (key, name)


def test_arrival_lag_percentiles_by_rank(spark, sf001):
    acc = _accepted(sf001).copy()
    acc["lag"] = (acc["broker_ts"] - acc["event_ts"]).dt.total_seconds()
    acc["d"] = acc["broker_ts"].dt.date
    got = arrivals.approx_arrival_lag_percentiles(spark, sf001).collect()
    groups = {d: g["lag"].tolist() for d, g in acc.groupby("d")}
    assert len(got) == len(groups)
    for row in got:
        values = groups[row["broker_date"]]
        assert row["n_messages"] == len(values)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, q, row[name]), (row["broker_date"], name)
