"""Table rewrites keep or change exactly the rows they promise."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.plans import maintenance, topic
from tidewater.session import new_run_dir
from tidewater.sources import catalog
from tidewater.sources.tables import load_readings
from tidewater.sources.topic import accepted, decoded_messages


def staged(spark, data_dir, files=None):
    root = new_run_dir(spark, "test")
    namespace = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, namespace, f"{root}/warehouse")
    table = f"{namespace}.readings"
    readings = load_readings(spark, data_dir)
    if files:
        readings = readings.repartition(files)
    readings.write.parquet(f"{root}/table")
    catalog.create_table_if_absent(spark, table, f"{root}/table")
    return table, root


def test_dedup_table_keeps_one_of_each_row(spark, odd):
    table, _ = staged(spark, odd)
    before = spark.table(table)
    expected = before.distinct().toPandas()
    after = maintenance.dedup_table(spark, table)
    assert_same_rows(after, expected)
    assert after.count() == after.distinct().count()
    assert load_readings(spark, odd).subtract(after).count() == 0


def test_compaction_keeps_every_row_and_reduces_files(spark, odd):
    table, _ = staged(spark, odd, files=32)
    before_files = len(spark.table(table).inputFiles())
    expected = spark.table(table).toPandas()
    after = maintenance.compact_table(spark, table)
    assert len(after.inputFiles()) < before_files
    assert_same_rows(after, expected, rel=0, abs_tol=0)
    assert after.schema == load_readings(spark, odd).schema


def test_partitioned_copy_round_trips(spark, odd, tmp_path):
    readings = load_readings(spark, odd)
    out = maintenance.write_partitioned_by_day(readings, str(tmp_path / "by_day"))
    expected = maintenance.with_event_date(readings).toPandas()
    assert_same_rows(out, expected, rel=0, abs_tol=0)
    folders = {p.name for p in (tmp_path / "by_day").iterdir() if p.name.startswith("event_date=")}
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders
    with pytest.raises(Exception):
        maintenance.write_partitioned_by_day(readings, str(tmp_path / "by_day"))


def test_republishing_replaces_the_partitioned_copy(spark, odd, tmp_path):
    readings = load_readings(spark, odd)
    view = "default.readings_by_day_check"
    try:
        maintenance.publish_partitioned_by_day(spark, readings, view, str(tmp_path))
        again = maintenance.publish_partitioned_by_day(spark, readings, view, str(tmp_path))
        assert again.count() == readings.count()
        day = again.where(F.col("event_date") == F.lit("2026-03-10").cast("date"))
        assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {view}")


def test_backfill_adds_missing_keys_once(spark, odd):
    table, _ = staged(spark, odd)
    before = spark.table(table).count()
    messages = accepted(decoded_messages(spark, odd, "sensor_messages"))
    present = load_readings(spark, odd).select("device_id", "event_ts", "record_id").distinct()
    expected_new = (
        messages.select("device_id", "event_ts", "record_id").distinct().join(
            present, ["device_id", "event_ts", "record_id"], "left_anti").count()
    )
    after = maintenance.backfill_missing(spark, table, messages)
    assert after.count() == before + expected_new
    assert maintenance.backfill_missing(spark, table, messages).count() == before + expected_new
    assert load_readings(spark, odd).exceptAll(spark.table(table)).count() == 0


def test_pressure_column_added_and_filled(spark, tiny):
    table, root = staged(spark, tiny)
    n_old = spark.table(table).count()
    after = maintenance.ingest_with_pressure(spark, tiny, table, f"{root}/checkpoint")
    assert after.columns[-1] == "pressure"
    n_new = topic.decode_messages(spark, tiny).where(F.col("reason").isNull()).count()
    assert after.count() == n_old + n_new
    assert after.where(F.col("pressure").isNotNull()).count() > 0
    old_rows = load_readings(spark, tiny).withColumn("pressure", F.lit(None).cast("double"))
    assert old_rows.exceptAll(after).count() == 0


@pytest.mark.parametrize("folder", ["tiny"])
def test_as_of_and_rollback(spark, request, folder):
    from tidewater.streaming import ingest

    data_dir = request.getfixturevalue(folder)
    first_run = ingest.ingest_topic_to_table(spark, data_dir)
    as_of = ingest.read_table_as_of_snapshot(spark, data_dir)
    assert_same_rows(as_of, first_run.toPandas())
    rolled = ingest.rollback_table_to_snapshot(spark, data_dir)
    assert_same_rows(rolled, first_run.toPandas())


def test_exported_messages_decode_to_the_stored_readings(spark, odd):
    from tidewater.functions.decode import decode
    from tidewater.session import apply_decoder_conf

    apply_decoder_conf(spark)
    exported = maintenance.export_readings_to_topic(spark, odd)
    readings = load_readings(spark, odd)
    assert exported.count() == readings.count()
    decoded = decode(exported.select(F.encode("value", "UTF-8").alias("value")))
    complete = readings.dropna()
    got = decoded.where(F.col("reason").isNull()).select(*complete.columns)
    # Rows with NULLs encode NULL as JSON null; only complete rows must round-trip.
    assert sorted(map(repr, got.join(complete.distinct(), complete.columns, "left_semi").collect())) == sorted(
        map(repr, complete.collect())
    )
