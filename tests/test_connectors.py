"""Connector settings for a live broker and an Iceberg catalog (no service is contacted)."""

from __future__ import annotations

from tidewater.session import apply_decoder_conf
from tidewater.sources import catalog
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import (
    accepted, decoded_landing, from_kafka_columns, kafka_options, read_landed, read_landed_stream,
)
from tidewater.streaming import ingest


def test_kafka_reads_from_the_earliest_offset():
    opts = kafka_options("broker:9092", "iot-events", min_partitions=64, max_offsets_per_trigger=5_000_000)
    assert opts["maxOffsetsPerTrigger"] == "5000000"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "iot-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["minPartitions"] == "64"
    assert "groupIdPrefix" in opts


def test_kafka_columns_take_the_landed_names(spark):
    df = spark.createDataFrame(
        [(b"k", b"{}", "iot-events", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    assert from_kafka_columns(df).columns == ["partition_no", "msg_offset", "broker_ts", "value"]


def test_iceberg_catalog_settings():
    # Made-up endpoint and credentials for the test.
    conf = catalog.iceberg_catalog_conf(
        "lake", "jdbc:postgresql://db:5432/catalog", "s3://warehouse/", "user", "secret", "http://store:9000",
        "store-key", "store-secret",
    )
    assert conf["spark.sql.catalog.lake.s3.access-key-id"] == "store-key"
    assert conf["spark.sql.catalog.lake.s3.secret-access-key"] == "store-secret"
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.lake.uri"] == "jdbc:postgresql://db:5432/catalog"
    assert conf["spark.sql.catalog.lake.warehouse"] == "s3://warehouse/"
    assert conf["spark.sql.catalog.lake.jdbc.password"] == "secret"
    assert conf["spark.sql.catalog.lake.s3.path-style-access"] == "true"


def test_s3a_settings():
    # Made-up credentials for the test.
    conf = catalog.s3a_conf("http://store:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_kafka_write_options():
    from tidewater.plans.maintenance import kafka_write_options

    assert kafka_write_options("broker:9092", "iot-events") == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "iot-events",
    }


def test_a_replayed_batch_is_not_committed_again(spark, monkeypatch):
    # Stands in for an Iceberg table: its snapshots, and a writer that notes what it is given.
    spark.sql("CREATE DATABASE commit_marks")
    spark.sql("CREATE TABLE commit_marks.snapshots AS SELECT map('ingest-batch', 'query/0') AS summary")
    rows, written = spark.range(3), []

    class Writer:
        def option(self, key, value):
            written.append((key, value))
            return self

        def append(self):
            written.append("appended")

    monkeypatch.setattr(type(rows), "writeTo", lambda self, name: Writer())
    catalog.append_commit(rows, "commit_marks", "query/0")
    assert written == []
    catalog.append_commit(rows, "commit_marks", "query/1")
    assert written == [("snapshot-property.ingest-batch", "query/1"), "appended"]


def test_broker_ingest_appends_accepted_readings_to_iceberg(spark, tiny, tmp_path, monkeypatch):
    # The landed topic stands in for the broker, and a list for the Iceberg table.
    created, committed = [], []
    monkeypatch.setattr(ingest, "read_broker_stream", lambda spark, options: read_landed_stream(spark, tiny, TOPIC))
    monkeypatch.setattr(catalog, "ensure_namespace", lambda spark, name: created.append(name))
    monkeypatch.setattr(
        catalog, "create_table_if_absent", lambda spark, name, location, **kind: created.append((name, location, kind))
    )
    monkeypatch.setattr(catalog, "append_commit", lambda rows, name, mark: committed.append((rows.count(), name, mark)))
    query = ingest.ingest_broker_to_iceberg(
        spark, "broker:9092", "iot-events", "lake.db.readings", str(tmp_path / "checkpoint"), ingest.AVAILABLE_NOW
    )
    query.awaitTermination()
    assert created == [
        "lake.db", ("lake.db.readings", None, {"fmt": "iceberg", "properties": {"format-version": "2"}})
    ]
    [(rows, name, mark)] = committed
    apply_decoder_conf(spark)
    copies = decoded_landing(read_landed(spark, tiny, TOPIC))
    assert (rows, name) == (accepted(copies).count(), "lake.db.readings")
    assert mark.endswith("/0")
