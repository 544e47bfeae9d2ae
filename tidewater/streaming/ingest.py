"""The ingest job: topic -> decode -> readings table, with rejects and debug lines alongside.

The job reads the topic from its earliest offset with no watermark, so every
message counts however late it arrives.  Accepted readings are appended to
the readings table about every 5 seconds; undecodable messages are skipped
without stopping the stream and can be kept in a quarantine table.  Delivery
is exactly-once across restarts (see :mod:`tidewater.streaming.delivery`).

The table operations built on the ingest layout live here too: listing and
describing the published readings table, reading the table as of an earlier
commit, and rolling it back to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.format import debug_line
from tidewater.schema import MESSAGE_KEY, QUARANTINE_SCHEMA, READING_COLUMNS
from tidewater.session import new_run_dir, work_root
from tidewater.sources import catalog, versions
from tidewater.sources.tables import TOPIC, TOPIC_AFTER_STOP
from tidewater.sources.topic import accepted, kafka_options, read_broker_stream, read_landed_stream
from tidewater.streaming.delivery import Batch, Sink, run_delivery

AVAILABLE_NOW = {"availableNow": True}
EVERY_5_SECONDS = {"processingTime": "5 seconds"}


def table_sink(spark: SparkSession, table: str, columns=READING_COLUMNS) -> Sink:
    """Append each batch's accepted readings to a catalog table, one folder and one commit per batch."""

    def write(messages: DataFrame, batch_id: Batch) -> None:
        rows = accepted(messages).select(*columns)
        versions.append(spark, table, rows, "ingest", batch_id.ledger.query_name(), int(batch_id))

    return write


def iceberg_sink(table: str, columns=READING_COLUMNS) -> Sink:
    """Append each batch's accepted readings to an Iceberg table, one commit per batch."""

    def write(messages: DataFrame, batch_id: Batch) -> None:
        mark = f"{batch_id.ledger.query_name()}/{int(batch_id)}"
        catalog.append_commit(accepted(messages).select(*columns), table, mark)

    return write


def quarantine_sink(location: str) -> Sink:
    """Write each batch's rejected messages, with their raw text and reason, to a folder per batch."""

    def write(messages: DataFrame, batch_id: Batch) -> None:
        rejects = messages.where(F.col("reason").isNotNull()).select(
            *MESSAGE_KEY, "broker_ts", "value_text", "reason"
        )
        batch_id.land(rejects, location, "rejects")

    return write


def debug_sink(location: str) -> Sink:
    """Write one debug line per accepted reading, as text files, one folder per batch."""

    def write(messages: DataFrame, batch_id: Batch) -> None:
        lines = accepted(messages).select(debug_line().alias("value"))
        batch_id.land(lines, location, "debug", fmt="text")

    return write


def read_batches(spark: SparkSession, location: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Everything written to a per-batch folder layout."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.format(fmt).load(location)


def start_ingest(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    table_location: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    extra_sinks: list[Sink] | None = None,
    extra: dict | None = None,
    columns=READING_COLUMNS,
    landed_copies: bool = True,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
):
    """Ensure the readings table, then start appending the topic ``stream`` to it.

    ``fmt`` and ``properties`` are those of the table: ``parquet``, or ``iceberg`` for a
    table in an Iceberg catalog.

    Pass ``landed_copies=False`` when ``stream`` reads Kafka directly (see
    :func:`tidewater.sources.topic.kafka_options`).
    """
    catalog.create_table_if_absent(spark, table, table_location, fmt=fmt, properties=properties)
    readings = iceberg_sink(table, columns) if fmt == "iceberg" else table_sink(spark, table, columns)
    sinks = [readings, *(extra_sinks or [])]
    return run_delivery(
        stream, checkpoint, sinks, extra=extra, trigger=trigger or EVERY_5_SECONDS, landed_copies=landed_copies
    )


def ingest_broker_to_iceberg(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_offsets_per_trigger: int = 50_000_000,
):
    """Start appending a live topic, from its earliest offset, to an Iceberg table.

    ``table`` is qualified by a catalog that the session knows (see
    :func:`tidewater.sources.catalog.iceberg_catalog_conf`); its namespace and the table
    are created if absent.  A backlog is read in batches of ``max_offsets_per_trigger``.
    """
    options = kafka_options(bootstrap_servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    catalog.ensure_namespace(spark, table.rpartition(".")[0])
    return start_ingest(
        spark, read_broker_stream(spark, options), table, None, checkpoint, trigger,
        landed_copies=False, fmt="iceberg", properties={"format-version": "2"},
    )


def start_quarantine(
    spark: SparkSession, stream: DataFrame, location: str, checkpoint: str, trigger=None, landed_copies: bool = True
):
    """Start the quarantine query: every rejected message written once to ``location``."""
    # Accepted texts, nearly all of the topic, are not carried along.
    extra = {"value_text": lambda: F.when(F.col("reason").isNotNull(), F.col("_text"))}
    return run_delivery(stream, checkpoint, [quarantine_sink(location)], extra=extra,
                        trigger=trigger or EVERY_5_SECONDS, landed_copies=landed_copies)


# --- jobs over a folder of landed topic tables ---------------------------------------------------


def run_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh namespace and working folder for one run of a job."""
    root = new_run_dir(spark, label)
    namespace = f"{label}_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, namespace, f"{root}/warehouse")
    return namespace, root


def ingest_once(spark: SparkSession, data_dir: str, topic: str, table: str, location: str, checkpoint: str,
                extra_sinks=None, extra=None, columns=READING_COLUMNS) -> None:
    """Run the ingest query over everything landed in ``topic`` and wait for it to finish."""
    stream = read_landed_stream(spark, data_dir, topic)
    query = start_ingest(spark, stream, table, location, checkpoint, AVAILABLE_NOW, extra_sinks, extra, columns)
    query.awaitTermination()


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed topic into a new readings table and return the table's contents."""
    namespace, root = run_namespace(spark, "ingest")
    table = catalog.qualified(namespace, "readings")
    ingest_once(spark, data_dir, TOPIC, table, f"{root}/table", f"{root}/checkpoint")
    return spark.table(table)


def stream_replay_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole landed topic as a stream from its start, with no watermark, into a file table.

    Nothing is late: every landed row is delivered, once, through Spark's
    exactly-once file sink.
    """
    root = new_run_dir(spark, "replay")
    query = (
        read_landed_stream(spark, data_dir, TOPIC)
        .writeStream.format("parquet")
        .option("path", f"{root}/landed")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/landed")


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure the readings table, ingest into it, ensure it again, and return its rows (all kept)."""
    namespace, root = run_namespace(spark, "ensure")
    table = catalog.qualified(namespace, "readings")
    catalog.create_table_if_absent(spark, table, f"{root}/table")
    ingest_once(spark, data_dir, TOPIC, table, f"{root}/table", f"{root}/checkpoint")
    catalog.create_table_if_absent(spark, table, f"{root}/other")
    return spark.table(table)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed rows of the readings table, read through the catalog after an ingest run."""
    namespace, root = run_namespace(spark, "scan")
    table = catalog.qualified(namespace, "readings")
    ingest_once(spark, data_dir, TOPIC, table, f"{root}/table", f"{root}/checkpoint")
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, stop, restart on the same checkpoint over the topic fetched again, restart once more."""
    namespace, root = run_namespace(spark, "resume")
    table = catalog.qualified(namespace, "readings")
    location, checkpoint = f"{root}/table", f"{root}/checkpoint"
    ingest_once(spark, data_dir, TOPIC, table, location, checkpoint)
    ingest_once(spark, data_dir, TOPIC_AFTER_STOP, table, location, checkpoint)
    # A start with nothing new to read appends nothing.
    ingest_once(spark, data_dir, TOPIC_AFTER_STOP, table, location, checkpoint)
    return spark.table(table)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and, alongside it with its own checkpoint, the quarantine of rejected messages."""
    namespace, root = run_namespace(spark, "quarantine")
    table = catalog.qualified(namespace, "readings")
    ingest = start_ingest(spark, read_landed_stream(spark, data_dir, TOPIC), table, f"{root}/table",
                          f"{root}/checkpoint", AVAILABLE_NOW)
    quarantine = start_quarantine(spark, read_landed_stream(spark, data_dir, TOPIC), f"{root}/quarantine",
                                  f"{root}/quarantine_checkpoint", AVAILABLE_NOW)
    ingest.awaitTermination()
    quarantine.awaitTermination()
    return read_batches(spark, f"{root}/quarantine", schema=QUARANTINE_SCHEMA)


def debug_format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest with the debug side output and return the debug lines it wrote."""
    namespace, root = run_namespace(spark, "debug")
    table = catalog.qualified(namespace, "readings")
    ingest_once(spark, data_dir, TOPIC, table, f"{root}/table", f"{root}/checkpoint",
                extra_sinks=[debug_sink(f"{root}/debug")])
    return read_batches(spark, f"{root}/debug", fmt="text").select(F.col("value").alias("line"))


def _ensure_named_table(spark: SparkSession, data_dir: str) -> str:
    """Ingest into ``default.iot_events_iceberg``, the readings table under its published name.

    The table has one lasting folder and one lasting checkpoint under the
    shared working folder, so running this again appends only messages not
    yet delivered, and ensuring the table again keeps its rows.
    """
    name = catalog.qualified(catalog.DEFAULT_NAMESPACE, catalog.READINGS_TABLE)
    root = f"{work_root(spark)}/tidewater/{catalog.READINGS_TABLE}"
    location = catalog.table_location(spark, name) if spark.catalog.tableExists(name) else f"{root}/table"
    ingest_once(spark, data_dir, TOPIC, name, location, f"{root}/checkpoint")
    catalog.create_table_if_absent(spark, name, location)
    return name


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, then list the permanent tables of the readings namespace."""
    _ensure_named_table(spark, data_dir)
    return catalog.show_tables(spark, catalog.DEFAULT_NAMESPACE)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, then list the readings table's column names and types."""
    return catalog.describe_columns(spark, _ensure_named_table(spark, data_dir))


def read_table_as_of(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The readings table as it stood after its commit ``version``, counted from 0 over all writers."""
    return versions.commit_log(spark, table).read(spark.table(table).schema, version)


def rollback_to(spark: SparkSession, table: str, version: int, new_location: str | None = None) -> DataFrame:
    """Return the table to its state after commit ``version``, swapping its contents atomically.

    The rollback is a commit of its own, so the states it undoes can still be read.
    """
    return versions.rewrite(spark, table, lambda rows: rows, "rollback", new_location, version)


def _two_commits(spark: SparkSession, data_dir: str, label: str) -> tuple[str, str]:
    namespace, root = run_namespace(spark, label)
    table = catalog.qualified(namespace, "readings")
    location, checkpoint = f"{root}/table", f"{root}/checkpoint"
    ingest_once(spark, data_dir, TOPIC, table, location, checkpoint)
    ingest_once(spark, data_dir, TOPIC_AFTER_STOP, table, location, checkpoint)
    return table, root


def read_table_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in two commits (before and after a stop) and read the table as of the first."""
    table, _ = _two_commits(spark, data_dir, "asof")
    return read_table_as_of(spark, table, 0)


def rollback_table_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in two commits, then roll the table back to the first commit."""
    table, root = _two_commits(spark, data_dir, "rollback")
    return rollback_to(spark, table, 0, f"{root}/rolled_back")
