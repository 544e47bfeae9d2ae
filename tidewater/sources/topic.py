"""The sensor topic: landed messages in batch and streaming form, and Kafka settings.

Offline, the topic is a Parquet landing of ``(partition_no, msg_offset,
broker_ts, value)`` rows written by a loader.  The loader may write a message
twice; such copies are equal in every column, so a message is identified by
``(partition_no, msg_offset)``.  With a live broker the same jobs read Kafka,
whose columns are renamed to the landed names by :func:`from_kafka_columns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import decode, payload_text
from tidewater.schema import MESSAGE_KEY, MESSAGE_SCHEMA
from tidewater.session import apply_decoder_conf
from tidewater.sources.tables import table_path


# Landing files that one micro-batch reads, so that a backlog runs as batches of known size.
FILES_PER_BATCH = 1000


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than there are cores.

    Decoding is CPU-bound, and a landing made of a few files with large row
    groups can yield only a couple of scan tasks.  A large landing has many
    more splits than cores and is left alone, so the extra exchange only ever
    moves a small table.  The rows are hashed on the message key, so the later
    removal of loader copies finds them already in place and needs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *MESSAGE_KEY)
    return df


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table as a batch frame."""
    return spread_narrow_scan(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, name)))


def read_landed_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """A landed topic table as a stream: every landing file is read once, in arrival order.

    The path is given as a one-file glob so that a single landed file can also be
    followed; a folder of landing files works the same way.  With no
    ``max_files_per_trigger`` the first micro-batch is the whole backlog.
    """
    path = table_path(data_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    group_id_prefix: str = "tidewater",
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` that read a topic from its start.

    No watermark is applied downstream, so every message counts however late.
    ``min_partitions`` splits large topic partitions over more tasks, and
    ``max_offsets_per_trigger`` bounds a micro-batch, so replaying a long
    backlog runs as a series of batches of known size rather than one.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "groupIdPrefix": group_id_prefix,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the landed-topic names."""
    return df.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def read_broker_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as a stream with the landed names, given :func:`kafka_options`."""
    return from_kafka_columns(spark.readStream.format("kafka").options(**options).load())


def decoded_landing(messages: DataFrame, extra: dict | None = None) -> DataFrame:
    """Decode every landed row (copies included), keeping its position and broker time.

    ``extra`` adds columns computed from the parsed message (see :func:`decode`).

    Decoding happens before copies are removed so that the later shuffle moves
    small typed columns instead of payloads.
    """
    return decode(messages, keep=(*MESSAGE_KEY, "broker_ts"), extra=extra)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: loader copies, equal in every column, collapse to one."""
    return df.dropDuplicates(list(MESSAGE_KEY))


def decoded_messages(
    spark: SparkSession, data_dir: str, name: str = "sensor_messages", extra: dict | None = None
) -> DataFrame:
    """Every distinct message of a landed topic, decoded.

    Columns: partition_no, msg_offset, broker_ts, reason and the five reading
    columns, plus any ``extra`` expressions over the landed columns.
    """
    apply_decoder_conf(spark)
    return distinct_messages(decoded_landing(read_landed(spark, data_dir, name), extra))


def accepted(df: DataFrame) -> DataFrame:
    """Only the messages the decoder accepted."""
    return df.where(F.col("reason").isNull())


__all__ = [
    "accepted",
    "decoded_landing",
    "decoded_messages",
    "distinct_messages",
    "from_kafka_columns",
    "kafka_options",
    "payload_text",
    "read_broker_stream",
    "read_landed",
    "read_landed_stream",
]
