"""Comparing the topic with the stored table, and collapsing repeated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import READING_COLUMNS
from tidewater.sources.tables import TOPIC, load_readings
from tidewater.sources.topic import accepted, decoded_messages

READING_KEY = ("device_id", "event_ts", "record_id")


def reconcile(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device and event date: readings on the topic, rows in the table, and the difference."""
    topic = (
        messages.groupBy("device_id", F.to_date("event_ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_topic"))
    )
    table = (
        readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("device_id", F.to_date("event_ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_table"))
    )
    both = topic.join(table, ["device_id", "event_date"], "full_outer")
    return both.select(
        "device_id",
        "event_date",
        F.coalesce("n_topic", F.lit(0)).cast("bigint").alias("n_topic"),
        F.coalesce("n_table", F.lit(0)).cast("bigint").alias("n_table"),
    ).withColumn("diff", F.col("n_table") - F.col("n_topic"))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day, accepted topic messages against stored rows, to find gaps and double loads."""
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC)).select("device_id", "event_ts")
    return reconcile(msgs, load_readings(spark, data_dir))


def first_per_reading(messages: DataFrame) -> DataFrame:
    """One row per (device_id, event_ts, record_id): the member that reached the broker first.

    A min over a struct led by (broker_ts, partition_no, msg_offset) picks it in a
    partial aggregation, so repeats of a hot device never meet in one task.
    """
    first = F.min(F.struct("broker_ts", "partition_no", "msg_offset", "temperature", "humidity"))
    return messages.groupBy(*READING_KEY).agg(first.alias("_m")).select(
        "device_id",
        "event_ts",
        F.col("_m.temperature").alias("temperature"),
        F.col("_m.humidity").alias("humidity"),
        "record_id",
        F.col("_m.partition_no").alias("partition_no"),
        F.col("_m.msg_offset").alias("msg_offset"),
    )


def dedup_decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per device, event time and record id, collapsing producer retries and loader copies."""
    return first_per_reading(accepted(decoded_messages(spark, data_dir, TOPIC)))


def missing_from_table(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings on the topic whose (device_id, event_ts, record_id) the table lacks, one per key."""
    candidates = first_per_reading(messages)
    present = readings.select(*READING_KEY).where(
        F.col("device_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("record_id").isNotNull()
    ).distinct()
    return candidates.join(present, list(READING_KEY), "left_anti").select(*READING_COLUMNS)

