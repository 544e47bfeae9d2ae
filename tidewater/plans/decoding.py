"""Each step of the message decoder as its own result over the landed topic.

These jobs show what one step of ingest does to every distinct message, for
inspecting the decoder on real traffic: the payload as text, each field's
coercion, the filter that drops undecodable messages, the rejects it sets
aside, and the binding to the table schema.  They run the same column
expressions as the ingest job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import coerce_double, coerce_long, coerce_text, json_kind, parse_local_timestamp
from tidewater.plans.maintenance import encode_readings
from tidewater.schema import MESSAGE_KEY, READING_COLUMNS, READING_SCHEMA
from tidewater.session import apply_decoder_conf
from tidewater.sources.tables import TOPIC, load_readings
from tidewater.sources.topic import accepted, decoded_landing, decoded_messages, distinct_messages, read_landed


def _value(key: str):
    return F.col(f"_v_{key}")


def message_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    msgs = decoded_messages(spark, data_dir, TOPIC, extra={"value_text": lambda: F.col("_text")})
    return msgs.select(*MESSAGE_KEY, "value_text")


def coerce_text_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message holding a ``device_id`` key: the value's JSON kind and its text reading."""
    extra = {
        "json_kind": lambda: json_kind(_value("device_id")),
        "device_id_text": lambda: coerce_text(_value("device_id")),
    }
    msgs = decoded_messages(spark, data_dir, TOPIC, extra=extra)
    return msgs.where(F.col("json_kind").isNotNull()).select(*MESSAGE_KEY, "json_kind", "device_id_text")


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message holding a ``timestamp`` key: the raw value and the parsed local time."""
    extra = {
        "timestamp_json": lambda: F.to_json(_value("timestamp")),
        "parsed_ts": lambda: parse_local_timestamp(_value("timestamp")),
    }
    msgs = decoded_messages(spark, data_dir, TOPIC, extra=extra)
    return msgs.where(F.col("timestamp_json").isNotNull()).select(
        *MESSAGE_KEY, "timestamp_json", F.col("parsed_ts").alias("event_ts")
    )


def coerce_double_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every object message: temperature and humidity as the decoder reads them (NULL when absent)."""
    extra = {
        "temperature_value": lambda: F.when(_value("temperature").isNotNull(), coerce_double(_value("temperature"))),
        "humidity_value": lambda: F.when(_value("humidity").isNotNull(), coerce_double(_value("humidity"))),
        "_is_object": lambda: F.col("_doc").isNotNull(),
    }
    msgs = decoded_messages(spark, data_dir, TOPIC, extra=extra)
    return msgs.where("_is_object").select(
        *MESSAGE_KEY,
        F.col("temperature_value").alias("temperature"),
        F.col("humidity_value").alias("humidity"),
    )


def coerce_long_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message holding a ``record_id`` key: the value's JSON kind and its long reading."""
    extra = {
        "json_kind": lambda: json_kind(_value("record_id")),
        "record_id_value": lambda: coerce_long(_value("record_id")),
    }
    msgs = decoded_messages(spark, data_dir, TOPIC, extra=extra)
    return msgs.where(F.col("json_kind").isNotNull()).select(
        *MESSAGE_KEY, "json_kind", F.col("record_id_value").alias("record_id")
    )


def json_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five typed reading columns of every accepted message."""
    return accepted(decoded_messages(spark, data_dir, TOPIC)).select(*READING_COLUMNS)


def drop_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with their position; undecodable ones are filtered out, not raised."""
    return accepted(decoded_messages(spark, data_dir, TOPIC)).select(*MESSAGE_KEY, *READING_COLUMNS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected message's text and the reason it failed."""
    apply_decoder_conf(spark)
    landed = decoded_landing(read_landed(spark, data_dir, TOPIC), extra={"value_text": lambda: F.col("_text")})
    # Copies are equal, so only rejected texts need to go through their removal.
    rejected = landed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value_text", "reason")
    return distinct_messages(rejected)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings bound to the table's declared columns and types (``DataFrame.to``)."""
    return accepted(decoded_messages(spark, data_dir, TOPIC)).to(READING_SCHEMA)


def json_encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading encoded as one JSON message."""
    return encode_readings(load_readings(spark, data_dir))
