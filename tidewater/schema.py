"""Schemas shared by every job: the landed topic, the readings table, the rejects."""

from __future__ import annotations

from pyspark.sql import types as T

# The five wire keys of a reading message, in the order the decoder checks them,
# with the column each one lands in and that column's type.
READING_FIELDS: tuple[tuple[str, str, T.DataType], ...] = (
    ("device_id", "device_id", T.StringType()),
    ("timestamp", "event_ts", T.TimestampNTZType()),
    ("temperature", "temperature", T.DoubleType()),
    ("humidity", "humidity", T.DoubleType()),
    ("record_id", "record_id", T.LongType()),
)

READING_COLUMNS: tuple[str, ...] = tuple(col for _, col, _ in READING_FIELDS)

READING_SCHEMA = T.StructType(
    [T.StructField(col, dtype, True) for _, col, dtype in READING_FIELDS]
)

# A message as landed from the topic: its position, broker time and raw bytes.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

MESSAGE_KEY: tuple[str, str] = ("partition_no", "msg_offset")

# Rejected messages kept for inspection.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("value_text", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def reading_ddl() -> str:
    """Column list of the readings table as SQL DDL."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in READING_SCHEMA.fields)
