"""Loading the tables a job works on from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schema import READING_COLUMNS

TOPIC = "sensor_messages"
TOPIC_AFTER_STOP = "sensor_messages_next"
READINGS = "device_readings"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table from ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings table, with its five columns in table order."""
    return load(spark, data_dir, READINGS).select(*READING_COLUMNS)
