"""Questions about the sensor topic itself: decoding outcomes, volume, offsets and payloads.

A message is one distinct ``(partition_no, msg_offset)``.  Loader copies are
equal in every column, so every job decodes the landed rows first and removes
copies afterwards: the dedup shuffle then moves a handful of small typed
columns rather than the payloads.  Topic partitions and offsets are uniform
keys, so these shuffles are not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import json_kind, zone_suffix
from tidewater.functions.timecols import utc_hour
from tidewater.operators.sequence import with_previous_rows
from tidewater.schema import MESSAGE_KEY, READING_COLUMNS, READING_FIELDS
from tidewater.session import apply_decoder_conf
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import (
    accepted,
    decoded_landing,
    decoded_messages,
    distinct_messages,
    read_landed,
)

DECODED_COLUMNS = ("partition_no", "msg_offset", "broker_ts", "reason", *READING_COLUMNS)


def _share(part, whole):
    return F.try_divide(part.cast("double"), whole.cast("double"))


# --- decoding ---------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed message with its reading fields, or the first reason it was rejected."""
    return decoded_messages(spark, data_dir, TOPIC).select(*DECODED_COLUMNS)


def rejection_counts(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason and their share of all messages.

    One aggregation counts every outcome (accepted messages form the NULL
    reason); the total is summed from those few counts, whose exchange Spark
    reuses, so the topic is decoded once.
    """
    counts = messages.groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages"))
    total = counts.select(F.sum("n_messages")).scalar()
    return counts.where(F.col("reason").isNotNull()).withColumn(
        "share", _share(F.col("n_messages"), total)
    )


def rejection_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages the decoder rejects for each reason, and their share of all messages."""
    return rejection_counts(decoded_messages(spark, data_dir, TOPIC).select(*MESSAGE_KEY, "reason"))


def rejection_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected messages per broker hour (UTC)."""
    msgs = decoded_messages(spark, data_dir, TOPIC).select(*MESSAGE_KEY, "broker_ts", "reason")
    return (
        msgs.groupBy(utc_hour("broker_ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count("reason").alias("n_rejected"),
        )
        .withColumn("rejected_share", _share(F.col("n_rejected"), F.col("n_messages")))
    )


def hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic throughput per broker hour: landed rows, messages, bytes, accepted, rejected."""
    apply_decoder_conf(spark)
    landed = decoded_landing(read_landed(spark, data_dir, TOPIC), extra={"n_bytes": lambda: F.col("_bytes")})
    per_message = (
        landed.groupBy(*MESSAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.first("broker_ts").alias("broker_ts"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("reason", ignorenulls=True).alias("reason"),
        )
    )
    return per_message.groupBy(utc_hour("broker_ts").alias("hour_start")).agg(
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.count("reason").alias("n_rejected"),
    )


def field_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading field, how often accepted messages carried it as each JSON kind."""
    kinds = {f"kind_{key}": (lambda key=key: json_kind(F.col(f"_v_{key}"))) for key, _, _ in READING_FIELDS}
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC, extra=kinds))
    pairs = msgs.select(
        F.explode(
            F.array(*[F.struct(F.lit(key).alias("field"), F.col(f"kind_{key}").alias("json_kind"))
                      for key, _, _ in READING_FIELDS])
        ).alias("p")
    )
    return pairs.groupBy("p.field", "p.json_kind").agg(F.count(F.lit(1)).alias("n_messages"))


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys seen on the topic, with message counts and first broker time."""
    def keys():
        return F.map_keys(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))

    msgs = decoded_messages(spark, data_dir, TOPIC, extra={"_keys": keys}).where(F.col("_keys").isNotNull())
    return (
        msgs.select("broker_ts", F.explode(F.array_distinct("_keys")).alias("json_key"))
        .groupBy("json_key")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.min("broker_ts").alias("first_seen"))
    )


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids that differ only in case or outer white space, with counts per raw text."""
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC)).select("device_id")
    per_raw = msgs.groupBy(F.col("device_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("n_messages"))
    # Simple case mapping: each character becomes one character.
    letters = F.split(F.btrim(F.col("raw_id"), F.lit(" \t\r\n")), "")
    norm = F.array_join(F.transform(letters, lambda c: F.substring(F.lower(c), 1, 1)), "")
    with_norm = per_raw.withColumn("norm_id", norm)
    ambiguous = (
        with_norm.groupBy("norm_id").agg(F.count(F.lit(1)).alias("_n_raw")).where(F.col("_n_raw") >= 2)
    )
    return with_norm.join(ambiguous.select("norm_id"), "norm_id").select("norm_id", "raw_id", "n_messages")


def zone_suffix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, how often the timestamp text carried each zone suffix (dropped when decoding)."""
    def suffix():
        return zone_suffix(F.col("_v_timestamp"))

    msgs = accepted(decoded_messages(spark, data_dir, TOPIC, extra={"zone_suffix": suffix}))
    return msgs.groupBy("device_id", "zone_suffix").agg(F.count(F.lit(1)).alias("n_messages"))


def oversized_messages(spark: SparkSession, data_dir: str, limit_bytes: int = 1024) -> DataFrame:
    """Messages whose payload exceeds ``limit_bytes``, with size, decoded device and reason."""
    apply_decoder_conf(spark)
    large = read_landed(spark, data_dir, TOPIC).where(F.octet_length("value") > limit_bytes)
    msgs = distinct_messages(decoded_landing(large, extra={"n_bytes": lambda: F.col("_bytes")}))
    return msgs.select(*MESSAGE_KEY, "n_bytes", "device_id", "reason")


# --- offsets and copies -------------------------------------------------------------------------


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct messages, offset range, missing offsets, broker times."""
    landed = read_landed(spark, data_dir, TOPIC).select(*MESSAGE_KEY, "broker_ts")
    per_message = landed.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("broker_ts").alias("_first"), F.max("broker_ts").alias("_last")
    )
    return (
        per_message.groupBy("partition_no")
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_messages"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.min("_first").alias("first_broker_ts"),
            F.max("_last").alias("last_broker_ts"),
        )
        .withColumn(
            "missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")
        )
        .select(
            "partition_no", "n_rows", "n_messages", "min_offset", "max_offset",
            "missing_offsets", "first_broker_ts", "last_broker_ts",
        )
    )


# Offsets per bucket when scanning a partition's offsets in order.
OFFSET_BUCKET = 1 << 20


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of offsets missing inside a partition's landed range."""
    offsets = read_landed(spark, data_dir, TOPIC).select(*MESSAGE_KEY).distinct()
    bucket = F.floor(F.col("msg_offset") / F.lit(OFFSET_BUCKET))
    scanned = with_previous_rows(
        offsets, ["partition_no"], ["msg_offset"], bucket, ["msg_offset"], k=1
    )
    prev = F.when(F.size("prev_rows") > 0, F.element_at("prev_rows", -1)["msg_offset"])
    pairs = scanned.select("partition_no", prev.alias("a"), F.col("msg_offset").alias("b"))
    return pairs.where(F.col("b") > F.col("a") + 1).select(
        "partition_no",
        (F.col("a") + 1).alias("gap_first"),
        (F.col("b") - 1).alias("gap_last"),
        (F.col("b") - F.col("a") - 1).alias("gap_size"),
    )


def duplicate_offset_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the loader landed more than once, with their number of copies."""
    landed = read_landed(spark, data_dir, TOPIC).select(*MESSAGE_KEY, "broker_ts")
    return (
        landed.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("broker_ts").alias("broker_ts"))
        .where(F.col("n_copies") >= 2)
        .select(*MESSAGE_KEY, "broker_ts", "n_copies")
    )


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct messages with identical payload bytes, as producer retries leave them.

    Messages are grouped by the SHA-256 digest and length of their payload, so
    the shuffle moves 40 bytes per message instead of the payload.
    """
    landed = read_landed(spark, data_dir, TOPIC).where(
        F.col("value").isNotNull() & (F.octet_length("value") > 0)
    )
    msgs = distinct_messages(
        landed.select(
            *MESSAGE_KEY,
            "broker_ts",
            F.sha2(F.col("value"), 256).alias("_digest"),
            F.octet_length("value").alias("_len"),
        )
    )
    first = F.min(F.struct("broker_ts", "partition_no", "msg_offset"))
    grouped = msgs.groupBy("_digest", "_len").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("broker_ts").alias("_lo"),
        F.max("broker_ts").alias("_hi"),
    )
    span_ms = ((F.unix_micros("_hi") - F.unix_micros("_lo")) / F.lit(1000)).cast("bigint")
    return grouped.where(F.col("n_messages") >= 2).select(
        F.col("_first.partition_no").alias("first_partition_no"),
        F.col("_first.msg_offset").alias("first_offset"),
        "n_messages",
        span_ms.alias("span_ms"),
    )
