"""Delivery latency and arrival order of accepted messages.

``lag_seconds`` is broker time minus event time read as UTC; devices whose
clocks run ahead give negative lags, and clock resets to year 2000 give huge ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import instant_micros, lag_seconds, seconds_between, utc_date
from tidewater.operators.quantiles import median_with_extremes
from tidewater.operators.sequence import with_running_max_before
from tidewater.schema import MESSAGE_KEY
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import accepted, decoded_messages

# Width of the arrival-time buckets of the out-of-order scan (ten minutes).
ARRIVAL_BUCKET_MICROS = 10 * 60 * 1_000_000

# Rank accuracy of the approximate percentiles: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000


def accepted_with_lag(spark: SparkSession, data_dir: str, extra: dict | None = None) -> DataFrame:
    """Accepted messages with ``lag_seconds`` and the ``extra`` columns of the decoder."""
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC, extra=extra))
    return msgs.withColumn("lag_seconds", lag_seconds("broker_ts", "event_ts"))


def late_arrivals(spark: SparkSession, data_dir: str, min_lag_seconds: float = 21600.0) -> DataFrame:
    """Messages that reached the broker more than ``min_lag_seconds`` after their event time."""
    return accepted_with_lag(spark, data_dir).where(F.col("lag_seconds") > min_lag_seconds).select(
        *MESSAGE_KEY, "device_id", "event_ts", "broker_ts", "lag_seconds"
    )


def arrival_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: messages and minimum, median (interpolated) and maximum arrival lag."""
    lags = accepted_with_lag(spark, data_dir).select("device_id", "lag_seconds")
    stats = median_with_extremes(lags, ["device_id"], "lag_seconds")
    return stats.select(
        "device_id",
        F.col("n").alias("n_messages"),
        F.col("min").alias("min_lag"),
        F.col("median").alias("median_lag"),
        F.col("max").alias("max_lag"),
    )


def approx_arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day (UTC): messages and approximate 50th, 95th and 99th percentile lag."""
    lags = accepted_with_lag(spark, data_dir)
    pct = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        lags.groupBy(utc_date("broker_ts").alias("broker_date"))
        .agg(F.count(F.lit(1)).alias("n_messages"), pct.alias("_p"))
        .select("broker_date", "n_messages",
                F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: messages, how many arrived after one with a later event time, and the worst delay.

    Arrival order is (broker_ts, partition_no, msg_offset).  The greatest event
    time among earlier arrivals is a running maximum, computed per ten minutes of broker time
    and carried across those buckets, so a chatty device is spread over many tasks.
    """
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC)).select(
        "device_id", "event_ts", "broker_ts", *MESSAGE_KEY
    )
    order = ["broker_ts", *MESSAGE_KEY]
    bucket = F.floor(instant_micros("broker_ts") / F.lit(ARRIVAL_BUCKET_MICROS))
    scanned = with_running_max_before(msgs, ["device_id"], order, bucket, "event_ts", "_max_before")
    late = F.col("_max_before") > F.col("event_ts")
    delay = F.when(late, seconds_between(F.col("event_ts"), F.col("_max_before")))
    return scanned.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(late).alias("n_out_of_order"),
        F.max(delay).alias("max_delay_seconds"),
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: the median of event time minus broker time, and the whole-hour UTC offset it suggests.

    Devices report their local wall-clock time, often without a zone.  Delivery
    normally takes about a second, so the median difference between a device's
    event time (read as UTC) and the broker's time is its clock's offset from
    UTC; rounding it to whole hours gives the zone the device most likely runs
    in.  The median ignores clock resets and offline uploads as long as they are
    a minority of the device's messages.
    """
    offsets = accepted_with_lag(spark, data_dir).select(
        "device_id", (-F.col("lag_seconds")).alias("offset_seconds")
    )
    stats = median_with_extremes(offsets, ["device_id"], "offset_seconds")
    return stats.select(
        "device_id",
        F.col("n").alias("n_messages"),
        F.col("median").alias("median_offset_seconds"),
        F.round(F.col("median") / 3600.0).cast("int").alias("utc_offset_hours"),
    )
