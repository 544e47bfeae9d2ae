"""Approximate answers that stay cheap at any scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna style ``percentile_approx``; both keep a small,
fixed-size summary per group and merge the summaries after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import utc_hour
from tidewater.session import new_run_dir
from tidewater.sources.tables import TOPIC, load_readings
from tidewater.sources.topic import accepted, decoded_messages

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Registers of a stored distinct-count sketch, as a power of two: a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14


def approx_distinct_devices_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices with accepted messages per broker hour (UTC)."""
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC)).select("broker_ts", "device_id")
    return msgs.groupBy(utc_hour("broker_ts").alias("hour_start")).agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).alias("n_devices_est")
    )


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile temperature per device."""
    pct = F.percentile_approx("temperature", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy("device_id")
        .agg(pct.alias("_p"))
        .select("device_id", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
    )


def approx_temperature_quantiles_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile temperature per device of the stored table."""
    return temperature_quantiles(load_readings(spark, data_dir))


def heavy_hitters(devices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices holding at least ``min_share`` of all rows, with their counts.

    One scan counts rows per device with map-side partial aggregation, which
    keeps one counter per device per task however skewed the devices are; the
    total is a scalar subquery over the same per-device counts, whose exchange
    Spark reuses.
    """
    counts = devices.groupBy("device_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(min_share) * total)


def approx_heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices sending at least one percent of all accepted messages, with their counts."""
    msgs = accepted(decoded_messages(spark, data_dir, TOPIC)).select("device_id")
    return heavy_hitters(msgs)


# --- distinct devices over any range of dates ------------------------------------------------------------


def daily_device_sketches(readings: DataFrame) -> DataFrame:
    """One sketch of the devices seen on each event date (``event_date``, ``devices``).

    A sketch has the same size however many readings a date has.
    """
    seen = readings.where("device_id IS NOT NULL AND event_ts IS NOT NULL")
    return seen.groupBy(F.to_date("event_ts").alias("event_date")).agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))


def with_new_readings(sketches: DataFrame, readings: DataFrame) -> DataFrame:
    """The sketches of the dates that ``readings`` touch, brought up to date; all other dates keep theirs."""
    new = daily_device_sketches(readings)
    known = sketches.join(new.select("event_date"), "event_date", "left_semi")
    return known.unionByName(new).groupBy("event_date").agg(F.hll_union_agg("devices").alias("devices"))


def distinct_devices_up_to(sketches: DataFrame, lengths: list[int]) -> DataFrame:
    """Estimated distinct devices on the last ``lengths`` days up to each date, from the sketches alone.

    Each date's sketch is dealt out to the ranges that hold it; only dates with a sketch end a range.
    """
    n_days = F.explode(F.array(*map(F.lit, lengths))).alias("n_days")
    parts = sketches.select("event_date", "devices", n_days).select(
        "n_days", "devices", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)).alias("later"), "event_date"
    )
    ranges = parts.select(F.date_add("event_date", F.col("later")).alias("to_date"), "n_days", "devices")
    ends = sketches.select(F.col("event_date").alias("to_date"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices_est")
    return ranges.join(ends, "to_date", "left_semi").groupBy("to_date", "n_days").agg(estimate)


def distinct_devices_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active devices, from one stored sketch per date."""
    folder = f"{new_run_dir(spark, 'device_sketches')}/by_day"
    daily_device_sketches(load_readings(spark, data_dir)).write.parquet(folder)
    return distinct_devices_up_to(spark.read.parquet(folder), [1, 7, 30])
