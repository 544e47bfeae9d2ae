"""Device readings as comparable time series: hourly grids, out-of-range episodes, one UTC time line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import zone_suffix
from tidewater.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_wallclock, wallclock_micros
from tidewater.operators.quantiles import median_with_extremes
from tidewater.operators.sequence import with_last_marked_before, with_previous_rows
from tidewater.operators.skew import join_per_key
from tidewater.plans.arrivals import accepted_with_lag
from tidewater.plans.readings import scan_bucket
from tidewater.schema import MESSAGE_KEY, READING_COLUMNS
from tidewater.sources.tables import load_readings


def _finite(column: str) -> Column:
    """Whether a measurement is a number; NULL, NaN and the infinities are not."""
    return F.abs(column) < float("inf")


def hourly_grid(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Temperature and humidity of every device at each full hour, interpolated linearly in time.

    Readings of one moment count as their mean.  Hours before a device's first reading,
    after its last and in silences longer than ``max_gap_hours`` get no row.
    """
    points = (
        readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
        .where(_finite("temperature") & _finite("humidity"))
        .groupBy("device_id", "event_ts")
        .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
    )
    scanned = with_previous_rows(
        points, ["device_id"], ["event_ts"], scan_bucket(), ["event_ts", "temperature", "humidity"]
    )
    at, before = F.col("_at"), F.col("_before")
    last_hour = at - F.pmod(at, F.lit(MICROS_PER_HOUR))
    after_before = before - F.pmod(before, F.lit(MICROS_PER_HOUR)) + MICROS_PER_HOUR
    # Without a point near enough before it, a point only gives the hour it falls on.
    first_hour = F.when(at - before <= max_gap_hours * MICROS_PER_HOUR, after_before).otherwise(at)
    hours = F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour, F.lit(MICROS_PER_HOUR)))
    gridded = (
        scanned.withColumn("_previous", F.get("prev_rows", F.lit(0)))
        .withColumn("_at", wallclock_micros("event_ts"))
        .withColumn("_before", wallclock_micros("_previous.event_ts"))
        .withColumn("_hour", F.explode(hours))
    )

    def value(name: str) -> Column:
        old, new = F.col(f"_previous.{name}"), F.col(name)
        between = old + (new - old) * (F.col("_hour") - before) / (at - before)
        return F.when(F.col("_hour") == at, new).otherwise(between).alias(name)

    hour = utc_wallclock(F.timestamp_micros("_hour")).alias("hour_ts")
    return gridded.select("device_id", hour, value("temperature"), value("humidity"))


def out_of_range_stretches(readings: DataFrame, lowest: float = 15.0, highest: float = 35.0) -> DataFrame:
    """Each stretch in which a device's temperature stayed outside the expected range.

    A moment is out of range if any of its readings is; a stretch ends with the last such
    moment before one in range, ``back_ts``.
    """
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    outside = (F.col("temperature") < lowest) | (F.col("temperature") > highest)
    moments = (
        rows.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
        .groupBy("device_id", "event_ts")
        .agg(
            F.count_if(outside).alias("n_outside"),
            F.min(F.when(outside, F.col("temperature"))).alias("low"),
            F.max(F.when(outside, F.col("temperature"))).alias("high"),
        )
    )
    scanned = with_previous_rows(moments, ["device_id"], ["event_ts"], scan_bucket(), ["n_outside"])
    is_out = F.col("n_outside") > 0
    was_out = F.coalesce(F.get("prev_rows", F.lit(0))["n_outside"] > 0, F.lit(False))
    starts = F.when(is_out & ~was_out, F.col("event_ts"))
    # Moments in range belong to the stretch before them; the first of them ends it.
    marked = with_last_marked_before(scanned, ["device_id"], ["event_ts"], scan_bucket(), starts, "start_ts")
    return (
        marked.where(F.col("start_ts").isNotNull())
        .groupBy("device_id", "start_ts")
        .agg(
            F.max(F.when(is_out, F.col("event_ts"))).alias("end_ts"),
            F.min(F.when(~is_out, F.col("event_ts"))).alias("back_ts"),
            F.sum("n_outside").alias("n_rows"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
        )
    )


def written_offset(suffix: Column) -> Column:
    """Seconds east of UTC of a zone suffix such as ``Z`` or ``+07:00``; NULL if it has no offset."""
    sign = F.when(suffix.startswith("-"), -1).otherwise(1)
    parts = [F.regexp_extract(suffix, r"^[+-](\d\d):(\d\d)(?::(\d\d))?", i) for i in (1, 2, 3)]
    hours, minutes, seconds = (F.coalesce(part.try_cast("bigint"), F.lit(0)) for part in parts)
    return F.when(F.upper(suffix).startswith("Z"), F.lit(0).cast("bigint")).when(
        suffix.rlike(r"^[+-]\d\d:\d\d"), sign * (hours * 3600 + minutes * 60 + seconds)
    )


# --- jobs over a folder of tables -------------------------------------------------------------


def resample_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's readings on a common hourly grid, for comparing devices and for forecasts."""
    return hourly_grid(load_readings(spark, data_dir))


def out_of_range_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of temperatures outside 15 to 35 degrees, with extremes and the return to normal."""
    return out_of_range_stretches(load_readings(spark, data_dir))


def align_readings_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with their event time in UTC.

    The zone offset written in a message holds.  Where there is none, it is the median
    difference between the device's event times and the broker's, to the quarter of an hour.
    """
    written = {"_written": lambda: written_offset(zone_suffix(F.col("_v_timestamp")))}
    messages = accepted_with_lag(spark, data_dir, extra=written)
    lags = messages.select("device_id", (-F.col("lag_seconds")).alias("ahead"))
    clocks = median_with_extremes(lags, ["device_id"], "ahead").select("device_id", "median")
    clock_offset = (F.round(F.col("median") / 900) * 900).cast("bigint")
    aligned = join_per_key(messages, clocks, ["device_id"]).withColumn(
        "offset_seconds", F.coalesce("_written", clock_offset)
    )
    utc = F.timestamp_micros(wallclock_micros("event_ts") - F.col("offset_seconds") * MICROS_PER_SECOND)
    return aligned.select(*MESSAGE_KEY, *READING_COLUMNS, "offset_seconds", utc.alias("event_utc"))
