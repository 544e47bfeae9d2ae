"""Hourly temperature forecasts for a day, from each device's past readings.

All devices share one daily curve: how far a full hour of the day usually lies from a
device's typical temperature.  A device's forecast is that curve on top of its own recent
level, so that devices with few readings get a daily course as well.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir
from tidewater.sources.tables import load_readings

# The first day that the stored readings do not cover in full.
FORECAST_DAY = date(2026, 3, 30)

# Days after which a reading's weight in its device's level has fallen to 1/e.
MEMORY_DAYS = 8.0

# Deviations from a device's typical temperature count up to this many degrees, as
# unreadable temperatures are stored as zero.
MOST_DEGREES = 15.0


def usable(readings: DataFrame) -> DataFrame:
    """The readings with a device, a time and a finite temperature."""
    finite = F.abs("temperature") < float("inf")
    return readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull() & finite)


def start_of(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def forecast_day(readings: DataFrame, day: date) -> DataFrame:
    """The expected ``temperature`` of every device in each full hour (``hour_ts``) of ``day``.

    Only readings before ``day`` are used; every device that has one is forecast.  Readings are
    first averaged by device and hour, so a busy device counts no more than its hours.
    """
    hours = (
        usable(readings).where(F.col("event_ts") < start_of(day))
        .groupBy("device_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_ts"))
        .agg(F.avg("temperature").alias("temperature"))
    )
    typical = hours.groupBy("device_id").agg(F.percentile_approx("temperature", 0.5).alias("typical"))
    above = F.greatest(F.least(F.col("temperature") - F.col("typical"), F.lit(MOST_DEGREES)), F.lit(-MOST_DEGREES))
    deviations = hours.join(typical, "device_id").select(
        "device_id", "typical", "hour_ts", F.hour("hour_ts").alias("hour"), above.alias("above")
    )
    # At most 24 rows.
    curve = F.broadcast(deviations.groupBy("hour").agg(F.avg("above").alias("usual")))
    age = F.datediff(F.lit(day), F.to_date("hour_ts"))
    weight = F.exp(-age / MEMORY_DAYS)
    # Readings from years ago weigh nothing; the typical temperature then stands alone.
    shift = F.coalesce(F.try_divide(F.sum(weight * (F.col("above") - F.col("usual"))), F.sum(weight)), F.lit(0.0))
    levels = deviations.join(curve, "hour").groupBy("device_id").agg((F.first("typical") + shift).alias("level"))
    return (
        levels.select("device_id", "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .join(curve, "hour", "left")
        .select(
            "device_id",
            (start_of(day) + F.make_dt_interval(hours=F.col("hour"))).alias("hour_ts"),
            (F.col("level") + F.coalesce("usual", F.lit(0.0))).alias("temperature"),
        )
    )


def forecast_error(readings: DataFrame, forecast: DataFrame, day: date) -> DataFrame:
    """How far ``forecast`` was from the readings of ``day``, in one row.

    ``n_rows`` readings have a forecast; ``error`` is the mean absolute difference, and
    ``mean_error`` that of always expecting the mean of the device's earlier readings.
    """
    start, rows = start_of(day), usable(readings)
    means = rows.where(F.col("event_ts") < start).groupBy("device_id").agg(F.avg("temperature").alias("mean"))
    seen = rows.where((F.col("event_ts") >= start) & (F.to_date("event_ts") == F.lit(day))).select(
        "device_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_ts"), F.col("temperature").alias("measured")
    )
    return seen.join(forecast, ["device_id", "hour_ts"]).join(means, "device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col("measured") - F.col("temperature"))).alias("error"),
        F.avg(F.abs(F.col("measured") - F.col("mean"))).alias("mean_error"),
    )


def forecast_next_day_temperature(spark: SparkSession, data_dir: str, day: date = FORECAST_DAY) -> DataFrame:
    """Every device's expected temperature in each hour of ``day``, to warn before it leaves its range.

    Readings of ``day`` that are already stored are held back; the forecast's error on them is logged.
    """
    readings = load_readings(spark, data_dir)
    path = f"{new_run_dir(spark, 'forecast')}/hours"
    forecast_day(readings, day).write.parquet(path)
    forecast = spark.read.parquet(path)
    error = forecast_error(readings, forecast, day).first()
    if error["n_rows"]:
        logging.getLogger(__name__).info(
            "forecast for %s: off by %.2f degrees on %d readings; each device's mean is off by %.2f",
            day, error["error"], error["n_rows"], error["mean_error"],
        )
    return forecast
