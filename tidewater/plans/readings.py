"""Analytics over the stored readings table.

Each question has a ``DataFrame -> DataFrame`` function over the readings
(columns ``device_id, event_ts, temperature, humidity, record_id``) and a job
of the same name taking ``(spark, data_dir)`` that loads the table and calls it.

Device ids are compared exactly (case, white space, the text ``'null'`` and
the empty text are distinct), and decoder defaults such as 0.0 count as
values.  Aggregations group by device with partial aggregation before the
shuffle, so a device that sends a large share of readings costs one row per
map task, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import seconds_between, wallclock_hour, wallclock_micros
from tidewater.operators.ranking import dense_rank_desc, number_rows
from tidewater.operators.sequence import (
    with_last_marked_before,
    with_previous_rows,
)
from tidewater.operators.skew import join_per_key
from tidewater.schema import READING_COLUMNS
from tidewater.sources.tables import load_readings

# Width of the event-time buckets that per-device ordered scans work in.  One
# device may send a third of all readings; ten minutes of it is what one task
# sorts, and the carried boundary rows stay one row per device and bucket.
SCAN_BUCKET_MICROS = 10 * 60 * 1_000_000


def scan_bucket(ts: str = "event_ts"):
    """The bucket of a reading in ordered scans of its device."""
    return F.floor(wallclock_micros(ts) / F.lit(SCAN_BUCKET_MICROS))


# --- whole-table queries --------------------------------------------------------------------


def count_rows(readings: DataFrame) -> DataFrame:
    """One row, ``row_count``: every row counts, repeats and all-NULL rows included."""
    return readings.agg(F.count(F.lit(1)).alias("row_count"))


def preview(readings: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the table, for a quick look."""
    return readings.select(*READING_COLUMNS).limit(n)


def avg_temperature(readings: DataFrame) -> DataFrame:
    """Mean of the non-NULL temperatures per device, NULL device ids forming their own group."""
    return readings.groupBy("device_id").agg(F.avg("temperature").alias("avg_temperature"))


def humidity_stats(readings: DataFrame) -> DataFrame:
    """Per device: rows, non-NULL humidities, min, max, mean and sample standard deviation."""
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("humidity").alias("n_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("humidity").alias("avg_humidity"),
        F.stddev_samp("humidity").alias("sd_humidity"),
    )


def first_last_seen(readings: DataFrame) -> DataFrame:
    """Per device: earliest and latest event time and the number of rows."""
    return readings.groupBy("device_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def devices_per_day(readings: DataFrame) -> DataFrame:
    """Per event date: distinct non-NULL devices and rows."""
    return (
        readings.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"))
        .agg(F.count_distinct("device_id").alias("n_devices"), F.count(F.lit(1)).alias("n_rows"))
    )


def rollup_device_day(readings: DataFrame) -> DataFrame:
    """Rows and mean temperature per (day, device), per day and overall, in one rollup."""
    rolled = (
        readings.withColumn("event_date", F.to_date("event_ts"))
        .rollup("event_date", "device_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("temperature").alias("avg_temperature"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "device_day").when(F.col("_gid") == 1, "day").otherwise("total")
    )
    return rolled.select(level.alias("level"), "event_date", "device_id", "n_rows", "avg_temperature")


def top_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most rows; ties by device id in code point order."""
    order = [F.col("n_rows").desc(), F.col("device_id").asc()]
    top = (
        readings.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(*order)
        .limit(k)
    )
    return number_rows(top, order).select(F.col("rank").cast("int"), "device_id", "n_rows")


def hottest_readings(readings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` readings with the highest temperature (NaN first), with a fixed tie order."""
    order = [
        F.col("temperature").desc(),
        F.col("event_ts").asc_nulls_last(),
        F.col("device_id").asc_nulls_last(),
        F.col("record_id").asc_nulls_last(),
        F.col("humidity").asc_nulls_last(),
    ]
    top = readings.where(F.col("temperature").isNotNull()).orderBy(*order).limit(k)
    return number_rows(top, order).select(F.col("rank").cast("int"), *READING_COLUMNS)


def device_hour_stats(readings: DataFrame) -> DataFrame:
    """Per device and one-hour tumbling window of event time: count and temperature/humidity stats."""
    start = wallclock_hour("event_ts")
    return (
        readings.where(F.col("event_ts").isNotNull())
        .groupBy("device_id", start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
        .select(
            "device_id",
            F.col("window_start").cast("timestamp_ntz").alias("window_start"),
            (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "n_rows",
            "avg_temperature",
            "min_temperature",
            "max_temperature",
            "avg_humidity",
        )
    )


def sliding_hour_means(readings: DataFrame) -> DataFrame:
    """Per device, mean temperature over one-hour windows starting every 15 minutes."""
    win = F.window("event_ts", "1 hour", "15 minutes")
    return (
        readings.where(F.col("event_ts").isNotNull())
        .groupBy("device_id", win.alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("temperature").alias("avg_temperature"))
        .select("device_id", F.col("w.start").alias("window_start"), "n_rows", "avg_temperature")
    )


def degree_histogram(readings: DataFrame) -> DataFrame:
    """Rows and distinct devices per one-degree temperature bin (bin_low = floor)."""
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy(F.floor("temperature").cast("bigint").alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("device_id").alias("n_devices"))
    )


def fleet_hour_summary(readings: DataFrame) -> DataFrame:
    """Per event hour: distinct devices, rows and mean temperature and humidity."""
    return (
        readings.where(F.col("event_ts").isNotNull())
        .groupBy(wallclock_hour("event_ts").alias("hour_start"))
        .agg(
            F.count_distinct("device_id").alias("n_devices"),
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def rank_by_avg_temperature(readings: DataFrame) -> DataFrame:
    """Devices ranked warmest first by mean temperature rounded to 6 places, ties sharing a rank."""
    means = (
        readings.where(F.col("device_id").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("device_id")
        .agg(F.avg("temperature").alias("avg_temperature"))
        .withColumn("_rounded", F.round("avg_temperature", 6))
    )
    ranked = dense_rank_desc(means, "_rounded", "temp_rank")
    return ranked.select("device_id", "avg_temperature", "temp_rank")


def humidity_correlation(readings: DataFrame) -> DataFrame:
    """Per device: pairs used and the Pearson correlation of temperature and humidity."""
    pairs = readings.where(
        F.col("device_id").isNotNull() & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    )
    stats = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_pop("temperature", "humidity").alias("_cov"),
        F.var_pop("temperature").alias("_vt"),
        F.var_pop("humidity").alias("_vh"),
    )
    defined = (F.col("n_pairs") >= 2) & (F.col("_vt") > 0) & (F.col("_vh") > 0)
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vt") * F.col("_vh")))
    return stats.select("device_id", "n_pairs", F.when(defined, corr).alias("corr"))


def zscore_anomalies(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their device's mean.

    Per-device moments come from a partial aggregation; they are joined back to
    the readings with every device's readings dealt over several tasks.
    """
    rows = readings.where(F.col("device_id").isNotNull() & F.col("temperature").isNotNull())
    moments = rows.groupBy("device_id").agg(
        F.avg("temperature").alias("_mean"), F.stddev_pop("temperature").alias("_sd")
    )
    z = (F.col("temperature") - F.col("_mean")) / F.col("_sd")
    return (
        join_per_key(rows, moments, ["device_id"])
        .where((F.col("_sd") > 0) & (F.abs(F.col("temperature") - F.col("_mean")) > threshold * F.col("_sd")))
        .select(*READING_COLUMNS, z.alias("z"))
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Per device and day: lowest and highest temperature and when the highest first occurred."""
    rows = readings.where(
        F.col("device_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("temperature").isNotNull()
    )
    # The greatest (temperature, earliest time) pair; the time is negated so that max picks the earliest.
    neg_ts = -wallclock_micros("event_ts")
    top = F.max(F.struct(F.col("temperature").alias("t"), neg_ts.alias("n"), F.col("event_ts").alias("ts")))
    return (
        rows.groupBy("device_id", F.to_date("event_ts").alias("event_date"))
        .agg(F.min("temperature").alias("min_temperature"), top.alias("_top"))
        .select(
            "device_id",
            "event_date",
            "min_temperature",
            F.col("_top.t").alias("max_temperature"),
            F.col("_top.ts").alias("max_ts"),
        )
    )


def latest_per_device(readings: DataFrame) -> DataFrame:
    """The newest reading of each device: greatest event time, then record id, temperature, humidity."""
    newest = F.max(F.struct("event_ts", "record_id", "temperature", "humidity"))
    return (
        readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("device_id")
        .agg(newest.alias("_r"))
        .select("device_id", "_r.event_ts", "_r.temperature", "_r.humidity", "_r.record_id")
    )


def silent_devices(readings: DataFrame, silence_hours: float = 24.0) -> DataFrame:
    """Devices silent for more than ``silence_hours`` before the newest reading in the table."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    last = rows.groupBy("device_id").agg(F.max("event_ts").alias("last_ts"))
    # The newest reading overall is the newest of the per-device ones (one scan, reused).
    newest = last.select(F.max("last_ts")).scalar()
    hours = seconds_between(F.col("last_ts"), newest) / F.lit(3600.0)
    return last.select("device_id", "last_ts", hours.alias("hours_silent")).where(
        F.col("hours_silent") > silence_hours
    )


# --- per-device ordered scans ------------------------------------------------------------------

# A device's readings in order, NULLs first.
READING_ORDER = ["event_ts", "record_id", "temperature", "humidity"]


def _with_previous(rows: DataFrame, fields: list[str], k: int) -> DataFrame:
    return with_previous_rows(rows, ["device_id"], READING_ORDER, scan_bucket(), fields, k=k)


def temperature_deltas(readings: DataFrame) -> DataFrame:
    """Each reading with the previous reading's temperature of the same device and the change."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    scanned = _with_previous(rows, ["temperature"], 1)
    prev = F.element_at("prev_rows", -1)["temperature"]
    prev = F.when(F.size("prev_rows") > 0, prev)
    return scanned.select(
        "device_id",
        "event_ts",
        "record_id",
        "temperature",
        prev.alias("prev_temperature"),
        (F.col("temperature") - prev).alias("delta"),
    )


def moving_mean_temperature(readings: DataFrame, preceding: int = 4) -> DataFrame:
    """Mean of the non-NULL temperatures of each reading and up to ``preceding`` readings before it."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    scanned = _with_previous(rows, ["temperature"], preceding)
    temps = F.concat(F.transform("prev_rows", lambda r: r["temperature"]), F.array("temperature"))
    present = F.filter(temps, lambda t: t.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, t: acc + t)
    avg = F.when(F.size(present) > 0, total / F.size(present))
    return scanned.select("device_id", "event_ts", "record_id", "temperature", avg.alias("moving_avg"))


def _counter_steps(readings: DataFrame) -> DataFrame:
    rows = readings.where(
        F.col("device_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("record_id").isNotNull()
    )
    scanned = _with_previous(rows, ["record_id"], 1)
    prev = F.when(F.size("prev_rows") > 0, F.element_at("prev_rows", -1)["record_id"])
    return scanned.select("device_id", "event_ts", prev.alias("prev_record_id"), "record_id")


def counter_resets(readings: DataFrame) -> DataFrame:
    """Readings whose record counter is below the previous reading's: producer restarts."""
    return _counter_steps(readings).where(F.col("record_id") < F.col("prev_record_id"))


def counter_jumps(readings: DataFrame) -> DataFrame:
    """Readings whose record counter jumps by more than one: readings lost in between."""
    return (
        _counter_steps(readings)
        .where(F.col("record_id") > F.col("prev_record_id") + 1)
        .withColumn("n_missing", F.col("record_id") - F.col("prev_record_id") - 1)
    )


def silences(readings: DataFrame, min_gap_seconds: float = 3600.0) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive distinct event times of a device."""
    times = (
        readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("device_id", "event_ts")
        .distinct()
    )
    scanned = with_previous_rows(
        times, ["device_id"], ["event_ts"], scan_bucket(), ["event_ts"], k=1
    )
    prev = F.when(F.size("prev_rows") > 0, F.element_at("prev_rows", -1)["event_ts"])
    gaps = scanned.select(
        "device_id",
        prev.alias("gap_start"),
        F.col("event_ts").alias("gap_end"),
    ).withColumn("gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds)


def sessions(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per device, split where readings are ``gap_minutes`` or more apart."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
    scanned = with_previous_rows(
        rows.select("device_id", "event_ts", "temperature"),
        ["device_id"],
        ["event_ts"],
        scan_bucket(),
        ["event_ts"],
        k=1,
    )
    prev = F.when(F.size("prev_rows") > 0, F.element_at("prev_rows", -1)["event_ts"])
    scanned = scanned.withColumn("_prev_ts", prev).drop("prev_rows")
    starts = F.col("_prev_ts").isNull() | (
        seconds_between(F.col("_prev_ts"), F.col("event_ts")) >= gap_minutes * 60
    )
    marked = with_last_marked_before(
        scanned,
        ["device_id"],
        ["event_ts"],
        scan_bucket(),
        F.when(starts, F.col("event_ts")),
        "session_start",
    )
    return marked.groupBy("device_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("temperature").alias("avg_temperature"),
    )


# --- jobs over a folder of tables -------------------------------------------------------------


def avg_temperature_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per device over the stored readings table."""
    return avg_temperature(load_readings(spark, data_dir))


def count_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the stored readings table."""
    return count_rows(load_readings(spark, data_dir))


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the stored readings table."""
    return preview(load_readings(spark, data_dir))


def humidity_stats_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device humidity profile."""
    return humidity_stats(load_readings(spark, data_dir))


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device earliest and latest event time and row count."""
    return first_last_seen(load_readings(spark, data_dir))


def distinct_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and rows per event date."""
    return devices_per_day(load_readings(spark, data_dir))


def readings_rollup_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean temperature per device-day, per day and overall."""
    return rollup_device_day(load_readings(spark, data_dir))


def top_devices_by_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with the most rows."""
    return top_devices(load_readings(spark, data_dir))


def hottest_readings_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred hottest readings."""
    return hottest_readings(load_readings(spark, data_dir))


def hourly_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and event hour statistics."""
    return device_hour_stats(load_readings(spark, data_dir))


def sliding_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device sliding one-hour mean temperature, every 15 minutes."""
    return sliding_hour_means(load_readings(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-degree temperature histogram."""
    return degree_histogram(load_readings(spark, data_dir))


def hourly_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet activity per event hour."""
    return fleet_hour_summary(load_readings(spark, data_dir))


def rank_devices_by_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices ranked warmest first."""
    return rank_by_avg_temperature(load_readings(spark, data_dir))


def temperature_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device temperature/humidity correlation."""
    return humidity_correlation(load_readings(spark, data_dir))


def temperature_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their device's mean."""
    return zscore_anomalies(load_readings(spark, data_dir))


def daily_device_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day temperature extremes."""
    return daily_extremes(load_readings(spark, data_dir))


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per device."""
    return latest_per_device(load_readings(spark, data_dir))


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices silent for over a day before the newest reading."""
    return silent_devices(load_readings(spark, data_dir))


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature change since each device's previous reading."""
    return temperature_deltas(load_readings(spark, data_dir))


def moving_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-reading moving average of temperature per device."""
    return moving_mean_temperature(load_readings(spark, data_dir))


def record_id_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer restarts: record counters falling back."""
    return counter_resets(load_readings(spark, data_dir))


def counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost readings: record counters jumping by more than one."""
    return counter_jumps(load_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than an hour per device."""
    return silences(load_readings(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per device."""
    return sessions(load_readings(spark, data_dir))
