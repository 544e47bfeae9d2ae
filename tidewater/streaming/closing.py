"""Results that are published once nothing can change them any more.

A topic partition hands out its messages in the order of broker time, but partitions are
read at different speeds.  The topic's clock is therefore the broker time that every
partition has reached: whatever reached the broker before it has been read.  The clock, and
what is still open, are carried from one micro-batch to the next in files beside the
checkpoint.  How a backlog is cut into batches, and which partition is read first, makes
no difference to what is published.

Open work is small: the hours or runs of readings that the clock has not passed.  It is
written anew with each batch, so its size follows the number of devices, not the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timecols import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, instant_micros, utc_wallclock, wallclock_micros,
)
from tidewater.operators.skew import join_per_key
from tidewater.plans.arrivals import device_clock_offsets
from tidewater.session import new_run_dir
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import FILES_PER_BATCH, accepted, read_landed, read_landed_stream
from tidewater.streaming.aggregates import HOURLY_STATS
from tidewater.streaming.delivery import Batch, Sink, batch_folder, run_delivery, write_batch
from tidewater.streaming.ingest import AVAILABLE_NOW, read_batches

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Clocks of devices are taken to be off by whole quarters of an hour.
QUARTER_HOUR = 15 * MICROS_PER_MINUTE

CLOCK_SCHEMA = "partition_no int, reached bigint"


def closing_sink(
    spark: SparkSession, location: str, partitions: list[int], opened: Callable[[DataFrame], DataFrame],
    settled: Callable[[DataFrame, Column], DataFrame], schema: str, finish: Callable[[DataFrame], DataFrame],
) -> Sink:
    """Publish, batch by batch, what the topic's clock has closed.

    ``opened`` turns a batch's messages into rows of ``schema``.  ``settled`` merges these
    with the rows left open so far and adds ``is_final``, given the clock in microseconds
    (NULL while one of ``partitions`` has not been seen).  Final rows go through ``finish`` to
    ``location``/results, each once.
    """

    def before(name: str, batch_id: int, columns: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).parquet(batch_folder(f"{location}/{name}", batch_id - 1))

    def write(messages: DataFrame, batch_id: Batch) -> None:
        reached = messages.groupBy("partition_no").agg(F.max(instant_micros("broker_ts")).alias("reached"))
        clocks = before("clocks", batch_id, CLOCK_SCHEMA).union(reached)
        clocks = clocks.groupBy("partition_no").agg(F.max("reached").alias("reached"))
        write_batch(clocks.coalesce(1), batch_folder(f"{location}/clocks", batch_id))
        # One row for each partition of the topic.
        found = dict(map(tuple, spark.read.schema(CLOCK_SCHEMA).parquet(batch_folder(f"{location}/clocks", batch_id)).collect()))
        clock = min(found.values()) if found and found.keys() >= set(partitions) else None
        rows = settled(before("open", batch_id, schema).unionByName(opened(messages)), F.lit(clock).cast("bigint")).persist()
        try:
            batch_id.land(finish(rows.where("is_final").drop("is_final")), f"{location}/results", "results")
            write_batch(rows.where("is_final IS NOT TRUE").drop("is_final"), batch_folder(f"{location}/open", batch_id))
        finally:
            rows.unpersist()

    return write


def topic_partitions(spark: SparkSession, data_dir: str) -> list[int]:
    """The partitions of the landed topic."""
    return [row[0] for row in read_landed(spark, data_dir, TOPIC).select("partition_no").distinct().collect()]


def run_closing(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int, **steps) -> DataFrame:
    """Read the landed topic into a :func:`closing_sink` and return what it published."""
    sink = closing_sink(spark, root, topic_partitions(spark, data_dir), **steps)
    stream = read_landed_stream(spark, data_dir, TOPIC, max_files_per_trigger)
    run_delivery(stream, f"{root}/checkpoint", [sink], trigger=AVAILABLE_NOW).awaitTermination()
    return read_batches(spark, f"{root}/results")


# --- punctual readings ------------------------------------------------------------------------------


def punctual(messages: DataFrame, clocks: DataFrame, lateness: int) -> DataFrame:
    """Accepted readings that reached the broker within ``lateness`` microseconds, ``event_ts`` in UTC.

    ``clocks`` has the offset of known devices' clocks.  A device without one is taken to have
    read its clock right when it sent the reading, to the quarter of an hour.
    """
    ahead = wallclock_micros("event_ts") - instant_micros("broker_ts")
    timed = join_per_key(accepted(messages), clocks, ["device_id"], how="left").withColumn(
        "offset", F.coalesce("clock_offset", (F.round(ahead / QUARTER_HOUR) * QUARTER_HOUR).cast("bigint"))
    )
    # Never ahead of the broker's time.
    late = F.greatest(F.col("offset") - ahead, F.lit(0))
    in_utc = utc_wallclock(F.timestamp_micros(instant_micros("broker_ts") - F.col("late")))
    return timed.withColumn("late", late).where(F.col("late") <= lateness).withColumn("event_ts", in_utc)


def known_clocks(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The offsets of device clocks by the messages landed so far, kept for the whole run."""
    offset = (F.round(F.col("median_offset_seconds") / 900) * QUARTER_HOUR).cast("bigint")
    device_clock_offsets(spark, data_dir).select("device_id", offset.alias("clock_offset")).write.parquet(f"{root}/device_clocks")
    return spark.read.parquet(f"{root}/device_clocks")


def windowed_stats_with_watermark(
    spark: SparkSession, data_dir: str, lateness_hours: float = 2, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per-device hourly statistics published once each hour closes; later readings are dropped.

    Hours are in UTC, by event times corrected for each device's clock.  A reading is late if it
    reached the broker more than ``lateness_hours`` after its event time.
    """
    root = new_run_dir(spark, "windowed")
    lateness = int(lateness_hours * MICROS_PER_HOUR)
    clocks = known_clocks(spark, data_dir, root)

    def settled(hours: DataFrame, clock: Column) -> DataFrame:
        closes = wallclock_micros("window_start") + MICROS_PER_HOUR + lateness
        return HOURLY_STATS.combine(hours).withColumn("is_final", closes <= clock)

    return run_closing(
        spark, data_dir, root, max_files_per_trigger, settled=settled, schema=HOURLY_STATS.schema, finish=HOURLY_STATS.finish,
        opened=lambda messages: HOURLY_STATS.partial(punctual(messages, clocks, lateness)),
    )


# --- runs of readings -------------------------------------------------------------------------------

RUN_SCHEMA = "device_id string, first bigint, last bigint, n_rows bigint, n_temperature bigint, sum_temperature double"


def add_up_runs(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy("device_id", *keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"),
        F.sum("n_temperature").alias("n_temperature"), F.sum("sum_temperature").alias("sum_temperature"),
    )


def runs_of(readings: DataFrame, at: Column, gap: int) -> DataFrame:
    """Readings as runs of their own, those within half a gap already put together."""
    rows = readings.select(
        "device_id", at.alias("first"), at.alias("last"), F.lit(1).cast("bigint").alias("n_rows"),
        F.col("temperature").isNotNull().cast("bigint").alias("n_temperature"), F.col("temperature").alias("sum_temperature"),
    )
    return add_up_runs(rows, F.floor(F.col("first") / (gap // 2)).alias("part")).drop("part")


def joined_runs(gap: int, lateness: int = 0) -> Callable[[DataFrame, Column], DataFrame]:
    """Joins runs of one device that are less than ``gap`` apart; final when no reading can extend them."""

    def settled(runs: DataFrame, clock: Column) -> DataFrame:
        along = Window.partitionBy("device_id").orderBy("first", "last")
        end_before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(F.col("first") - end_before < gap, 0).otherwise(1)
        numbered = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(along))
        return add_up_runs(numbered, "run").drop("run").withColumn("is_final", F.col("last") + gap + lateness <= clock)

    return settled


def streaming_device_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = 30, lateness_hours: float = 2,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-device activity sessions from the stream, published once a session can no longer grow.

    A session is a run of readings each less than ``gap_minutes`` after the one before.  Times
    are in UTC, corrected for each device's clock.  Readings that reached the broker more than
    ``lateness_hours`` after their event time are dropped.
    """
    root = new_run_dir(spark, "sessions")
    gap, lateness = int(gap_minutes * MICROS_PER_MINUTE), int(lateness_hours * MICROS_PER_HOUR)
    clocks = known_clocks(spark, data_dir, root)
    finish = lambda runs: runs.select(
        "device_id",
        utc_wallclock(F.timestamp_micros("first")).alias("session_start"),
        utc_wallclock(F.timestamp_micros("last")).alias("session_end"),
        "n_rows",
        F.try_divide("sum_temperature", "n_temperature").alias("avg_temperature"),
    )
    return run_closing(
        spark, data_dir, root, max_files_per_trigger, settled=joined_runs(gap, lateness), schema=RUN_SCHEMA, finish=finish,
        opened=lambda messages: runs_of(punctual(messages, clocks, lateness), wallclock_micros("event_ts"), gap),
    )


def device_silence_alerts_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """An alert for each time a device's accepted messages stop for more than a day, by the broker's time.

    The alert is raised as soon as the whole topic has passed the day, whether or not the
    device comes back; one that falls silent again gets a further alert.
    """
    # A message after exactly a day still ends the silence.
    gap = MICROS_PER_DAY + 1
    finish = lambda runs: runs.select(
        "device_id",
        F.timestamp_micros("last").alias("last_seen"),
        F.timestamp_micros(F.col("last") + MICROS_PER_DAY).alias("alert_at"),
    )
    return run_closing(
        spark, data_dir, new_run_dir(spark, "silences"), max_files_per_trigger, settled=joined_runs(gap),
        schema=RUN_SCHEMA, finish=finish,
        opened=lambda messages: runs_of(accepted(messages), instant_micros("broker_ts"), gap),
    )
