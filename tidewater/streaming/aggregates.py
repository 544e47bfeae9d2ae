"""Continuously maintained results over the topic stream.

Three patterns, each restart-safe:

* **Partial aggregates** (counts per reason, per device, per device-hour): each
  micro-batch's new messages are aggregated and written as that batch's
  partial result; every hundred batches the partials are folded into one
  snapshot, and the current answer merges the last snapshot with the partials
  after it (sums, minima, maxima).  A batch touches only its own keys, late
  readings update their hour whenever they come, and a replayed batch
  rewrites its own partial.
* **Merge into a keyed table** (current reading per device): the same layout,
  where the combine step keeps the newer reading per device, so merging the
  same batch twice changes nothing.
* **Native stateful operators** where the state is the point: de-duplication
  of readings by content key remembers keys in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import instant_micros, wallclock_hour
from tidewater.schema import READING_COLUMNS
from tidewater.session import apply_decoder_conf, new_run_dir
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import FILES_PER_BATCH, accepted, decoded_landing, read_landed_stream
from tidewater.streaming.delivery import Sink, batch_folder, ledger_for, run_delivery, write_batch
from tidewater.streaming.ingest import AVAILABLE_NOW

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stateful_start(spark: SparkSession, large_state: bool):
    """Settings for starting a stateful streaming query, restored once it has started.

    The number of state partitions (fixed for the life of a checkpoint) follows
    the cluster's parallelism rather than the session's batch shuffle setting.
    State that grows without bound (``large_state``) lives in RocksDB, on disk;
    state bounded by a watermark stays in the default in-memory store, which
    commits faster.  A started query keeps a copy of the session's settings,
    so restoring them does not affect it.
    """
    conf = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    if large_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Every FOLD_EVERY micro-batches the partials so far are combined into one snapshot,
# so a reader reads one snapshot and fewer than FOLD_EVERY partials.
FOLD_EVERY = 100


def fold_folder(location: str, batch_id: int) -> str:
    """The folder of the combined partials of batches ``0..batch_id``."""
    return f"{location.rstrip('/')}/fold-{batch_id:012d}"


def _last_fold(batch_id: int, every: int) -> int:
    """The last batch id at or before ``batch_id`` after which a fold is written (-1 for none)."""
    return ((batch_id + 1) // every) * every - 1


def _read_parts(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class PartialAggregate:
    """A result kept as per-batch partial aggregates.

    ``partial`` turns a batch's new messages into partial rows with ``schema``;
    ``combine`` merges partial rows into partial rows of the same schema (sums,
    minima, maxima per key); ``finish`` turns combined partials into the answer.
    """

    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    schema: str
    fold_every: int = FOLD_EVERY

    def sink(self, spark: SparkSession, location: str) -> Sink:
        """Write each batch's partials to its folder, folding every ``fold_every`` batches."""

        def write(messages: DataFrame, batch_id: int) -> None:
            write_batch(self.partial(messages), batch_folder(location, batch_id))
            if (batch_id + 1) % self.fold_every == 0:
                start = batch_id + 1 - self.fold_every
                paths = [batch_folder(location, i) for i in range(start, batch_id + 1)]
                if start > 0:
                    paths.append(fold_folder(location, start - 1))
                folded = self.combine(_read_parts(spark, paths, self.schema))
                write_batch(folded, fold_folder(location, batch_id))

        return write

    def read(self, spark: SparkSession, location: str, last_batch: int | None) -> DataFrame:
        """The answer after batch ``last_batch``: the latest fold plus the partials after it."""
        if last_batch is None:
            return self.finish(_read_parts(spark, [], self.schema))
        fold = _last_fold(last_batch, self.fold_every)
        paths = [batch_folder(location, i) for i in range(fold + 1, last_batch + 1)]
        if fold >= 0:
            paths.append(fold_folder(location, fold))
        return self.finish(self.combine(_read_parts(spark, paths, self.schema)))


# --- rejections per reason --------------------------------------------------------------------

REJECTIONS = PartialAggregate(
    partial=lambda m: m.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_messages")
    ),
    combine=lambda p: p.groupBy("reason").agg(F.sum("n_messages").cast("bigint").alias("n_messages")),
    finish=lambda p: p,
    schema="reason string, n_messages bigint",
)

# --- accepted messages per device -------------------------------------------------------------

DEVICE_COUNTS = PartialAggregate(
    partial=lambda m: accepted(m).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("event_ts").alias("last_event_ts")
    ),
    combine=lambda p: p.groupBy("device_id").agg(
        F.sum("n_messages").cast("bigint").alias("n_messages"), F.max("last_event_ts").alias("last_event_ts")
    ),
    finish=lambda p: p,
    schema="device_id string, n_messages bigint, last_event_ts timestamp_ntz",
)

# --- hourly statistics per device ---------------------------------------------------------------


def _hourly_partial(messages: DataFrame, *keys: str) -> DataFrame:
    return (
        accepted(messages)
        .groupBy(*keys, "device_id", wallclock_hour("event_ts").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("temperature").alias("n_temperature"),
            F.sum("temperature").alias("sum_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.count("humidity").alias("n_humidity"),
            F.sum("humidity").alias("sum_humidity"),
        )
    )


def _hourly_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("device_id", "window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_temperature").cast("bigint").alias("n_temperature"),
        F.sum("sum_temperature").alias("sum_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("n_humidity").cast("bigint").alias("n_humidity"),
        F.sum("sum_humidity").alias("sum_humidity"),
    )


def _hourly_finish(combined: DataFrame) -> DataFrame:
    return combined.select(
        "device_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_rows",
        F.try_divide("sum_temperature", "n_temperature").alias("avg_temperature"),
        "min_temperature",
        "max_temperature",
        F.try_divide("sum_humidity", "n_humidity").alias("avg_humidity"),
    )


HOURLY_STATS = PartialAggregate(
    partial=_hourly_partial,
    combine=_hourly_combine,
    finish=_hourly_finish,
    schema=(
        "device_id string, window_start timestamp_ntz, n_rows bigint, n_temperature bigint, "
        "sum_temperature double, min_temperature double, max_temperature double, n_humidity bigint, "
        "sum_humidity double"
    ),
)


def run_partial_aggregate(
    spark: SparkSession, data_dir: str, label: str, aggregate: PartialAggregate, max_files_per_trigger=FILES_PER_BATCH
) -> DataFrame:
    """Run a topic stream into a partial aggregate and return the answer after the last batch."""
    root = new_run_dir(spark, label)
    location = f"{root}/partials"
    query = run_delivery(
        read_landed_stream(spark, data_dir, TOPIC, max_files_per_trigger),
        f"{root}/checkpoint",
        [aggregate.sink(spark, location)],
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return aggregate.read(spark, location, ledger_for(spark, f"{root}/checkpoint").last_batch())


def streaming_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live counts of rejected messages per reason, kept while the topic streams."""
    return run_partial_aggregate(spark, data_dir, "rejections", REJECTIONS)


def streaming_device_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of accepted messages and latest event time per device."""
    return run_partial_aggregate(spark, data_dir, "device_counts", DEVICE_COUNTS)


def streaming_hourly_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device hourly statistics maintained from the stream, late readings included."""
    return run_partial_aggregate(spark, data_dir, "hourly_stats", HOURLY_STATS)


# --- current reading per device (merge) -------------------------------------------------------

UPSERT_COLUMNS = (*READING_COLUMNS, "broker_ts", "partition_no", "msg_offset")


def newest_per_device(rows: DataFrame) -> DataFrame:
    """Per device, the reading with the greatest event time; ties by greatest record id, then
    the earliest arrival (broker_ts, partition_no, msg_offset)."""
    rank = F.struct(
        F.col("event_ts"),
        F.col("record_id"),
        (-instant_micros("broker_ts")).alias("_b"),
        (-F.col("partition_no")).alias("_p"),
        (-F.col("msg_offset")).alias("_o"),
        *[F.col(c).alias(f"v_{c}") for c in UPSERT_COLUMNS],
    )
    return rows.groupBy("device_id").agg(F.max(rank).alias("_r")).select(
        *[F.col(f"_r.v_{c}").alias(c) for c in UPSERT_COLUMNS]
    )


LATEST_READING = PartialAggregate(
    partial=lambda m: newest_per_device(accepted(m).select(*UPSERT_COLUMNS)),
    combine=newest_per_device,
    finish=lambda t: t.select(*READING_COLUMNS, "partition_no", "msg_offset"),
    schema=(
        "device_id string, event_ts timestamp_ntz, temperature double, humidity double, record_id bigint, "
        "broker_ts timestamp, partition_no int, msg_offset bigint"
    ),
)


def upsert_latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a per-device current-reading table up to date from the stream by merging.

    Each micro-batch writes the newest reading of every device it touched; every
    hundred batches those are merged into the table's next fold.  A merge keeps
    the newer reading of a device (greatest event time, then record id, then
    earliest arrival), so a late, older reading never replaces a newer one, and
    merging a replayed batch again changes nothing.  Per batch the work is
    proportional to the batch, not to the number of devices.
    """
    return run_partial_aggregate(spark, data_dir, "upsert", LATEST_READING)


# --- native stateful operators ------------------------------------------------------------------


def _decoded_stream(spark: SparkSession, data_dir: str, max_files_per_trigger=FILES_PER_BATCH) -> DataFrame:
    apply_decoder_conf(spark)
    return decoded_landing(read_landed_stream(spark, data_dir, TOPIC, max_files_per_trigger))


def streaming_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct (device_id, event_ts, record_id) once, however late a repeat comes.

    The keys already appended live in the RocksDB state store of the query's
    checkpoint, so a restart appends no key twice; loader copies and producer
    retries share the key and collapse with it.
    """
    root = new_run_dir(spark, "stream_dedup")
    readings = accepted(_decoded_stream(spark, data_dir)).select(*READING_COLUMNS)
    writer = (
        readings.dropDuplicates(["device_id", "event_ts", "record_id"])
        .writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(**AVAILABLE_NOW)
    )
    with stateful_start(spark, large_state=True):
        query = writer.start()
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")
