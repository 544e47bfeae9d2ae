"""Jobs that rewrite, extend or export the readings table.

Every job that changes a table's rows writes a complete new folder and then
repoints the table, or appends a new folder in one write; readers never see a
partial result.  The table's record of commits (:mod:`tidewater.sources.versions`)
names each change.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import field_value
from tidewater.functions.format import reading_message
from tidewater.plans.reconcile import missing_from_table
from tidewater.schema import READING_COLUMNS, READING_SCHEMA
from tidewater.session import new_run_dir
from tidewater.sources import catalog, versions
from tidewater.sources.tables import TOPIC, load_readings
from tidewater.sources.topic import accepted, decoded_messages, read_landed_stream
from tidewater.sources.versions import TableLog, read_folders
from tidewater.streaming.delivery import run_delivery
from tidewater.streaming.ingest import AVAILABLE_NOW, table_sink

# Rows per output file when rewriting a table.
ROWS_PER_FILE = 5_000_000


# --- export to the topic --------------------------------------------------------------------------


def encode_readings(readings: DataFrame) -> DataFrame:
    """Every reading as one JSON message (``value``), repeated rows included."""
    return readings.select(reading_message().alias("value"))


def kafka_write_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` publishing a ``value`` column to a topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def export_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored reading as a JSON message and write the messages out as text files."""
    out = f"{new_run_dir(spark, 'export')}/messages"
    encode_readings(load_readings(spark, data_dir)).write.text(out)
    return spark.read.text(out)


# --- partitioned copy ------------------------------------------------------------------------------


def with_event_date(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS, F.to_date("event_ts").alias("event_date"))


def write_partitioned_by_day(readings: DataFrame, path: str) -> DataFrame:
    """Write readings to the new folder ``path`` with one sub-folder per event date.

    A range partitioning on (event_date, device_id) gives each task a slice of
    one or a few days, so every task writes few files and a busy day is split
    over several tasks rather than landing in one.  ``path`` must not exist yet.
    """
    spark = readings.sparkSession
    dated = with_event_date(readings)
    dated.repartitionByRange("event_date", "device_id").write.mode("errorifexists").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select(*READING_COLUMNS, "event_date")


def publish_partitioned_by_day(spark: SparkSession, readings: DataFrame, view: str, base: str) -> DataFrame:
    """Write a new day-partitioned copy under ``base`` and point the catalog view ``view`` at it.

    A rerun writes another copy and replaces the view in one catalog operation,
    so readers switch from the earlier output to the new one atomically and a
    reader of one day still scans only that day's folder.
    """
    folder = f"{base.rstrip('/')}/by_day-{uuid.uuid4().hex[:12]}"
    write_partitioned_by_day(readings, folder)
    columns = ", ".join([*READING_COLUMNS, "event_date"])
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{folder}`")
    return spark.table(view)


def write_readings_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings table partitioned by event date and read it back."""
    root = new_run_dir(spark, "by_day")
    namespace = f"by_day_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, namespace, f"{root}/warehouse")
    return publish_partitioned_by_day(spark, load_readings(spark, data_dir), f"{namespace}.readings_by_day", root)


# --- rewrites of a catalog table ---------------------------------------------------------------------


def dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """Replace a table's contents by its distinct rows (NULL equals NULL, doubles by value)."""
    return versions.rewrite(spark, table, DataFrame.distinct, "dedup")


def compact_table(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite a table's files into fewer, larger ones without changing any row.

    Partitions are merged without a shuffle (``coalesce``); the file count comes
    from the row count and the target rows per file.
    """

    def merged(rows: DataFrame) -> DataFrame:
        n_files = max(1, math.ceil(rows.count() / rows_per_file))
        return rows.coalesce(min(n_files, max(1, len(rows.inputFiles()))))

    return versions.rewrite(spark, table, merged, "compact")


def backfill_missing(spark: SparkSession, table: str, messages: DataFrame) -> DataFrame:
    """Insert-only merge: append each decoded topic reading the table lacks, keyed by
    (device_id, event_ts, record_id); existing rows are untouched and a rerun adds nothing."""
    versions.append(spark, table, missing_from_table(messages, spark.table(table)), "backfill")
    return spark.table(table)


def rows_changed_between(spark: SparkSession, table: str, older: int, newer: int) -> DataFrame:
    """The distinct rows whose number of copies differs between two commits of a table, with ``n_change``.

    ``n_change`` is the copies after commit ``newer`` minus those after ``older``; adding them
    to the older version gives the newer one.  NULL equals NULL, NaN equals NaN and doubles
    are compared by value.  Folders that both versions have are not read.
    """
    log, schema = versions.commit_log(spark, table), spark.table(table).schema
    before, after = log.folders(older), log.folders(newer)
    gone = read_folders(spark, before.keys() - after.keys(), schema).withColumn("n_change", F.lit(-1))
    come = read_folders(spark, after.keys() - before.keys(), schema).withColumn("n_change", F.lit(1))
    changes = gone.union(come).groupBy(*schema.names).agg(F.sum("n_change").alias("n_change"))
    return changes.where("n_change <> 0")


def backfill_from_topic(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Backfill ``table`` from the accepted messages of the landed topic."""
    return backfill_missing(spark, table, accepted(decoded_messages(spark, data_dir, TOPIC)))


# --- tables kept by day ---------------------------------------------------------------------------------

# What the record of commits calls the compaction of single dates.
DAY_COMPACTION = "compact-days"


def append_by_day(log: TableLog, readings: DataFrame) -> None:
    """Append ``readings``, in one commit, to a table whose files each hold one event date.

    The table is known by its record of commits alone; it is read through :meth:`TableLog.read`.
    """
    added = write_days(log, readings)
    while not log.add(log.last() + 1, "append", added):
        pass


def write_days(log: TableLog, readings: DataFrame) -> dict[str, str]:
    """Write ``readings`` into new folders, one for each event date; gives the folders and their dates."""
    folder = f"{log.location}_data/{uuid.uuid4().hex[:12]}"
    write_partitioned_by_day(readings, folder)
    return {path: path.rpartition("event_date=")[2] for path in log.subfolders(folder) if "event_date=" in path}


def compact_touched_days(log: TableLog) -> DataFrame:
    """Rewrite the event dates that received rows since the last compaction into fewer, larger files.

    The files of all other dates stay as they are.  All dates change in one commit, so a
    reader sees the old files or the new ones; rows that are appended meanwhile are neither
    lost nor taken for compacted.  Returns each date with ``n_rows``, all its rows, and
    ``n_new``, those appended since the last compaction; nothing if there are none.  The cost
    follows the dates touched, not the size of the table.
    """
    last, fresh = log.last(), {}
    number, compacted = last, -1
    while number > compacted:
        commit = log.commit(number)
        if commit["kind"] == DAY_COMPACTION:
            # Commits that overtook that compaction are not part of it.
            compacted = max(compacted, commit["up_to"])
        else:
            fresh |= commit["added"]
        number -= 1
    days = set(fresh.values())
    old = [folder for folder, day in log.folders(last).items() if day in days]
    read = lambda folders: with_event_date(read_folders(log.spark, folders, READING_SCHEMA))
    added = write_days(log, read(old).drop("event_date")) if old else {}
    while old and not log.add(log.last() + 1, DAY_COMPACTION, added, removed=old, up_to=last):
        if not set(old) <= log.folders().keys():
            raise RuntimeError("another job rewrote the same dates at the same time; run this one again")
    rows = read(added).groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"))
    new = read(fresh).groupBy("event_date").agg(F.count(F.lit(1)).alias("n_new"))
    return rows.join(new, rows["event_date"].eqNullSafe(new["event_date"])).select(rows["event_date"], "n_rows", "n_new")


# --- schema evolution -------------------------------------------------------------------------------

NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def pressure_value():
    """The message's top-level ``pressure`` when it is a JSON number, else NULL."""
    value = field_value(F.col("_doc"), "pressure")
    return F.when(F.schema_of_variant(value).rlike(NUMERIC_KIND), F.try_variant_get(value, "$", "double"))


def add_pressure_column(spark: SparkSession, table: str) -> None:
    """Add a nullable ``pressure`` column at the end; existing rows read it as NULL."""
    if "pressure" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (pressure DOUBLE)")


def ingest_with_pressure(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Add the pressure column if needed, then ingest the topic filling it from each message."""
    add_pressure_column(spark, table)
    columns = (*READING_COLUMNS, "pressure")
    query = run_delivery(
        read_landed_stream(spark, data_dir, TOPIC),
        checkpoint,
        [table_sink(spark, table, columns)],
        extra={"pressure": pressure_value},
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)
