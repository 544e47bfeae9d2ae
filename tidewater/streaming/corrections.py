"""Hourly statistics published after every load, with earlier figures withdrawn when they change.

A load is one commit of the ingest job.  For each load, the hours that gained readings are
published anew, and what was last published for them is withdrawn, value for value.  A
reader who applies the changes in order always has the current statistics.

A micro-batch may hold many loads, as when a backlog is read; running totals over the loads
give the figures after each.  The totals of every hour are kept as a table that is merged by
the greater number of rows, as an hour only ever gains readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.commits import covered_by_commits
from tidewater.schema import READING_COLUMNS
from tidewater.sources.topic import accepted
from tidewater.streaming.aggregates import HOURLY_STATS, PartialAggregate
from tidewater.streaming.delivery import Batch, Sink

HOUR = ("device_id", "window_start")
SUMS = ("n_rows", "n_temperature", "sum_temperature", "n_humidity", "sum_humidity")
TOTALS = (*SUMS, "min_temperature", "max_temperature")


def fullest(totals: DataFrame) -> DataFrame:
    """The newest totals of each hour: those over the most rows."""
    newest = totals.groupBy(*HOUR).agg(F.max(F.struct(*TOTALS)).alias("newest"))
    return newest.select(*HOUR, "newest.*").select(*HOURLY_TOTALS_COLUMNS)


HOURLY_TOTALS_COLUMNS = [field.partition(" ")[0] for field in HOURLY_STATS.schema.split(", ")]

HOURLY_TOTALS = PartialAggregate(partial=fullest, combine=fullest, finish=lambda totals: totals, schema=HOURLY_STATS.schema)


def by_first_load(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted messages with the first commit of ``log`` that covers them; others are left out."""
    covered = covered_by_commits(accepted(messages).select("partition_no", "msg_offset", "reason", *READING_COLUMNS), log)
    first = F.min(F.struct("committed_at", "commit_id", "reason", *READING_COLUMNS)).alias("first")
    return covered.groupBy("partition_no", "span", "msg_offset").agg(first).select("first.*")


def changes_by_load(gained: DataFrame, before: DataFrame) -> DataFrame:
    """Totals of every hour after each load that added to it, with the totals before that load.

    ``gained`` has what each load added (``committed_at``, ``commit_id`` and totals), ``before``
    the totals so far.
    """
    loads = Window.partitionBy(*HOUR).orderBy("committed_at", "commit_id")
    up_to = loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The join deals the rows out by hour, as the windows need them.
    steps = gained.join(before.select(*HOUR, F.struct(*TOTALS).alias("before")), list(HOUR), "left")
    # What was there before counts with an hour's first load.
    first = F.row_number().over(loads) == 1
    earlier = lambda name: F.when(first, F.col(f"before.{name}"))
    steps = steps.withColumns(
        {name: F.coalesce(F.col(name) + earlier(name), F.col(name), earlier(name)) for name in SUMS}
        | {"min_temperature": F.least("min_temperature", earlier("min_temperature"))}
        | {"max_temperature": F.greatest("max_temperature", earlier("max_temperature"))}
    )
    running = [F.sum(name).over(up_to).alias(name) for name in SUMS]
    running += [F.min("min_temperature").over(up_to).alias("min_temperature"), F.max("max_temperature").over(up_to).alias("max_temperature")]
    after = steps.select("commit_id", "committed_at", *HOUR, "before", F.struct(*running).alias("current"))
    return after.withColumn("withdrawn", F.coalesce(F.lag("current").over(loads), "before")).drop("before")


def published(changes: DataFrame) -> DataFrame:
    """One row per load and hour with the current statistics, and one with those withdrawn, if any."""
    kinds = F.array(*(F.struct(F.lit(kind).alias("change"), F.col(kind).alias("totals")) for kind in ("current", "withdrawn")))
    rows = changes.select("commit_id", *HOUR, F.inline(kinds)).where("totals IS NOT NULL").select("commit_id", *HOUR, "change", "totals.*")
    return rows.select(
        "commit_id", *HOUR, "change", "n_rows",
        F.try_divide("sum_temperature", "n_temperature").alias("avg_temperature"),
        "min_temperature", "max_temperature",
        F.try_divide("sum_humidity", "n_humidity").alias("avg_humidity"),
    )


def corrections_sink(spark: SparkSession, log: DataFrame, location: str) -> Sink:
    """Write the changes that each micro-batch makes to ``location``/changes, once.

    ``log`` is the commit log.  Loads must arrive in the order of their commits; a batch may hold
    several, but all of a load's messages that share an hour must come in one batch.
    """
    keep_totals = HOURLY_TOTALS.sink(spark, f"{location}/totals")

    def write(messages: DataFrame, batch_id: Batch) -> None:
        gained = HOURLY_STATS.partial(by_first_load(messages, log), "committed_at", "commit_id")
        before = HOURLY_TOTALS.read(spark, f"{location}/totals", int(batch_id) - 1 if batch_id else None)
        changes = changes_by_load(gained, before).persist()
        try:
            batch_id.land(published(changes), f"{location}/changes", "changes")
            keep_totals(changes.select(*HOUR, "current.*"), batch_id)
        finally:
            changes.unpersist()

    return write
