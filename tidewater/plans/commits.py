"""What each commit of the ingest job appended, from its commit log and the topic.

A log row names the offsets of one topic partition that a commit covers.  Looking for
every message's commits among all ranges of its partition would compare most messages with
most commits, so offsets are cut into short spans: ranges are dealt out to the spans that
they touch, and a message is compared only with the ranges in its own span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import apply_decoder_conf
from tidewater.sources.tables import TOPIC, load
from tidewater.sources.topic import decoded_landing, read_landed

COMMIT_LOG = "ingest_commits"

# A span has 2 ** SPAN_BITS offsets.
SPAN_BITS = 12


def _span(offset: str) -> Column:
    return F.shiftright(offset, SPAN_BITS)


def merged_ranges(log: DataFrame) -> DataFrame:
    """The log's offset ranges with those of one commit that overlap, or repeat, made one."""
    rows = log.select("commit_id", "committed_at", "partition_no", "first_offset", "last_offset")
    ordered = Window.partitionBy("commit_id", "partition_no").orderBy("first_offset", "last_offset")
    end_before = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_offset") <= end_before, 0).otherwise(1)
    return (
        rows.where("first_offset <= last_offset")
        .withColumn("starts", starts)
        .withColumn("range_no", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("commit_id", "partition_no", "range_no")
        .agg(
            F.min("committed_at").alias("committed_at"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .drop("range_no")
    )


def covered_by_commits(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Each message of ``messages`` with every commit of ``log`` that covers it.

    Copies of a message count once.  Its own columns stay; ``span`` and the range's columns
    (``commit_id``, ``committed_at``, ``first_offset``, ``last_offset``) are added.

    A log is small as a file but not in memory, and grows with the topic, so it is not broadcast.
    """
    # Offsets pack so well that tasks merged by their packed size would each get far too many rows.
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spanned = (
        messages.withColumn("span", _span("msg_offset"))
        # One shuffle serves the removal of copies, the join and the order of commits.
        .repartition(tasks, "partition_no", "span")
        .dropDuplicates(["partition_no", "span", "msg_offset"])
    )
    touched = F.sequence(_span("first_offset"), _span("last_offset"))
    ranges = merged_ranges(log).withColumn("span", F.explode(touched))
    return spanned.join(ranges.hint("merge"), ["partition_no", "span"]).where("msg_offset BETWEEN first_offset AND last_offset")


def appended_by_commit(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Per commit of ``log``: the messages it covers, accepted, rejected and appended before.

    ``messages`` has partition_no, msg_offset and ``is_accepted``; copies of a message
    count once.  A commit that covers none of them has zeros.
    """
    covered = covered_by_commits(messages.select("partition_no", "msg_offset", "is_accepted"), log)
    commits_in_turn = Window.partitionBy("partition_no", "span", "msg_offset").orderBy("committed_at", "commit_id")
    counts = (
        covered.withColumn("turn", F.row_number().over(commits_in_turn))
        .groupBy("commit_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if("is_accepted").alias("n_accepted"),
            F.count_if(~F.col("is_accepted")).alias("n_rejected"),
            F.count_if(F.col("is_accepted") & (F.col("turn") > 1)).alias("n_repeated"),
        )
    )
    commits = log.groupBy("commit_id").agg(F.min("committed_at").alias("committed_at"), F.min("launch").alias("launch"))
    return commits.join(counts, "commit_id", "left").fillna(0, ["n_messages", "n_accepted", "n_rejected", "n_repeated"])


def audit_ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that each ingest commit appended, rejected and appended again.

    A commit with many repeats comes from a relaunch that read the topic anew and needs a rollback.
    """
    apply_decoder_conf(spark)
    decoded = decoded_landing(read_landed(spark, data_dir, TOPIC))
    messages = decoded.withColumn("is_accepted", F.col("reason").isNull())
    return appended_by_commit(messages, load(spark, data_dir, COMMIT_LOG))
