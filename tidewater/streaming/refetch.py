"""Two fetches of one topic compared while both stream in.

Each fetch lands the offsets of a partition in rising order.  Once both have passed an
offset, nothing more can be said about its message: the verdict is published and the message
forgotten.  Until then only its position and a digest are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import MESSAGE_KEY
from tidewater.session import new_run_dir
from tidewater.sources.tables import TOPIC, TOPIC_AFTER_STOP
from tidewater.sources.topic import FILES_PER_BATCH, read_landed_stream
from tidewater.streaming.delivery import batch_folder, write_batch
from tidewater.streaming.ingest import AVAILABLE_NOW, read_batches

# Messages that wait for the other fetch: the digests of what each fetch holds.
WAITING = "partition_no int, msg_offset bigint, first string, second string"

# Per partition, the greatest offset of each fetch and the least of the second.
MARKS = "partition_no int, first_high bigint, second_high bigint, second_low bigint"


def held(fetch: DataFrame, side: str) -> DataFrame:
    """The fetch's messages as position and digest, the digest in the column ``side``."""
    # No digest of a value reads "none", so null and empty values differ.
    digest = F.concat_ws("/", F.unix_micros("broker_ts"), F.coalesce(F.sha2("value", 256), F.lit("none")))
    return fetch.select(*MESSAGE_KEY, *((digest if name == side else F.lit(None).cast("string")).alias(name) for name in ("first", "second")))


def marks_of(messages: DataFrame, marks: DataFrame) -> DataFrame:
    """``marks`` moved on by a batch of messages."""
    here = lambda side: F.when(F.col(side).isNotNull(), F.col("msg_offset"))
    new = messages.select(
        "partition_no", here("first").alias("first_high"), here("second").alias("second_high"), here("second").alias("second_low")
    )
    return marks.union(new).groupBy("partition_no").agg(
        F.max("first_high").alias("first_high"), F.max("second_high").alias("second_high"), F.min("second_low").alias("second_low")
    )


def judged(waiting: DataFrame, marks: DataFrame) -> DataFrame:
    """Every waiting message with its ``status``, and ``passed``: whether the other fetch is beyond it."""
    # One row for each partition of the topic.
    rows = waiting.join(F.broadcast(marks), "partition_no", "left")
    status = (
        F.when(F.col("first") == F.col("second"), "confirmed")
        .when(F.col("first").isNotNull() & F.col("second").isNotNull(), "altered")
        .when(F.col("first").isNull(), "new")
        .when(F.col("msg_offset") > F.col("second_low"), "missing")
        .otherwise("earlier")
    )
    passed = F.col("msg_offset") <= F.least(
        F.coalesce("first_high", F.lit(-1)), F.coalesce("second_high", F.lit(-1))
    )
    return rows.select(*MESSAGE_KEY, "first", "second", status.alias("status"), passed.alias("passed"))


def compare_batch(location: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that publishes to ``location``/statuses."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            marks_before = spark.read.schema(MARKS).parquet(f"{location}/marks/batch={batch_id - 1}")
            waiting_before = spark.read.schema(WAITING).parquet(batch_folder(f"{location}/waiting", batch_id - 1))
        else:
            marks_before, waiting_before = (spark.createDataFrame([], schema) for schema in (MARKS, WAITING))
        both = F.col("first_high").isNotNull() & F.col("second_high").isNotNull()
        done = F.least("first_high", "second_high").alias("passed_before")
        passed_before = marks_before.where(both).select("partition_no", done)
        # A copy of a message that has its status already.
        fresh = batch.join(F.broadcast(passed_before), "partition_no", "left").where("passed_before IS NULL OR msg_offset > passed_before")
        write_batch(marks_of(batch, marks_before).coalesce(1), f"{location}/marks/batch={batch_id}")
        marks = spark.read.schema(MARKS).parquet(f"{location}/marks/batch={batch_id}")
        waiting = waiting_before.union(fresh.drop("passed_before")).groupBy(*MESSAGE_KEY).agg(
            F.max("first").alias("first"), F.max("second").alias("second")
        )
        found = judged(waiting, marks).persist()
        try:
            write_batch(found.where("passed").select(*MESSAGE_KEY, "status"), batch_folder(f"{location}/statuses", batch_id))
            write_batch(found.where("NOT passed").select(*MESSAGE_KEY, "first", "second"), batch_folder(f"{location}/waiting", batch_id))
        finally:
            found.unpersist()

    return write


def statuses_at_the_end(spark: SparkSession, location: str) -> DataFrame:
    """All statuses once both fetches are complete: those published and those of messages still waiting."""
    last = spark.read.parquet(f"{location}/marks").agg(F.max("batch")).first()[0]
    marks = spark.read.schema(MARKS).parquet(f"{location}/marks/batch={last}")
    rest = spark.read.schema(WAITING).parquet(batch_folder(f"{location}/waiting", last))
    published = read_batches(spark, f"{location}/statuses")
    return published.union(judged(rest, marks).select(*MESSAGE_KEY, "status"))


def confirm_refetched_messages_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """The status of every message in two fetches of the topic, which both stream in.

    ``confirmed``: both hold it with equal time and value; ``altered``: one of these differs;
    ``missing``: only the first holds it though the second began before it; ``earlier``: it
    lies before the second fetch; ``new``: only the second holds it.
    """
    root = new_run_dir(spark, "refetch")
    first, second = (
        held(read_landed_stream(spark, data_dir, name, max_files_per_trigger), side)
        for name, side in ((TOPIC, "first"), (TOPIC_AFTER_STOP, "second"))
    )
    writer = first.union(second).writeStream.foreachBatch(compare_batch(root))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**AVAILABLE_NOW).start().awaitTermination()
    return statuses_at_the_end(spark, root)
