"""Exactly-once delivery of topic messages into tables, one micro-batch at a time.

A streaming query over the topic hands each micro-batch to :class:`TopicDelivery`,
which

1. decodes the batch and collapses loader copies of a message,
2. drops messages that earlier batches of this query delivered.  Messages above
   their partition's *high-water mark*, the greatest offset delivered so far, are
   new.  Only for those at or below it are the delivered offsets near them looked up:
   a topic fetched again repeats messages, and files can land out of offset order.
   Marks and offsets live in an :class:`OffsetLedger` next to the checkpoint;
3. hands the remaining messages to each sink, and
4. records the new marks.

Every sink writes its part of batch ``N`` into a folder named for ``N`` and the
query (:meth:`Batch.land`).  If the job dies after a sink wrote but before the
checkpoint committed, the batch is replayed with the same input and the same
marks (those of batches before ``N``): a completed folder is kept, an
incomplete one is written again, so each message lands once.  The ledger remembers
the folder, so this holds even if the table was moved in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.schema import MESSAGE_KEY
from tidewater.session import apply_decoder_conf
from tidewater.sources.topic import decoded_landing, distinct_messages, spread_narrow_scan

LEDGER_SCHEMA = "partition_no int, high_water bigint"

# Delivered offsets: ranges within spans of 2 ** SPAN_BITS offsets, kept in folders of 2 ** BLOCK_BITS spans.
RANGE_SCHEMA = "partition_no int, span bigint, first_offset bigint, last_offset bigint, batch bigint"
SPAN_BITS, BLOCK_BITS = 10, 10


def span_of(offset: str) -> Column:
    return F.shiftright(offset, SPAN_BITS)


def batch_folder(location: str, batch_id: int) -> str:
    """The folder holding one micro-batch's files inside a table location."""
    return f"{location.rstrip('/')}/batch-{batch_id:012d}"


def batch_written(spark: SparkSession, folder: str) -> bool:
    """Whether a completed write left this folder (Spark's ``_SUCCESS`` marker is there)."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_batch(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's output into its own folder, once.

    If a completed earlier attempt of the same batch wrote the folder, it is
    kept as it is: the replay would write the same rows.  Only a folder that a
    failed attempt of this batch left incomplete is written over.
    """
    if not batch_written(df.sparkSession, folder):
        df.write.mode("overwrite").format(fmt).save(folder)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The one line of text that :func:`write_note` left at ``path``, if it was completed."""
    if not batch_written(spark, path):
        return None
    return spark.read.text(path).first()[0]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Keep one line of text at ``path``, in place of an earlier note."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


class OffsetLedger:
    """Per topic partition, the greatest offset delivered up to each micro-batch.

    Entry ``N`` holds the marks after batch ``N`` (cumulative), so a batch only
    reads the entry of the batch before it.  An entry has one row per topic
    partition, which is what makes broadcasting it safe.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _entry(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id}"

    def marks_before(self, batch_id: int) -> DataFrame:
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        if batch_id == 0:
            return empty
        try:
            marks = self.spark.read.schema(LEDGER_SCHEMA).parquet(self._entry(batch_id - 1))
            marks.limit(1).collect()
            return marks
        except AnalysisException:
            pass
        # Fall back to every earlier entry (for example after batch ids were skipped).
        try:
            entries = self.spark.read.parquet(self.location)
        except AnalysisException:
            return empty
        return (
            entries.where(F.col("batch") < batch_id)
            .groupBy("partition_no")
            .agg(F.max("high_water").alias("high_water"))
        )

    def last_batch(self) -> int | None:
        """The last micro-batch whose sinks all finished (None before the first)."""
        try:
            entries = self.spark.read.parquet(self.location)
        except AnalysisException:
            return None
        return entries.agg(F.max("batch")).first()[0]

    def record(self, batch_id: int, previous: DataFrame, messages: DataFrame) -> None:
        current = messages.groupBy("partition_no").agg(F.max("msg_offset").alias("high_water"))
        marks = (
            previous.unionByName(current)
            .groupBy("partition_no")
            .agg(F.max("high_water").alias("high_water"))
        )
        self._record_offsets(batch_id, messages)
        write_batch(marks.coalesce(1), self._entry(batch_id))

    def _record_offsets(self, batch_id: int, messages: DataFrame) -> None:
        """Append the delivered offsets as ranges, in folders by stretch of offsets.

        A replay appends the same ranges again, which changes nothing.
        """
        along = Window.partitionBy("partition_no", "span").orderBy("msg_offset")
        ranges = (
            messages.select(*MESSAGE_KEY, span_of("msg_offset").alias("span"))
            .withColumn("run", F.col("msg_offset") - F.row_number().over(along))
            .groupBy("partition_no", "span", "run")
            .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
        )
        rows = ranges.select("partition_no", "span", "first_offset", "last_offset", F.lit(batch_id).cast("bigint").alias("batch"))
        by_block = rows.withColumn("block", F.shiftright("span", BLOCK_BITS))
        by_block.write.mode("append").partitionBy("block").parquet(f"{self.location}_offsets")

    def not_delivered(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Those of ``messages`` that no batch before ``batch_id`` delivered.

        Only the stretches of offsets that the messages lie in are read, however long the history.
        """
        placed = messages.withColumn("span", span_of("msg_offset"))
        blocks = placed.select(F.shiftright("span", BLOCK_BITS)).distinct().collect()
        folders = f"{self.location}_offsets/block={{{','.join(str(block) for block, in blocks)}}}"
        try:
            ranges = self.spark.read.schema(RANGE_SCHEMA).parquet(folders)
        except AnalysisException:
            # None of these stretches was delivered from.
            return messages
        earlier = ranges.where(F.col("batch") < batch_id)
        same = (placed["partition_no"] == earlier["partition_no"]) & (placed["span"] == earlier["span"])
        inside = placed["msg_offset"].between(earlier["first_offset"], earlier["last_offset"])
        return placed.join(earlier, same & inside, "left_anti").drop("span")

    def query_name(self) -> str:
        """A short random name of this query, made with its first batch."""
        path = f"{self.location}_query"
        name = read_note(self.spark, path)
        if name is None:
            write_note(self.spark, path, name := uuid.uuid4().hex[:12])
        return name


class Batch(int):
    """A micro-batch's number, with the ledger that remembers where its rows went."""

    ledger: OffsetLedger

    def land(self, df: DataFrame, location: str, purpose: str, fmt: str = "parquet") -> None:
        """Write this batch's rows of one sink under ``location``, once.

        ``purpose`` tells the query's sinks apart.  An attempt completed under an earlier
        location counts: whoever moved the table took its rows along.
        """
        spark = df.sparkSession
        note = f"{self.ledger.location}_folders/{purpose}/{int(self)}"
        earlier = read_note(spark, note)
        if earlier and batch_written(spark, earlier):
            return
        folder = f"{batch_folder(location, self)}-{self.ledger.query_name()}"
        if folder != earlier:
            write_note(spark, note, folder)
        write_batch(df, folder, fmt)


def new_messages(decoded: DataFrame, marks: DataFrame, landed_copies: bool = True) -> DataFrame:
    """Messages with loader copies collapsed, and whether each is ``above`` its partition's mark.

    A live broker hands out each (partition, offset) once, so with
    ``landed_copies=False`` the copy removal, and the shuffle it needs, is skipped.
    """
    messages = distinct_messages(decoded) if landed_copies else decoded
    above = F.col("high_water").isNull() | (F.col("msg_offset") > F.col("high_water"))
    return messages.join(F.broadcast(marks), "partition_no", "left").withColumn("above", above).drop("high_water")


Sink = Callable[[DataFrame, int], None]


@dataclass
class TopicDelivery:
    """The ``foreachBatch`` function of a topic-reading streaming query.

    ``sinks`` receive the decoded new messages of a batch (columns
    partition_no, msg_offset, broker_ts, reason, the five reading columns and
    any ``extra`` columns) together with the batch id.
    """

    ledger_location: str
    sinks: Sequence[Sink]
    extra: dict = field(default_factory=dict)
    landed_copies: bool = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        apply_decoder_conf(spark)
        ledger = OffsetLedger(spark, self.ledger_location)
        marks = ledger.marks_before(batch_id).cache()
        source = spread_narrow_scan(batch) if self.landed_copies else batch
        messages = new_messages(decoded_landing(source, self.extra), marks, self.landed_copies).persist()
        numbered = Batch(batch_id)
        numbered.ledger = ledger
        try:
            fresh, below = messages.where("above").drop("above"), messages.where("not above").drop("above")
            if not marks.isEmpty() and not below.isEmpty():
                fresh = fresh.unionByName(ledger.not_delivered(below, batch_id))
            for sink in self.sinks:
                sink(fresh, numbered)
            ledger.record(batch_id, marks, fresh.select(*MESSAGE_KEY))
        finally:
            messages.unpersist()
            marks.unpersist()


def ledger_for(spark: SparkSession, checkpoint: str) -> OffsetLedger:
    """The offset ledger kept inside a delivery query's checkpoint folder."""
    return OffsetLedger(spark, f"{checkpoint.rstrip('/')}/offset_ledger")


def run_delivery(
    stream: DataFrame,
    checkpoint: str,
    sinks: Sequence[Sink],
    extra: dict | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    landed_copies: bool = True,
):
    """Start a streaming query that delivers the topic ``stream`` to ``sinks``.

    ``trigger`` defaults to a micro-batch every 5 seconds; pass
    ``{"availableNow": True}`` to process what is there and stop.  The ledger
    lives inside the checkpoint folder so the two are kept and moved together.
    Pass ``landed_copies=False`` for a live Kafka source, which never repeats
    an offset, to skip copy removal and its shuffle.
    """
    delivery = TopicDelivery(
        ledger_for(stream.sparkSession, checkpoint).location, list(sinks), extra or {}, landed_copies
    )
    writer = (
        stream.writeStream.foreachBatch(delivery)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
