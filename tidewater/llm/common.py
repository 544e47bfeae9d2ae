"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A side of a join is sent to every executor only below this many (narrow) rows.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The folder is the one the cluster names in ``spark.checkpoint.dir``; only a
    local session that names none gets a temporary folder of its own.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tidewater-"))
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df``, already checkpointed, marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into short ones, so that Python holds few long texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_neighbours(df: DataFrame, order: list[str], value: str) -> DataFrame:
    """``df`` with columns ``before`` and ``after``: ``value`` of the adjacent rows in ``order``.

    ``order`` must identify a row.  Rows are dealt out by ranges of ``order`` and
    looked up within their range; one row per range carries values over its ends,
    so no task sees more than a range, however often a leading key repeats.
    """
    ranges = checkpointed(
        df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    )
    key = F.struct(*order)
    ends = Window.orderBy("range_no")
    edges = (
        ranges.groupBy("range_no")
        .agg(F.min_by(value, key).alias("first_value"), F.max_by(value, key).alias("last_value"))
        .select(
            "range_no",
            F.lag("last_value").over(ends).alias("value_below"),
            F.lead("first_value").over(ends).alias("value_above"),
        )
    )
    inside = Window.partitionBy("range_no").orderBy(*order)
    return (
        ranges.withColumn("before", F.lag(value).over(inside))
        .withColumn("after", F.lead(value).over(inside))
        .withColumn("row_in_range", F.row_number().over(inside))
        .withColumn("rows_in_range", F.count(F.lit(1)).over(Window.partitionBy("range_no")))
        .join(edges, "range_no")
        .withColumn("before", F.when(F.col("row_in_range") == 1, F.col("value_below")).otherwise(F.col("before")))
        .withColumn(
            "after",
            F.when(F.col("row_in_range") == F.col("rows_in_range"), F.col("value_above")).otherwise(F.col("after")),
        )
        .drop("range_no", "value_below", "value_above", "row_in_range", "rows_in_range")
    )
