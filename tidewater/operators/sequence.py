"""Ordered scans per key that stay balanced when one key holds most of the rows.

Questions like "the previous reading of the same device" or "the greatest event
time among earlier arrivals" are ordered scans per key.  A plain window
``partitionBy(device_id)`` sends all rows of a device to one task, so a device
that sends a third of all messages would make one task sort a third of the data.

The scans here cut each key's ordered sequence into buckets of a column that
rises with the order (ten minutes of event time, a range of offsets).  What a bucket
needs from the buckets before it (their last rows, or a running maximum) is put in
front of its own rows, and one window per ``(key, bucket)`` scans both.  The rows are
shuffled once.  Finding what to carry shuffles a few rows per bucket and map task, and
a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"
CARRIED = "_carried"


def _with_carried(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """The rows and what each bucket gets from earlier ones, told apart by ``CARRIED``."""
    return rows.withColumn(CARRIED, F.lit(False)).unionByName(
        carried.withColumn(CARRIED, F.lit(True)), allowMissingColumns=True
    )


def _bucket_window(keys: list[str], order: Sequence[str]) -> WindowSpec:
    """A bucket's rows in order, behind those carried into it."""
    return Window.partitionBy(*keys, BUCKET).orderBy(F.col(CARRIED).desc(), *order)


def _own_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(~F.col(CARRIED)).drop(CARRIED, BUCKET)


def with_previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
    k: int = 1,
    out: str = "prev_rows",
) -> DataFrame:
    """Add ``out``: the ``fields`` of up to ``k`` rows just before each row, oldest first.

    Rows are ordered per ``keys`` by the columns of ``order``, rising, NULLs first.
    ``bucket`` must not be NULL and must not decrease along that order (for instance a
    time bucket of the first order column).
    """
    keys = list(keys)
    rows = df.withColumn(BUCKET, bucket)
    needed = list(dict.fromkeys([*order, *fields]))

    # The last k rows of every bucket; map tasks already drop all others.
    backwards = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = rows.select(*keys, BUCKET, *needed).withColumn("_back", F.row_number().over(backwards))
    along = Window.partitionBy(*keys).orderBy(BUCKET, *order)
    carried = (
        tails.where(F.col("_back") <= k)
        .select(
            *keys,
            BUCKET,
            F.lag(BUCKET).over(along).alias("_bucket_before"),
            F.collect_list(F.struct(*needed)).over(along.rowsBetween(-k, -1)).alias("_rows_before"),
        )
        # A bucket's first row here is preceded by the last k rows of earlier buckets.
        .where(F.col("_bucket_before") < F.col(BUCKET))
        .select(*keys, BUCKET, F.inline("_rows_before"))
    )

    value = F.struct(*fields)
    window = _bucket_window(keys, order)
    if k == 1:
        # One row back is a plain lag; the struct itself is never NULL, so NULL means none.
        previous = F.filter(F.array(F.lag(value).over(window)), lambda row: row.isNotNull())
    else:
        previous = F.collect_list(value).over(window.rowsBetween(-k, -1))
    return _own_rows(_with_carried(rows, carried).withColumn(out, previous))


def _greatest_before(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For every bucket, the greatest ``value`` in the buckets before it."""
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = rows.groupBy(*keys, BUCKET).agg(F.max(value).alias(value))
    return per_bucket.select(*keys, BUCKET, F.max(value).over(earlier).alias(value)).where(F.col(value).isNotNull())


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly before each row (NULL for none)."""
    keys = list(keys)
    rows = df.withColumn(BUCKET, bucket)
    before = _bucket_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    both = _with_carried(rows, _greatest_before(rows, keys, value))
    return _own_rows(both.withColumn(out, F.max(value).over(before)))


def with_last_marked_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    marked_value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``marked_value`` at or before each row.

    Used to give every row the start of the run it belongs to (for instance the
    first reading of its session).  ``marked_value`` must not decrease along the order.
    Rows that are equal in ``order`` see each other's marks.
    """
    keys = list(keys)
    rows = df.withColumn(BUCKET, bucket).withColumn(out, marked_value)
    up_to = _bucket_window(keys, order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = _with_carried(rows, _greatest_before(rows, keys, out))
    return _own_rows(both.withColumn(out, F.max(out).over(up_to)))
