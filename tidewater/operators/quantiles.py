"""Exact per-group medians that do not gather a whole group in one task.

Spark's exact ``median`` keeps every distinct value of a group in one task's
memory, which fails when one group holds a large share of the rows.  Here the
work takes two passes over the input:

1. one aggregation per group gives the count, the extremes and an approximate
   percentile bracket around the middle (``percentile_approx`` has rank error
   at most ``n / accuracy``, so the bracket is sure to contain the middle
   values);
2. the rows are counted per value, however often a value repeats.  Values below the
   bracket become one count and those above it are dropped; running totals over the
   rest, about ``4 n / accuracy`` counts at most, lead to the middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.skew import join_per_key

ACCURACY = 100_000


def median_with_extremes(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``min``, ``max`` and the exact ``median`` of non-NULL ``value``.

    The median interpolates linearly between the two middle values when ``n`` is even.
    Groups with a NULL key are left out.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    eps = 2.0 / accuracy
    probes = F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps)))
    summary = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.percentile_approx("_v", probes, accuracy).alias("_bracket"),
    )
    counts = rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_times"))
    group = [*keys, "n", "min", "max"]
    steps = (
        join_per_key(counts, summary, keys)
        .where(F.col("_v") <= F.col("_bracket")[1])
        .groupBy(*group, F.when(F.col("_v") >= F.col("_bracket")[0], F.col("_v")).alias("_v"))
        .agg(F.sum("_times").alias("_times"))
        .withColumn("_up_to", F.sum("_times").over(Window.partitionBy(*group).orderBy(F.col("_v").asc_nulls_first())))
    )

    def at(rank: Column) -> Column:
        """The value at a rank, counted from 1."""
        here = (F.col("_up_to") >= rank) & (F.col("_up_to") - F.col("_times") < rank)
        return F.max(F.when(here, F.col("_v")))

    median = (at(F.floor((F.col("n") + 1) / 2)) + at(F.ceil((F.col("n") + 1) / 2))) / 2
    return steps.groupBy(*group).agg(median.alias("median"))
