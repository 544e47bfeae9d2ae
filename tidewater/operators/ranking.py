"""Ranking over a whole result without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, out: str, digits: int = 2) -> DataFrame:
    """Add ``out``: the dense rank of the number ``value`` from the greatest (1) down, NULL for NULL.

    Values are ranked within ranges, those that round to the same ``digits``, and the
    number of values in all greater ranges is added.  Only one row per range passes
    through a single task.
    """
    inside = Window.partitionBy("_range").orderBy(F.col(value).desc())
    ranked = df.withColumn("_range", F.round(value, digits)).withColumn("_place", F.dense_rank().over(inside))
    greater = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = (
        ranked.where(F.col(value).isNotNull())
        .groupBy("_range")
        .agg(F.max("_place").alias("_values"))
        .select("_range", F.coalesce(F.sum("_values").over(greater), F.lit(0)).alias("_above"))
    )
    return (
        ranked.join(above, "_range", "left")
        .withColumn(out, (F.col("_place") + F.col("_above")).cast("int"))
        .drop("_range", "_place", "_above")
    )


def number_rows(df: DataFrame, order: list, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1, 2, ... along ``order`` to a small, already limited result (top-k)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)))
