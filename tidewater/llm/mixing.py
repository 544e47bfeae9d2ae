"""Mixing sources to target weights, with a limit on how often a source repeats.

Targets come from water-filling: the words asked for are shared out by weight, sources
that would repeat too often are clamped, and what they cannot give is shared among the
others until no source is above its limit.  Documents are then taken whole, as many
times as their source's target asks for, and a seeded share of them once more; single ones are then
added or left out until the source is as near to its target as that brings it.

Everything is done with DataFrame functions; no step brings a source's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, checkpointed, small_side

# Hash ranges per source among which the last, partial repetition is drawn.
RANGES = 1 << 16


def word_count(text_column: str) -> Column:
    """Number of words in a text; none if it is null."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``target`` for each row of ``sizes`` (with ``source_size`` and ``weight``).

    ``share`` times all sizes are spread by weight; no target exceeds ``max_epochs`` times
    its source's size.  A null, zero or negative weight gives a target of zero.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    sizes = checkpointed(
        sizes.withColumns({"weight": weight, "most": F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0.0)})
    )
    wanted = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, None
    while True:
        # Words per unit of weight that the sources below their limit share.
        full = F.col("most") <= F.col("weight") * level
        row = sizes.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if row[0] == clamped or not row[2]:
            level = level if row[2] else float("inf")
            break
        clamped, level = row[0], (wanted - (row[1] or 0.0)) / row[2]
    target = F.when(F.col("weight") > 0, F.least("most", F.col("weight") * level)).otherwise(0.0)
    return sizes.withColumn("target", target).drop("most", "weight")


def is_drawn() -> Column:
    """Whether a source's last, partial repetition takes the documents of ``hash_range``."""
    return (F.col("hash_range") <= F.col("last_range")) != F.array_contains("exceptions", F.col("hash_range"))


def source_plan(sized: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Per source of ``sized``: its size, target, ``whole`` repetitions, ``last_range`` and ``exceptions``.

    Documents whose ``hash_range`` is up to ``last_range`` are taken once more, but for the
    ``exceptions``, which are drawn if above it and left out if below.  The ranges of a source
    are its documents' sizes summed by hash, at most 65,536 rows.
    """
    ranges = checkpointed(sized.groupBy("source", "hash_range").agg(F.sum("size").alias("size")))
    totals = ranges.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights, F.col("of").eqNullSafe(F.col("source")), "left")
    targets = source_targets(weighted.select("of", "source_size", "weight"), share, max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    targets = checkpointed(targets.withColumn("whole", whole).withColumn("missing", missing))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("hash_range"))
    drawn = (
        ranges.withColumn("so_far", so_far)
        .join(small_side(targets), same_source)
        .where("so_far <= missing and missing > 0")
        .groupBy("source")
        .agg(F.max("hash_range").alias("last_range"), F.max("so_far").alias("so_far"))
    )
    plan = checkpointed(
        targets.join(drawn, same_source, "left").select(
            "of", "source_size", "target", "whole", F.coalesce("last_range", F.lit(-1).cast("bigint")).alias("last_range"),
            (F.col("missing") - F.coalesce("so_far", F.lit(0))).alias("missing"),
            F.array().cast("array<bigint>").alias("exceptions"),
        )
    )
    while True:
        # The one range whose change brings its source nearest to the target, if any does.
        left = F.col("missing") + F.when(is_drawn(), F.col("size")).otherwise(-F.col("size"))
        best = checkpointed(
            ranges.join(small_side(plan), same_source)
            .select("source", "hash_range", "missing", left.alias("left"))
            .where("abs(left) < abs(missing)")
            .groupBy("source")
            .agg(F.min_by(F.struct("hash_range", "left"), F.struct(F.abs("left"), "hash_range")).alias("best"))
        )
        if best.isEmpty():
            return plan.drop("missing")
        changed = F.col("best.hash_range")
        exceptions = F.when(changed.isNull(), F.col("exceptions")).otherwise(
            F.when(F.array_contains("exceptions", changed), F.array_remove("exceptions", changed))
            .otherwise(F.array_append("exceptions", changed))
        )
        plan = checkpointed(
            plan.join(small_side(best), same_source, "left")
            .withColumns({"exceptions": exceptions, "missing": F.coalesce("best.left", "missing")})
            .drop("source", "best")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with how often the mix takes each row.

    ``weights`` has a row per ``source`` with its ``weight``; sources without one are not
    taken.  The mix has ``share`` times the words of ``docs``, as far as no source repeats
    more than ``max_epochs`` times.  Added columns: ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix) and ``copies``; columns of these names that
    ``docs`` has are replaced.  A null source is a source of its own, a null text has no
    words, and rows with equal ids are taken alike.  The same seed gives the same mix.

    Taking or leaving out one more document brings no source nearer to its target; in sources
    with far more than 65,536 documents, this holds for the few that share a range of hashes.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [column for column in docs.columns if column.lower() not in added]
    # The columns of ``docs`` are kept apart, whatever their names.
    sized = docs.select(
        F.struct(*kept).alias("doc"),
        F.col(source_column).alias("source"),
        word_count(text_column).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 48).alias("hash_range"),
    )
    plan = source_plan(sized.select("source", "hash_range", "size"), weights.select("source", "weight"), share, max_epochs)
    return sized.join(small_side(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc.*", "size", "source_size", "target", (F.col("whole") + is_drawn().cast("bigint")).alias("copies")
    )
