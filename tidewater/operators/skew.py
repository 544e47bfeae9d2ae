"""Joins of many rows with one row per key, where one key may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are dealt over.
SPREAD = 32


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread: int = SPREAD, how: str = "inner"
) -> DataFrame:
    """``rows`` with the columns of their key's row in ``per_key``; rows without one are dropped.

    With ``how="left"`` those rows stay, with nulls.

    Rows are dealt by a hash of all their columns and ``per_key`` is repeated for each
    share.  Both sides are exchanged just before the join, so adaptive execution can
    split what is still large.  ``per_key`` is never broadcast: Spark's estimate of its
    size leaves out the repeats, and with many keys they would fill the driver's memory.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    repeated = per_key.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(repeated.hint("merge"), [*keys, "_share"], how).drop("_share")
