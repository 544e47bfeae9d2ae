"""Connected components of a large graph, found without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the pairs ``(a, b)``; root is its component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node around it, then ties its smaller neighbours and
    itself to the smallest of them.  The depth of a component shrinks by a factor in
    each round, so a chain of n nodes takes O(log n) of them.  Links from a node to
    itself and nulls are ignored; an empty table gives no rows.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("down")).distinct()
    )
    state = None
    while True:
        sides = edges.union(edges.select("down", "up")).toDF("node", "other")
        least = checkpointed(sides.groupBy("node").agg(F.least("node", F.min("other")).alias("low")))
        edges = sides.where("other > node").join(least, "node").select(F.col("other").alias("up"), F.col("low").alias("down"))
        edges = checkpointed(edges.distinct())
        least = checkpointed(edges.groupBy("up").agg(F.min("down").alias("low")))
        tied = edges.join(least, "up").where("down > low").select(F.col("down").alias("up"), F.col("low").alias("down"))
        edges = checkpointed(tied.union(least.select("up", "low")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("up", "down").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("up").alias("node"), F.col("down").alias("root")).union(
                edges.select("down", "down").distinct()
            )
        state = now
