"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are listed under their nearest centroid.  A query probes the lists whose
centroids are nearest to it.  Within a list, vectors are compared in a randomly rotated
space, a block of columns at a time: as the rotation spreads distance evenly over the
columns, the distance so far tells how far a vector can be, and a hypothesis test abandons
those that are almost surely farther than the best found.  What remains is measured on
the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.llm.common import checkpointed, in_slices

# Vectors that centroids are fitted on, at most; all vectors are indexed.
SAMPLE = 20_000

# Most vectors and most queries that one task compares with each other at a time.
BLOCK = 8192
QUERY_BLOCK = 1024

COLUMNS = 16


@dataclass
class Index:
    """Centroids of the lists, how many vectors each has, the rotation, and lists to probe."""

    centroids: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray
    probes: int


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def fit_centroids(sample: np.ndarray, lists: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centroids by a few rounds of k-means; empty lists keep theirs."""
    chosen = np.unique(sample, axis=0)
    chosen = chosen[np.random.default_rng(seed).permutation(len(chosen))[:lists]]
    for _ in range(rounds):
        own = np.concatenate([squared_distances(part, chosen).argmin(1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        chosen[used] = np.add.reduceat(sample[order], first) / np.diff([*first, len(own)])[:, None]
    return chosen


def lists_to_probe(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """How many lists hold a share ``recall`` of the ``k`` nearest neighbours within the sample.

    In the whole table neighbours are nearer than in a sample of it, and in fewer lists.
    """
    own = np.concatenate([squared_distances(part, centroids).argmin(1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
    asked = sample[:queries]
    near = np.stack([np.argpartition(row, min(k, len(row) - 1))[: k + 1] for row in squared_distances(asked, sample)])
    order = squared_distances(asked, centroids).argsort(1).argsort(1)
    return int(np.quantile(np.take_along_axis(order, own[near], axis=1), recall)) + 1


def nearest_in_block(
    query: np.ndarray, rotated_query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, k: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest to a query among a block, its own id left out.

    ``rotated`` holds the block's rotated vectors by column.  A bound from the first few
    vectors is used to abandon the others.
    """
    dims = len(query)
    others = ids != own
    first = np.flatnonzero(others)[: 8 * k]
    if len(first) <= k:
        kept = first
    else:
        exact = ((rotated[:, first] - rotated_query[:, None]) ** 2).sum(0)
        bound = np.partition(exact, k - 1)[k - 1]
        kept, so_far = np.flatnonzero(others), 0.0
        for start in range(0, dims, COLUMNS):
            end = min(start + COLUMNS, dims)
            so_far = so_far + ((rotated[start:end, kept] - rotated_query[start:end, None]) ** 2).sum(0)
            # If a vector were within the bound, its share so far would hardly exceed this.
            likely = bound * (end / dims) * (1 + slack / np.sqrt(end)) ** 2 if end < dims else bound * (1 + 1e-9)
            near = so_far <= likely + 1e-12
            kept, so_far = kept[near], so_far[near]
        # Should the tests have erred, the vectors behind the bound are still there.
        kept = np.union1d(kept, first[exact <= bound])
    distance = np.sqrt(((vectors[kept] - query) ** 2).sum(1))
    order = np.lexsort((ids[kept], distance))[:k]
    return ids[kept][order], distance[order]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of rows with an id and a finite vector other than zero, as doubles."""
    vector = F.col(vector_column).cast("array<double>")
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return (
        vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
        .where("id is not null").where(finite).where("exists(vector, x -> x <> 0)")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame, k: int, recall: float, sample: int, seed: int) -> tuple[Index, DataFrame]:
    """The index and ``(list_no, id, vector)`` for every vector.

    There are half as many lists as the square root of the number of vectors, up to a
    sixteenth of ``sample``.
    """
    count = vectors.count()
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(sample).select("vector").toArrow()
    points = matrix(rows.column(0).combine_chunks())
    lists = int(min(np.sqrt(count) / 2 + 1, sample / 16))
    centroids = fit_centroids(points, lists, seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(points.shape[1],) * 2))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2048):
            own = squared_distances(matrix(batch.column(1)), centroids).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns], ["list_no", "id", "vector"])

    kind = vectors.schema["id"].dataType.simpleString()
    listed = checkpointed(vectors.mapInArrow(assign, f"list_no bigint, id {kind}, vector array<double>"))
    sizes = np.zeros(len(centroids), np.int64)
    for row in listed.groupBy("list_no").count().collect():
        sizes[row[0]] = row[1]
    return Index(centroids, sizes, rotation, lists_to_probe(points, centroids, k, recall)), listed


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    slack: float = 2.1,
    sample: int = SAMPLE,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each of ``queries``, by Euclidean distance.

    A query searches as many of the nearest lists as hold a share ``recall`` of the neighbours
    within a sample, and more until they hold over ``k`` vectors; one with the query's id is
    left out.  ``slack`` is how many standard deviations
    the tests allow.  Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the
    distance; ties go to the smaller id.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do those of another length than most have.
    No usable vector or query gives an empty result.
    """
    every, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    kind = vectors.schema[id_column].dataType.simpleString()
    length = every.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id {kind}, rank int, `{id_column}` {kind}, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    every, asked = (side.where(F.size("vector") == length[0]) for side in (every, asked))
    index, listed = build_index(every, k, recall, sample, seed)
    blocks = np.maximum(1, -(-index.sizes // BLOCK))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1024):
            order = squared_distances(matrix(batch.column(1)), index.centroids).argsort(1, kind="stable")
            enough = (np.cumsum(index.sizes[order], axis=1) <= k).sum(1) + 1
            lists = [row[: max(index.probes, n)].tolist() for row, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["id", "vector", "lists"])

    probing = checkpointed(
        asked.mapInArrow(probe, f"id {kind}, vector array<double>, lists array<bigint>").select(
            F.explode("lists").alias("list_no"), "id", "vector"
        )
    )
    query_blocks = np.ones(len(blocks), np.int64)
    for row in probing.groupBy("list_no").count().collect():
        query_blocks[row[0]] = -(-row[1] // QUERY_BLOCK)

    # Every block of a list meets every block of its queries in a task of its own.
    def dealt(side: DataFrame, own: np.ndarray, other: np.ndarray, names: tuple[str, str], is_query: bool) -> DataFrame:
        own_blocks, other_blocks = (F.element_at(F.array(*map(F.lit, n.tolist())), F.col("list_no").cast("int") + 1) for n in (own, other))
        return side.select(
            "list_no",
            F.pmod(F.xxhash64("id"), own_blocks).alias(names[0]),
            F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks.cast("bigint") - 1)).alias(names[1]),
            F.lit(is_query).alias("is_query"), "id", "vector",
        )

    stored = dealt(listed, blocks, query_blocks, ("block", "query_block"), False)
    wanted = dealt(probing, query_blocks, blocks, ("query_block", "block"), True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches):
            is_query = table.column("is_query").to_numpy(zero_copy_only=False)
            ids, points = table.column("id").to_numpy(), matrix(table.column("vector"))
            block, block_ids = points[~is_query], ids[~is_query]
            rotated = np.ascontiguousarray((block @ index.rotation).T)
            for own, query in zip(ids[is_query], points[is_query]):
                found, distance = nearest_in_block(query, query @ index.rotation, own, block_ids, block, rotated, k, slack)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), own)), pa.array(found), pa.array(distance)], ["query_id", "id", "score"]
                )

    found = (
        stored.unionByName(wanted)
        .repartition("list_no", "block", "query_block")
        .sortWithinPartitions("list_no", "block", "query_block", "id")
        .mapInArrow(scan, f"query_id {kind}, id {kind}, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def by_group(batches: Iterator[pa.RecordBatch], keys: int = 3) -> Iterator[pa.RecordBatch]:
    """Sorted batches regrouped into one batch for each value of the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    group = None
    for batch in batches:
        marks = np.stack([batch.column(i).to_numpy() for i in range(keys)], 1)
        edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(marks)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and tuple(marks[start]) != group:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            group = tuple(marks[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
