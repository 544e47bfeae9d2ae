"""Ranked search for texts by the words they share with a query.

Documents are dealt into shards.  A shard has a posting list for each word of the
queries: its documents in order and what the word adds to their scores.  A sparse table
over each list gives the greatest contribution within any range of documents.

The search is best first.  An interval of documents is bounded by the sum of its words'
greatest contributions.  The interval with the highest bound is split at the document
that has the greatest single one: that document is scored, and the intervals left and
right of it get bounds of their own.  It ends when no bound reaches the last of the best
documents found.  Intervals are taken many at a time, so that arrays do the work.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.chat import in_batches
from tidewater.llm.common import checkpointed, in_slices

# Bytes outside words become blanks and A-Z small letters; bytes of other characters stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

# A shard is closed at this many documents or words of queries found in them.
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 16, 1 << 21

# Queries are searched together until there are this many different words or queries.
BLOCK_WORDS, BLOCK_QUERIES = 100_000, 10_000

# Intervals split at a time, and the length up to which one is scored whole.
SPLIT, WHOLE = 128, 128


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and other characters, A-Z in lower case."""
    return text.translate(WORD_BYTES).split() if text else []


def weight(documents: int, with_word: int) -> int:
    """How much a word counts: the more, the fewer documents have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_word + 1)))


def contributions(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, all_words: int) -> np.ndarray:
    """What words add to documents' scores, given how often they occur and the documents' lengths."""
    scale = 100 - 50 + (50 * lengths * documents) // all_words
    return weights * ((1_000_000_000 * times) // (1000 * times + 20 * scale))


class Shard:
    """Posting lists of one shard, with their sparse tables.

    The lists stand one behind the other in ``keys`` (word number times documents plus
    document), so one sorted search finds places in several lists.  ``greatest[k]`` has the place
    of the first greatest contribution among the 2 ** k from each place on.
    """

    def __init__(self, n_documents: int, word_no: np.ndarray, document: np.ndarray, added: np.ndarray):
        self.n = n_documents
        self.keys = word_no * n_documents + document
        self.document, self.added = document, added
        longest = int(np.bincount(word_no).max()) if len(word_no) else 0
        at = np.arange(len(added), dtype=np.int32)
        self.greatest = [at]
        while 1 << len(self.greatest) <= longest:
            half = 1 << len(self.greatest) - 1
            left, right = self.greatest[-1][:-half], self.greatest[-1][half:]
            self.greatest.append(np.where(added[left] >= added[right], left, right))

    def greatest_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the first greatest contribution from ``start`` to before ``end``; -1 for none."""
        found = np.full(start.shape, -1)
        level = np.frexp(np.maximum(end - start, 0))[1] - 1
        for k in np.unique(level[level >= 0]):
            here = level == k
            left, right = self.greatest[k][start[here]], self.greatest[k][end[here] - (1 << int(k))]
            found[here] = np.where(self.added[left] >= self.added[right], left, right)
        return found

    def search(self, word_nos: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, best first, equal ones in order; all score ``least`` or more."""
        best, best_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        low, high = np.zeros(1, np.int64), np.full(1, self.n)
        # Where each word's postings of each interval start and end.
        start = np.searchsorted(self.keys, word_nos * self.n)[:, None]
        end = np.searchsorted(self.keys, word_nos * self.n + self.n)[:, None]
        bound, middle = self.bounds(start, end)
        while True:
            last_score, last = (best_scores[-1], best[-1]) if len(best) == k else (least, self.n)
            # An equal score can still win by an earlier document.
            left = np.flatnonzero((bound > last_score) | (bound == last_score) & (low < last))
            if not len(left):
                return best, best_scores
            order = left[np.lexsort((low[left], -bound[left]))]
            now, later = order[:SPLIT], order[SPLIT:]
            short = high[now] - low[now] <= WHOLE
            whole, now = now[short], now[~short]
            keys = word_nos[:, None] * self.n + middle[now]
            at = np.searchsorted(self.keys, keys)
            has = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
            found = [(best, best_scores), (middle[now], np.where(has, self.added[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=0))]
            found.append(self.scores_within(start[:, whole], end[:, whole]))
            best, best_scores = self.better(*map(np.concatenate, zip(*found)), k, least)
            new_start = np.concatenate([start[:, now], at + has], axis=1)
            new_end = np.concatenate([at, end[:, now]], axis=1)
            new_bound, new_middle = self.bounds(new_start, new_end)
            low = np.concatenate([low[later], low[now], middle[now] + 1])
            high = np.concatenate([high[later], middle[now], high[now]])
            start = np.concatenate([start[:, later], new_start], axis=1)
            end = np.concatenate([end[:, later], new_end], axis=1)
            bound, middle = np.concatenate([bound[later], new_bound]), np.concatenate([middle[later], new_middle])

    def bounds(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What no document of each interval scores above, and the document to split it at."""
        at = self.greatest_between(start, end)
        most = np.where(at >= 0, self.added[at], 0)
        word = most.argmax(axis=0)
        return most.sum(axis=0), self.document[at[word, np.arange(at.shape[1])]]

    def scores_within(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents of some short intervals that have a word of the query, and their scores."""
        sizes = (end - start).ravel()
        skipped = np.repeat(start.ravel() - np.cumsum(sizes) + sizes, sizes)
        at = np.arange(len(skipped)) + skipped
        documents, place = np.unique(self.document[at], return_inverse=True)
        scores = np.zeros(len(documents), np.int64)
        np.add.at(scores, place, self.added[at])
        return documents, scores

    @staticmethod
    def better(documents: np.ndarray, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found, without those that score under ``least``."""
        order = np.lexsort((documents, -scores))[:k]
        order = order[scores[order] >= least]
        return documents[order], scores[order]


class Gathered:
    """Documents gathered for one shard."""

    def __init__(self):
        self.ids, self.lengths, self.n, self.total = [], [], 0, 0
        self.word, self.document, self.times = array("i"), array("i"), array("i")

    def add(self, doc_id: object, text: bytes | None, word_nos: dict[bytes, int]) -> None:
        found = words(text)
        self.n += bool(found)
        self.total += len(found)
        times = Counter(map(word_nos.get, found))
        times.pop(None, None)
        if times:
            self.word.extend(times.keys())
            self.times.extend(times.values())
            self.document.extend(repeat(len(self.ids), len(times)))
            self.ids.append(doc_id)
            self.lengths.append(len(found))

    def is_full(self) -> bool:
        return len(self.ids) >= SHARD_DOCUMENTS or len(self.word) >= SHARD_POSTINGS

    def pack(self) -> tuple:
        """Ids and lengths of the documents in order, their postings by word, and what all documents add up to."""
        order = sorted(range(len(self.ids)), key=lambda at: (self.ids[at] is None, self.ids[at] or 0))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word, document, times = (np.frombuffer(part, np.int32) for part in (self.word, self.document, self.times))
        document = place[document].astype(np.int32)
        packed = np.stack([word, document, times])[:, np.lexsort((document, word))]
        lengths = np.array(self.lengths, np.int64)[order]
        return [self.ids[at] for at in order], lengths.tobytes(), packed.tobytes(), self.n, self.total


def gather_shards(docs: DataFrame, word_nos: dict[bytes, int]) -> DataFrame:
    """The documents of ``docs`` (id, text) that have a word of ``word_nos``, gathered into shards."""
    known = docs.sparkSession.sparkContext.broadcast(word_nos)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Gathered()
        for batch in in_slices(batches):
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                shard.add(*row, known.value)
                if shard.is_full():
                    yield from in_batches(iter([shard.pack()]), names)
                    shard = Gathered()
        yield from in_batches(iter([shard.pack()]), names)

    names = ["ids", "lengths", "postings", "n", "total"]
    kind = docs.schema[0].dataType.simpleString()
    schema = f"ids array<{kind}>, lengths binary, postings binary, n bigint, total bigint"
    return docs.select(docs.columns[0], F.col(docs.columns[1]).cast("binary")).mapInArrow(run, schema)


def unpacked(packed: bytes) -> np.ndarray:
    """Word, document and occurrences of a shard's postings, as three rows."""
    return np.frombuffer(packed, np.int32).reshape(3, -1).astype(np.int64)


def documents_with_words(shards: DataFrame) -> dict[int, int]:
    """How many documents have each word of the queries; at most BLOCK_WORDS numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                word, n = np.unique(unpacked(packed.as_py())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    counts = shards.select("postings").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counts.collect()}


def search_shards(shards: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents for each query among all shards that a task reads: query, id and score."""
    asked = shards.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = asked.value
        best = [[] for _ in queries]
        for batch in in_slices(batches, 1):
            ids, lengths, packed = (column[0].as_py() for column in batch.columns)
            word, document, times = unpacked(packed)
            if not len(word):
                continue
            lengths = np.frombuffer(lengths, np.int64)
            shard = Shard(len(ids), word, document, contributions(weights[word], times, lengths[document], n, total))
            for known, words_of_query in zip(best, queries):
                if not len(words_of_query):
                    continue
                found = shard.search(words_of_query, k, -known[-1][0] if len(known) == k else 1)
                known += [(-score, ids[at] is None, ids[at]) for at, score in zip(*map(np.ndarray.tolist, found))]
                known.sort(key=lambda row: (row[:2], row[2] or 0))
                del known[k:]
        yield from in_batches(((query, row[2], -row[0]) for query, rows in enumerate(best) for row in rows), names)

    names = ["query", "id", "score"]
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    return shards.select("ids", "lengths", "postings").mapInArrow(run, f"query bigint, id {kind}, score bigint")


def in_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Ids and different words of the queries, in blocks of bounded size."""
    block, known = [], set()
    for query_id, text in queries.select(queries.columns[0], F.col(queries.columns[1]).cast("binary")).toLocalIterator():
        block.append((query_id, set(words(text))))
        known |= block[-1][1]
        if len(known) >= BLOCK_WORDS or len(block) >= BLOCK_QUERIES:
            yield block
            block, known = [], set()
    yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each query best.

    The first two columns of ``docs`` and ``queries`` are an id and a text.  Words are runs
    of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as small
    letters.  A word adds to a document's score by its rarity and by how often it occurs
    there, less in longer documents; a query's repeated words count once.

    Returns the query's id, ``rank`` (from 1), the document's id and ``score``, under the
    names of the id columns.  Only scores above 0 are listed; equal ones rank by id, nulls
    last.  Every row of either table counts by itself, also where ids repeat.  Null and empty
    texts have no words; an empty table gives no rows.

    Queries are searched in blocks of bounded size, each against all documents.
    """
    docs = docs.select(docs.columns[0], docs.columns[1])
    parts = [search_block(docs, queries.schema[0], block, k) for block in in_blocks(queries)]
    return reduce(DataFrame.union, parts)


def search_block(docs: DataFrame, query_id: T.StructField, block: list[tuple], k: int) -> DataFrame:
    """:func:`rank_documents` for one block of queries, as made by :func:`in_blocks`."""
    spark = docs.sparkSession
    word_nos = {word: no for no, word in enumerate(sorted(set().union(*(found for _, found in block))))}
    shards = checkpointed(gather_shards(docs, word_nos))
    n, total = shards.agg(F.sum("n"), F.sum("total")).first()
    having = documents_with_words(shards)
    weights = np.array([weight(n or 0, having.get(no, 0)) for no in range(len(word_nos))], np.int64)
    asked = [np.array(sorted(word_nos[word] for word in found), np.int64) for _, found in block]
    best = search_shards(shards, asked, weights, n or 0, total or 0, k)
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("query_id", query_id.dataType)])
    ids = spark.createDataFrame([(no, row[0]) for no, row in enumerate(block)], schema)
    return ranked.join(F.broadcast(ids), "query").select(
        F.col("query_id").alias(query_id.name), "rank", F.col("id").alias(docs.columns[0]), "score"
    )
