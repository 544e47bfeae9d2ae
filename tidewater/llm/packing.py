"""Documents packed whole into as few token sequences of fixed size as possible.

What fits together depends only on lengths, so the plan is made from their histogram,
which is small however many documents there are.  Patterns of a few lengths that fill a
sequence exactly are enumerated, and non-negative least squares fits how often to repeat each so
that together they use up the histogram.  Rounded counts are carried out; what they leave
over goes, longest first, where it fits best.  Documents of equal length are
interchangeable: each is numbered among those of its length and looks up its place.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bpe import BytePairCodec
from tidewater.llm.chat import in_batches
from tidewater.llm.common import checkpointed, in_slices

# Lengths tried as the second document of a pattern, for each first one; documents in a pattern.
SECOND_LENGTHS, PATTERN_SIZE = 64, 4

# Steps of the least-squares fit.
FIT_STEPS = 300


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """The token ids of all documents, with ``end_id`` behind each, cut where longer than ``size``.

    The first two columns of ``docs`` are an id and a text; ``tokenizer`` is the path of a
    byte-level BPE tokenizer file, read on the driver.  Returns one row per piece: the id,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and ``ids``
    (binary: little-endian unsigned 32-bit ids).  All pieces of a cut document but the first
    have ``size`` tokens.  A null text counts as empty and gives ``end_id`` alone; every row
    is a document, also where ids repeat; an empty table gives no rows.
    """
    parts = docs.sparkSession.sparkContext.broadcast(BytePairCodec.read(tokenizer))
    end = array("I", [end_id]).tobytes()

    def pieces(codec: BytePairCodec, doc_id: object, text: str | None) -> Iterator[tuple]:
        ids = codec.encode(text or "") + end
        n = len(ids) // 4
        bounds = [0, *range(n % size or size, n + 1, size)]
        for piece, (start, stop) in enumerate(zip(bounds, bounds[1:] or [n])):
            yield doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(**parts.value)
        rows = (row for batch in in_slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from in_batches((piece for row in rows for piece in pieces(codec, *row)), names)

    names = ["id", "piece", "start", "length", "ids"]
    id_column = docs.schema[0]
    cut = docs.select(*docs.columns[:2]).mapInArrow(
        run, f"id {id_column.dataType.simpleString()}, piece bigint, start bigint, length bigint, ids binary"
    )
    return cut.select(F.col("id").alias(id_column.name), F.col("piece").cast("int").alias("piece"), *names[2:])


def enumerate_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Patterns of up to four of ``lengths`` (rising) that add up to ``size``; 0 stands for no document."""

    def longest_within(space: np.ndarray) -> np.ndarray:
        at = np.searchsorted(lengths, space, side="right") - 1
        return np.where(at >= 0, lengths[at], 0)

    spread = np.linspace(0, len(lengths) - 1, min(SECOND_LENGTHS, len(lengths))).astype(int)
    first, second = np.repeat(lengths, len(spread)), np.tile(lengths[spread], len(lengths))
    # Every length also gets the best partner for a pattern of two.
    first, second = np.concatenate([lengths, first]), np.concatenate([longest_within(size - lengths), second])
    fits = first + second <= size
    columns = [first[fits], second[fits]]
    while len(columns) < PATTERN_SIZE:
        columns.append(longest_within(size - sum(columns)))
    patterns = np.unique(-np.sort(-np.stack(columns, axis=1), axis=1), axis=0)
    return patterns[patterns.sum(axis=1) == size]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that the lengths used come closest to ``histogram``.

    Non-negative least squares by multiplicative steps, which keep every number positive.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    gain = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / patterns.size)
    for _ in range(FIT_STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), minlength=len(wanted))
        used[0] = 0
        repeats *= gain / np.maximum(used[patterns].sum(axis=1), 1e-9)
    return repeats


class Plan:
    """Places for every document of a histogram of lengths.

    Sequences with the same contents are kept as one group.  ``places`` has, for each length,
    rows of the number of documents placed, how many of them share a sequence, and the first
    one's sequence and offset.
    """

    def __init__(self, histogram: np.ndarray):
        self.size = len(histogram) - 1
        self.left = histogram.copy()
        self.places = {int(length): [] for length in np.flatnonzero(histogram)}
        self.sequences = 0
        # Groups with room: free tokens, first sequence, number of sequences.
        self.open = []
        self.repeat_patterns()
        for length in sorted(self.places, reverse=True):
            self.place_rest(length)

    def put(self, length: int, free: int, first: int, sequences: int, each: int) -> int:
        """Put ``each`` documents of a length into every sequence of a group; gives the room left."""
        self.places[length].append((sequences * each, each, first, self.size - free))
        self.left[length] -= sequences * each
        return free - each * length

    def repeat_patterns(self) -> None:
        lengths = np.flatnonzero(self.left[:-1])
        if not len(lengths):
            return
        patterns = enumerate_patterns(lengths, self.size)
        if not len(patterns):
            return
        repeats = np.rint(fit_repeats(patterns, self.left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            own, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            sequences = int(min(repeats[at], (self.left[own] // times).min()))
            if sequences < 1:
                continue
            free = self.size
            for length, each in zip(own.tolist(), times.tolist()):
                free = self.put(length, free, self.sequences, sequences, each)
            self.sequences += sequences

    def place_rest(self, length: int) -> None:
        """Place what is left of a length into the fullest sequences with room for it, then into new ones."""
        too_full = []
        while left := int(self.left[length]):
            while self.open and self.open[0][0] < length:
                too_full.append(heapq.heappop(self.open))
            if self.open:
                free, first, sequences = heapq.heappop(self.open)
            else:
                free, first, sequences = self.size, self.sequences, -(-left // (self.size // length))
                self.sequences += sequences
            each = min(free // length, left)
            filled = min(sequences, left // each)
            if filled < sequences:
                heapq.heappush(self.open, (free, first + filled, sequences - filled))
            free = self.put(length, free, first, filled, each)
            if free:
                heapq.heappush(self.open, (free, first, filled))
        for group in too_full:
            heapq.heappush(self.open, group)

    def lookup(self) -> dict[int, np.ndarray]:
        """For each length the rows of ``places``, with the number of documents before each row put first."""
        found = {}
        for length, rows in self.places.items():
            count, *rest = np.array(rows, np.int64).reshape(-1, 4).T
            found[length] = np.stack([np.cumsum(count) - count, *rest])
        return found


def number_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``_task`` and ``_nth``, which number those of equal length within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            nth = array("q")
            for length in batch.column("length").to_pylist():
                nth.append(seen.get(length, 0))
                seen[length] = nth[-1] + 1
            tasks = pa.array(np.full(batch.num_rows, task, np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(np.array(nth))], [*batch.schema.names, "_task", "_nth"])

    schema = T.StructType([*pieces.schema, T.StructField("_task", T.LongType()), T.StructField("_nth", T.LongType())])
    return pieces.mapInArrow(run, schema)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of at most ``size`` tokens.

    ``pieces`` has ``length`` (1 to ``size``) and any other columns, which stay.  No two
    pieces overlap and no sequence has a gap; repeated rows get places of their own; an
    empty table gives no rows.  The driver sees only how many pieces have each length.
    """
    numbered = checkpointed(number_by_length(pieces))
    counts = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count"))
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect():
        histogram[row.length] = row.n
    lookup = pieces.sparkSession.sparkContext.broadcast(Plan(histogram).lookup())
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy() for name in ("length", "_number"))
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                before, each, first, start = lookup.value[int(length)]
                at = np.searchsorted(before, numbers[own], side="right") - 1
                nth = numbers[own] - before[at]
                sequence[own] = first[at] + nth // each[at]
                offset[own] = start[at] + nth % each[at] * length
            columns = [*(batch.column(name) for name in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    names = pieces.columns
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = numbered.join(starts, ["length", "_task"]).withColumn("_number", F.col("_start") + F.col("_nth"))
    return placed.select(*pieces.columns, "_number").mapInArrow(run, schema)
