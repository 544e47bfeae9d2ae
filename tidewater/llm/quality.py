"""Quality grades by ordinal regression on hashed text features.

A cumulative-link model has one weight vector for all grades and an ordered threshold
between each grade and the next: P(grade <= k) = sigmoid(threshold_k - score).  It is
fitted on a bounded sample of rated documents and then grades every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bpe import Remembered
from tidewater.llm.common import checkpointed, in_slices

BUCKETS = 1 << 18

# Documents the model is fitted on at most; they are chosen by a hash of their id.
SAMPLE = 20_000

ROLES = 8

LETTERS = re.compile(r"[^\W_]+")


def word_features(word: str) -> tuple[int, int, str]:
    """The hashed lower-case letters and digits of a word, those of its stem, and its shape.

    The stem is the first four letters, so that inflected forms are recognised together.

    The shape is the case of the first two letters and the number of marks at the end, so
    that ``Hello,`` and ``Other.`` have one shape, ``HELLO!!`` another.
    """
    core = LETTERS.findall(word)
    letters = "".join(core)
    marks = word[word.rfind(core[-1]) + len(core[-1]) :] if core else word
    case = "".join("A" if c.isupper() else "a" if c.islower() else "0" for c in letters[:2])
    low = letters.lower()
    return crc32(low.encode()) % BUCKETS, crc32(b"stem " + low[:4].encode()) % BUCKETS, f"{case}{min(len(marks), 3)}"


class Features:
    """Hashed features of texts: which words occur, and how common each word shape is."""

    def __init__(self):
        self.of_word = Remembered(word_features, 200_000)
        # What holds for a whole text counts as ROLES features, or its many words outweigh it.
        self.of_text = Remembered(lambda name: [crc32(f"{role} {name}".encode()) % BUCKETS for role in range(ROLES)], 10_000)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        distinct = set(words)
        found: set[int] = set()
        shapes: dict[str, int] = {}
        for whole, stem, shape in map(self.of_word.__getitem__, distinct):
            found.add(whole)
            found.add(stem)
            shapes[shape] = shapes.get(shape, 0) + 1
        # Shares are taken in steps: up to a thirty-second, a sixteenth, an eighth and so on.
        whole_text = [f"{shape} {min((len(distinct) // n).bit_length(), 6)}" for shape, n in shapes.items()]
        whole_text.append(f"repeats {(len(words) // max(1, len(distinct))).bit_length()}")
        for name in whole_text:
            found.update(self.of_text[name])
        return np.fromiter(found, np.int32, len(found))


@dataclass
class GradeModel:
    """Weights of the hashed features and the thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        score = self.weights[features].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, penalty: float = 3e-4) -> GradeModel:
    """The model of largest penalised likelihood for documents' features and grades 0, 1, 2, ...

    Gaps between thresholds are kept positive by fitting their logarithms.
    """
    top = int(grades.max(initial=1))
    sizes = np.array([len(row) for row in rows])
    columns = np.concatenate(rows)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    at = np.concatenate([np.zeros(BUCKETS), [0.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return x[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(x[BUCKETS + 1 :]))])

    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], thresholds(at), [np.inf]])
        score = np.add.reduceat(at[columns], starts)
        above, below = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        chance = np.maximum(above - below, 1e-9)
        # Derivatives of the log likelihood by the upper and the lower threshold.
        upper, lower = above * (1 - above) / chance, -below * (1 - below) / chance
        by_cut = np.bincount(grades + 1, upper, top + 2)[1:-1] + np.bincount(grades, lower, top + 2)[1:-1]
        by_score = -(upper + lower)
        gradient = np.empty_like(at)
        gradient[:BUCKETS] = np.bincount(columns, np.repeat(by_score, sizes), BUCKETS)
        gradient[BUCKETS] = by_cut.sum()
        gradient[BUCKETS + 1 :] = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(at[BUCKETS + 1 :])
        gradient = gradient / len(rows)
        gradient[:BUCKETS] -= penalty * at[:BUCKETS]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        at = at + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return GradeModel(at[:BUCKETS].astype(np.float32), thresholds(at))


def train_on_ratings(
    docs: DataFrame,
    ratings: DataFrame,
    sample: int = SAMPLE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradeModel:
    """A model fitted on at most ``sample`` documents of ``ratings`` (id, ``grade`` from 0 up).

    Rows of ``ratings`` with a null id or grade, and ids without a document, take no part.
    Without any rated document the model knows no grade above 0.
    """
    rated = ratings.where(F.col(id_column).isNotNull() & F.col("grade").isNotNull())
    chosen = checkpointed(
        rated.select(F.col(id_column).alias("id"), F.col("grade").cast("int"))
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(sample)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in in_slices(batches):
            rows = pa.array([features(text) for text in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["grade", "features"])

    # At most ``sample`` narrow rows are sent to the executors.
    found = texts.join(F.broadcast(chosen), "id").select("grade", "text").mapInArrow(run, "grade int, features array<int>")
    table = found.toArrow()
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.empty(0))
    rows = [row.values.to_numpy() for chunk in table.column("features").chunks for row in chunk]
    return fit_grades(rows, table.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, least_grade: int, text_column: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, P(grade >= ``least_grade``).

    Every row is graded by its whole text; a null text counts as empty.  Columns of
    these names that ``docs`` already has are replaced.  A grade above all that were rated has
    probability 0; if nothing was rated, nothing speaks against a document and it has 1.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("expected_grade", "tail_probability")]
    position = kept.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, model = Features(), fitted.value
        for batch in in_slices(batches):
            tails = np.array([model.tails(features(text)) for text in batch.column(position).to_pylist()])
            tails = tails.reshape(batch.num_rows, len(model.thresholds))
            unknown = np.full(batch.num_rows, 0.0 if len(model.thresholds) else 1.0)
            reached = tails[:, least_grade - 1] if least_grade <= len(model.thresholds) else unknown
            added = [pa.array(tails.sum(1)), pa.array(reached)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    graded = docs.select(*kept)
    names = [*kept, "expected_grade", "tail_probability"]
    schema = graded.withColumns({"expected_grade": F.lit(0.0), "tail_probability": F.lit(0.0)}).schema
    return graded.mapInArrow(run, schema)
