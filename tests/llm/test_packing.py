"""Packing of documents into sequences: nothing lost or overlapping, and as few sequences as best fit needs."""

from __future__ import annotations

import os
import random
import time
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_root
from tidewater.llm import jobs, packing
from tidewater.llm.common import read_table

DOCS = "doc_id bigint, text string, length int"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences that best fit needs, longest first, one document at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        room = [space for space in free if space >= length]
        if room:
            free.remove(min(room))
        free.append((min(room) if room else size) - length)
    return len(free)


def check_plan(plan: packing.Plan, histogram: np.ndarray) -> None:
    """All documents have places; sequences, walked group by group, have neither gaps nor overlaps."""
    spans = []
    for length, rows in plan.places.items():
        assert sum(row[0] for row in rows) == histogram[length]
        for count, each, first, start in rows:
            assert count % each == 0 and start + each * length <= plan.size
            spans.append((first, first + count // each, start, start + each * length))
    # Between two borders all sequences have the same contents.
    borders = sorted({border for span in spans for border in span[:2]})
    assert not borders or borders[0] == 0 and borders[-1] == plan.sequences
    by_start = defaultdict(list)
    for first, last, start, stop in spans:
        for border in borders[np.searchsorted(borders, first) : np.searchsorted(borders, last)]:
            by_start[border].append((start, stop))
    for filled in by_start.values():
        filled.sort()
        assert filled[0][0] == 0 and all(a[1] == b[0] for a, b in zip(filled, filled[1:]))


@pytest.mark.parametrize("size", [1, 2, 10, 64])
def test_plans_need_no_more_than_best_fit(size):
    rng = random.Random(size)
    for n in (0, 1, 5, 60, 400):
        lengths = [min(size, 1 + int(rng.random() ** 2 * size)) for _ in range(n)]
        histogram = np.bincount(lengths, minlength=size + 1) if n else np.zeros(size + 1, np.int64)
        plan = packing.Plan(histogram)
        check_plan(plan, histogram)
        assert plan.sequences <= best_fit(lengths, size) * 1.02 + 1


def test_plan_for_billions_of_documents():
    # Counts as a large corpus has them: a plan depends on the lengths, not on how many there are.
    lengths = np.arange(1, 2049)
    histogram = np.concatenate([[0], (3e9 * np.exp(-((np.log(lengths / 600)) ** 2)) / lengths).astype(np.int64)])
    started = time.monotonic()
    plan = packing.Plan(histogram)
    assert time.monotonic() - started < 60
    check_plan(plan, histogram)
    assert plan.sequences <= (histogram * np.arange(2049)).sum() / 2048 * 1.002


def test_patterns_use_up_a_histogram_made_of_them():
    histogram = np.zeros(101, np.int64)
    histogram[[60, 40, 50, 25]] = 3000, 3000, 2000, 4000
    plan = packing.Plan(histogram)
    assert plan.sequences == 3000 + 2000


def test_documents_of_odd_texts(spark):
    texts = [None, "", "a", "word " * 50, "x" * 3000, "日本語 " * 40, "a", "a"]
    docs = spark.createDataFrame([(n if n < 7 else 6, text, None) for n, text in enumerate(texts)], DOCS).repartition(3)
    whole = Tokenizer.from_file(tokenizer_file())
    whole.no_truncation()
    pieces = packing.cut_documents(docs, tokenizer_file(), 16)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids"]
    packed = packing.pack(pieces, 16).collect()
    check_rows(packed, [(n if n < 7 else 6, text) for n, text in enumerate(texts)], whole, 16, lambda row: bytes(row.ids))
    assert packing.pack(pieces.where("false"), 16).isEmpty()


def check_rows(rows: list, docs: list[tuple], tokenizer: Tokenizer, size: int, content) -> None:
    """Every document's tokens are there, in pieces that fill sequences from the start without gaps."""
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % size or size
        starts = [0, *range(first, len(ids), size)]
        for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected.append((doc_id, piece, start, stop - start, array("I", ids[start:stop]).tobytes()))
    found = [(row.doc_id, row.piece, row.start, row.length, content(row)) for row in rows]
    if isinstance(found[0][4], int):
        expected = [(*row[:4], zlib.crc32(row[4])) for row in expected]
    assert sorted(found) == sorted(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.offset + row.length))
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= size and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_packed_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.packed_documents(spark, folder).collect()
    docs = [(row.doc_id, row.text) for row in read_table(spark, folder, "documents").collect()]
    whole = Tokenizer.from_file(tokenizer_file())
    whole.no_truncation()
    check_rows(rows, docs, whole, 2048, lambda row: row.ids_crc32)
    assert len({row.sequence_id for row in rows}) <= best_fit([row.length for row in rows], 2048)
