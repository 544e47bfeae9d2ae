"""Ranked word search against scoring every document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_root
from tidewater.llm import jobs, lexical
from tidewater.llm.common import read_table

DOCS, QUERIES = "doc_id bigint, text string, score int", "item_id bigint, text string"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(WORD, text or "")]


def ranked_plainly(docs: list[tuple], queries: list[tuple], k: int = 50) -> list[tuple]:
    """``(query id, rank, document id, score)`` from the scores of all documents."""
    counted = [(doc_id, Counter(plain_words(text))) for doc_id, text in docs]
    having = Counter(word for _, times in counted for word in times)
    n, total = sum(bool(times) for _, times in counted), sum(sum(times.values()) for _, times in counted)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, times in counted:
            score = 0
            for word in set(plain_words(text)) & set(times):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * having[word] + 1)))
                scale = 100 - 50 + (50 * sum(times.values()) * n) // total
                score += weight * ((1_000_000_000 * times[word]) // (1000 * times[word] + 20 * scale))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        best = sorted(scores, key=lambda row: (row[:2], row[2] or 0))[:k]
        out += [(query_id, rank, row[2], -row[0]) for rank, row in enumerate(best, 1)]
    return out


def test_words_of_every_character():
    text = "".join(map(chr, range(0x250))) + " Straße ÄÖ É日本 a-b_c"
    assert [word.decode() for word in lexical.words(text.encode())] == plain_words(text)
    assert lexical.words(None) == lexical.words(b"") == []


@pytest.mark.parametrize("split, whole", [(1, 0), (3, 2), (128, 128)])
def test_search_of_a_shard(monkeypatch, split, whole):
    monkeypatch.setattr(lexical, "SPLIT", split)
    monkeypatch.setattr(lexical, "WHOLE", whole)
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 300):
        # Few different contributions, so that many documents score alike.
        scores = rng.integers(1, 4, (6, n)) * (rng.random((6, n)) < 0.4)
        word, document = np.nonzero(scores)
        if not len(word):
            continue
        shard = lexical.Shard(n, word, document, scores[word, document])
        for query in ([0], [1, 4], [0, 1, 2, 3, 5]):
            whole_scores = scores[query].sum(axis=0)
            order = np.lexsort((np.arange(n), -whole_scores))
            for k, least in ((1, 1), (10, 1), (10, 5)):
                expected = [d for d in order if whole_scores[d] >= least][:k]
                found, found_scores = shard.search(np.array(query), k, least)
                assert found.tolist() == expected and found_scores.tolist() == whole_scores[expected].tolist()


def test_ranks_with_odd_rows_and_many_shards(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 3)
    rng = random.Random(3)
    vocabulary = ["sun", "Sun", "été", "x1", "rain", "fog", "日", "ice"]
    docs = [(i, " ".join(rng.choices(vocabulary, range(1, 9), k=rng.randrange(1, 30))), 7) for i in range(300)]
    docs += [(900 + i, "fog fog rain", 7) for i in range(70)]
    docs += [(5, None, 7), (6, "", 7), (7, " .,", 7), (None, "sun fog", 7), (8, "fog rain", None), (8, "fog rain", None)]
    queries = [(1, "SUN, fog!"), (2, "fog rain"), (3, None), (4, "nowhere"), (1, "ice ice 日"), (5, "Été"), (6, " ".join(vocabulary))]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    found = lexical.rank_documents(frame, spark.createDataFrame(queries, QUERIES))
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked_plainly([row[:2] for row in docs], queries), key=key)
    assert lexical.rank_documents(frame.where("false"), spark.createDataFrame(queries, QUERIES)).isEmpty()
    assert lexical.rank_documents(frame, spark.createDataFrame([], QUERIES)).isEmpty()


def test_matches_of_the_benchmark(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = [(row.doc_id, row.text) for row in read_table(spark, folder, "documents").collect()]
    items = [(row.item_id, row.text) for row in read_table(spark, folder, "benchmark").collect()]
    assert sorted(map(tuple, jobs.benchmark_matches(spark, folder).collect())) == sorted(ranked_plainly(docs, items))
