"""Nearest neighbours, quality grades, source mixes and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm import jobs, mixing, nearest, quality
from tidewater.llm.common import read_table

VECTORS = "vec_id bigint, embedding array<float>"


def test_neighbours_reach_nine_tenths_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 300)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(40, 48))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 48))).astype(np.float32)
    points[1000:2500] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    # Made up: vectors that can't be compared.
    odd = [(5000, None), (5100, [0.0] * 48), (5200, [float("nan")] * 48), (5300, [1.0, None] * 24), (5400, [1.0]), (5500, [])]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    doubles, hits = points.astype(float), 0
    for query in range(0, 4000, 100):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        distance = np.sqrt(((doubles - doubles[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(4000), distance)).tolist() if i != query][:10]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [r.score for r in mine] == pytest.approx([distance[r.vec_id] for r in mine], abs=1e-12)
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(order))
        if distance[order[-1]] == 0:
            assert [r.vec_id for r in mine] == order
    assert len(found) == 400 and hits >= 0.9 * 400


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], VECTORS)
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_grades_of_documents_not_fitted_on(spark):
    rng = random.Random(2)
    common = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows = []
    for doc in range(6000):
        words = [rng.choice(common) for _ in range(rng.randrange(20, 120))]
        grade = doc % 3
        if grade == 0:
            words[::15] = [rng.choice(["awful", "nasty"]) for _ in words[::15]]
        if grade == 1:
            words = [word.upper() + "!!" for word in words]
        rows.append((doc, " ".join(words), grade))
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None)], "doc_id bigint, text string, expected_grade int")
    ratings = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "expected_grade as grade")
    model = quality.train_on_ratings(docs.drop("expected_grade"), ratings)
    assert (np.diff(model.thresholds) > 0).all()
    graded = quality.grade_documents(docs, model, 2).collect()
    assert len(graded) == 6002 and all(0 <= r.tail_probability <= r.expected_grade <= 2 for r in graded)
    held_out = [r for r in graded if r.doc_id % 2 and r.doc_id > 0]
    right = sum((r.tail_probability >= 0.5) == (r.doc_id % 3 == 2) for r in held_out)
    assert right >= 0.95 * len(held_out)


def plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    capped: set = set()
    while True:
        rest = sum(sizes.values()) * share - sum(most * sizes[s] for s in capped)
        open_ = sum(weights[s] for s in sizes if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weights[s] / open_ for s in sizes}
        above = {s for s in sizes if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_few_or_no_ratings(spark):
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(["good words", None, "", "bad"])], "doc_id bigint, text string")
    rated = lambda *rows: spark.createDataFrame(list(rows), "doc_id bigint, grade int")
    for ratings, chances in ((rated(), {1.0}), (rated((9, 2), (None, 1), (1, None)), {1.0}), (rated((0, 1), (3, 0)), {0.0})):
        rows = quality.grade_documents(docs, quality.train_on_ratings(docs, ratings), 2).collect()
        assert len(rows) == 4 and {row.tail_probability for row in rows} == chances
    none = docs.where("false")
    assert quality.grade_documents(none, quality.train_on_ratings(none, rated((0, 2))), 2).isEmpty()


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sources = ["big"] * 20 + ["b", "c", None, "é"]
    texts = [(i, " word\n" * rng.randrange(40), rng.choice(sources), "x") for i in range(3000)] + [(3000, None, "none", "x")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string, copies string")
    weights = {"big": 1.0, "b": 3.0, "c": 2.0, None: 1.0, "é": 0.5, "none": 1.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mixing.mix_sources(docs, table, share=1.5, max_epochs=2.0, seed=7).collect()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id][1] or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    assert len(rows) == len(texts)
    expected = plain_targets(sizes, weights, 1.5, 2.0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 40 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), table, share=1.5, max_epochs=2.0, seed=7).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mix_sources(docs.limit(0), table).count() == 0


def test_no_single_document_brings_a_source_nearer_to_its_target(spark):
    rng = random.Random(5)
    rows = []
    for source in range(12):
        # One document holds about half of its source's words.
        sizes = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 40))]
        rows += [(f"s{source}", " ".join(["word"] * size)) for size in [*sizes, sum(sizes)]]
    docs = spark.createDataFrame([(i, *row, 1, 2, 3) for i, row in enumerate(rows)], "doc_id int, source string, text string, of int, whole int, missing int")
    weights = spark.createDataFrame([(f"s{i}", 1.0 + i % 3) for i in range(12)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, share=1.3, max_epochs=2.0)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    found = mixed.collect()
    assert len(found) == len(rows) and {(row.of, row.whole, row.missing) for row in found} == {(1, 2, 3)}
    for source in {row.source for row in found}:
        mine = [row for row in found if row.source == source]
        off = sum(row.size * row.copies for row in mine) - mine[0].target
        whole = int(mine[0].target // mine[0].source_size)
        assert all(row.copies in (whole, whole + 1) for row in mine)
        changes = [row.size if row.copies == whole else -row.size for row in mine]
        assert mine[0].target == 2 * mine[0].source_size or all(abs(off + change) >= abs(off) - 1e-6 for change in changes)


def test_pipeline_keeps_good_documents_once(spark, tiny):
    import corpus_pipeline

    docs = read_table(spark, tiny, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tiny)
        assert kept.columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, tiny)
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()


def test_documents_without_an_id_stay_and_repeated_ids_come_once(spark):
    import corpus_pipeline

    one, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b", "c"))
    rows = [(1, one), (2, one), (3, other), (3, other), (4, third), (4, third + " d"), (None, "e f g h"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (3, other), (4, third), (None, "e f g h"), (None, one)], key=str)


def test_tokens_that_decode_to_another_text_fail(spark, tmp_path, monkeypatch):
    import json
    import os

    import corpus_pipeline

    docs = spark.createDataFrame([(1, "b c"), (2, None)], "doc_id bigint, text string")
    assert [row.n_chars for row in corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()] == [3, 0]
    # Made up: a tokenizer with a special token whose id is that of the letter "b".
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = json.load(file)
    tokenizer["added_tokens"].append(tokenizer["added_tokens"][0] | {"content": "a", "id": tokenizer["model"]["vocab"]["b"]})
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps(tokenizer), encoding="utf-8")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(Exception, match="do not decode to its text"):
        corpus_pipeline.encode(spark, docs.where("doc_id = 1"), "").collect()


def test_jobs_take_odd_tables(spark, odd):
    for job, table in (
        (jobs.document_grades, "documents"),
        (jobs.token_digests, "documents"),
        (jobs.near_duplicate_groups, "documents"),
        (jobs.documents_without_repeats, "documents"),
        (jobs.page_texts, "pages"),
    ):
        assert job(spark, odd).count() == read_table(spark, odd, table).count()
    assert jobs.nearest_vectors(spark, odd).count() > 0
