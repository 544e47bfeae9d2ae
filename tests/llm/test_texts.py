"""Encoding, near duplicates, repeated passages and fingerprints against plain versions."""

from __future__ import annotations

import os
import random
from array import array
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import bpe, fingerprints, passages, simhash
from tidewater.llm.common import with_neighbours

DOCS = "doc_id bigint, text string"

# Made up: white space, marks, scripts and control strings that a tokenizer may trip over.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces \n\n tabs\t\tend ", "it's we'll DON'T 've", "<|endoftext|>a<|endoftext|><|endoftext|>",
    "x" * 3000, "ab" * 3000, "日本語　テスト", "\x1c\x85\xa0x​ 　y", "½²10 a1b2", "é \U0001f600\U0001f600", "a\r\nb\x00c",
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("theanrins ,.\n'é") for _ in range(rng.randrange(400))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    library = Tokenizer.from_file(tokenizer_path())
    rows = {row.doc_id: row for row in bpe.encode_and_decode(docs, tokenizer_path()).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert array("I", bytes(rows[doc_id].ids)).tolist() == expected
        assert rows[doc_id].decoded == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_words_of_one_leaf_and_of_several_merge_alike():
    rng = random.Random(2)
    codec = bpe.BytePairCodec(**bpe.BytePairCodec.read(tokenizer_path()))
    library = Tokenizer.from_file(tokenizer_path())
    for length in [*range(2, 70)] * 5:
        word = "".join(rng.choice("theanrins") for _ in range(length))
        ids = [codec.id_of_byte[byte] for byte in word.encode()]
        expected = library.encode(word, add_special_tokens=False).ids
        assert codec.merge_leaf(list(ids)) == codec.merge_tree(list(ids)) == expected


def test_words_with_a_mark_behind_need_no_search_for_pieces():
    codec = bpe.BytePairCodec(**bpe.BytePairCodec.read(tokenizer_path()))
    searched, split = [], codec.split
    codec.split = lambda chunk: searched.append(chunk) or split(chunk)
    text = "Yes, so it is; or not? Here: it ends!"
    assert list(array("I", codec.encode(text))) == Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert all(len(chunk) == 1 for chunk in searched)


def test_remembered_values_outlive_a_full_generation():
    made = []
    values = bpe.Remembered(lambda key: made.append(key) or key * 2, limit=2)
    assert [values[k] for k in (1, 2, 3, 1)] == [2, 4, 6, 2]
    assert made == [1, 2, 3]


def plain_simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [word for word in lowered.split(" ") if word]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


def near_copies(rng: random.Random) -> list[str | None]:
    words = [f"word{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d", "A b C d", "\xa0x y", "É é"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        for _ in range(rng.choice((1, 1, 3, 12))):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [4096, 8])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    texts = near_copies(random.Random(2))
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], f"{DOCS}, bits string")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i * 3: plain_simhash(t) for i, t in enumerate(texts)}
    assert {row.doc_id: row.fingerprint for row in rows} == {i: f"{bits:016x}" for i, bits in prints.items()}
    assert {row.doc_id: row.component_id for row in rows} == plain_groups(prints)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_any_four_byte_positions_contain_a_posted_group():
    groups = [set(group) for group in simhash.posted_groups()]
    assert len(groups) == 20
    assert all(any(group <= set(four) for group in groups) for four in combinations(range(8), 4))


def test_links_connect_a_dense_group_without_all_pairs():
    members = np.array([1 << a | 1 << b for a, b in combinations(range(40), 2)], np.int64)
    assert len(list(simhash.linked(members, 4))) == len(members) - 1


def test_passages_stay_only_in_the_earliest_document(spark):
    shared = "The same nine words stand in more than one. And so do these words of the passage."
    texts = {
        5: f"Only here first.\n{shared}\nYes.",
        2: f"Own text begins. {shared} Own text ends here.\nYes.",
        9: f"Nine has   its own words.\n{shared.upper()}\n{shared}",
        11: None,
        12: "",
        13: "Yes.",
    }
    docs = spark.createDataFrame([*((i, t, "kept") for i, t in texts.items()), (None, shared, "kept")], f"{DOCS}, removed string")
    rows = {row.doc_id: row for row in passages.remove_repeated_passages(docs).collect()}
    assert rows[2].text == texts[2] and rows[2].removed == []
    # "Yes." is a line of an earlier document too.
    assert rows[5].text == "Only here first."
    assert rows[9].text == "Nine has   its own words."
    assert rows[None].text == shared and rows[11].text is None
    assert rows[12].text == "" and rows[13].text == ""
    cut = rows[5].removed[0]
    assert texts[5][cut.start : cut.end] == shared + "\nYes."


def test_short_lines_go_but_short_sentences_stay_in_new_lines(spark):
    texts = {
        1: "All rights reserved.\nOne begins. I agree.\nNo.",
        2: "Two begins. I agree.\nAll rights  reserved.\n \nTwo ends.\nAll rights reserved.",
        3: "All rights reserved.\nThree begins.\nI agree. Three ends. No.\nNo. I agree.\nNo. Last words.",
    }
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame([*texts.items()], DOCS)).collect()}
    assert rows[1].text == texts[1]
    assert rows[2].text == "Two begins. I agree.\nTwo ends."
    assert rows[3].text == "Three begins.\nI agree. Three ends. No.\nNo. Last words."
    assert [texts[3][cut.start : cut.end] for cut in rows[3].removed] == ["All rights reserved.\n", "No. I agree.\n"]


def test_an_exact_copy_is_left_empty_and_empty_tables_give_no_rows(spark):
    text = "One sentence of quite a few plain words. Another one with some more words."
    docs = spark.createDataFrame([(1, text), (2, text)], DOCS)
    assert {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()} == {1: text, 2: ""}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_differences_and_likeness_equal_the_sets_of_digests(spark):
    rng = random.Random(3)
    lines = [f"line {i} of some text" for i in range(60)]
    texts = [(i, "\n".join(rng.sample(lines, rng.randrange(60))), "\n".join(rng.sample(lines, rng.randrange(60)))) for i in range(80)]
    texts += [(100, None, ""), (101, "a\nb", "a\nb"), (102, "a", None), (103, "w " * 9000, "w " * 9000 + "x")]
    pairs = spark.createDataFrame(texts, "id bigint, x string, y string").select(
        "id", fingerprints.digests(F.col("x")).alias("a"), fingerprints.digests(F.col("y")).alias("b")
    )
    expected = {r.id: (set(r.a), set(r.b)) for r in pairs.collect()}
    for row in fingerprints.likeness(pairs, ["id"]).collect():
        a, b = expected.pop(row.id)
        assert row.likeness == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0)
    assert not expected
    for row in fingerprints.differences(pairs, ["id"]).collect():
        assert set(row.differing) == set(row.a) ^ set(row.b) and len(row.differing) == len(set(row.differing))
    assert fingerprints.differences(pairs.limit(0), ["id"]).isEmpty()


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a b\nc"), (2, "a b\nc"), (3, "a b\nd"), (4, None), (5, "")], DOCS)
    found = docs.select("doc_id", fingerprints.fingerprint(fingerprints.digests(F.col("text"))).alias("f"))
    prints = {row.doc_id: row.f for row in found.collect()}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5] == "0" * 384


def test_neighbours_cross_the_ends_of_ranges(spark):
    numbers = random.Random(4).sample(range(1000), 200)
    rows = with_neighbours(spark.createDataFrame([(n, n) for n in numbers], "n bigint, own bigint"), ["n"], "own").collect()
    ordered = sorted(numbers)
    assert {r.n: (r.before, r.after) for r in rows} == {
        n: (b, a) for n, b, a in zip(ordered, [None, *ordered], [*ordered[1:], None])
    }
