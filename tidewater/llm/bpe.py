"""Byte-level byte-pair encoding and decoding with a published vocabulary.

A text is cut into pieces by the vocabulary's split pattern and every piece is
merged on its own.  The ranks of a piece's adjacent pairs are the leaves of a
segment tree of minima: the root names the leftmost pair of lowest rank, and a
merge changes three leaves, so a piece of n bytes takes O(n log n) steps even when
it is a very long run without spaces.  A leaf stands for several adjacent ranks; the
tree of a short word is a single leaf.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.common import in_slices

# The split pattern of the public byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode's white space, which both patterns below agree on.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Ranks under one leaf of the segment tree, and a rank above all others.
LEAF_BITS = 4
LEAF = 1 << LEAF_BITS
NONE = 1 << 90

# Marks that often end a word and always are a piece of their own behind one.
MARKS = frozenset(".,;:!?)")

# Encoded words a Python worker remembers, twice over; older ones are encoded again.
REMEMBERED = 500_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    for the characters from U+0100 on.
    """
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    moved = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in sorted(plain)} | {chr(256 + n): b for n, b in enumerate(moved)}


class Remembered(dict):
    """Values by key, made on first use; holds at most two generations of ``limit`` keys."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairCodec:
    """Encodes texts to token ids and back, given the contents of a tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list, special: dict[str, int]):
        as_byte = byte_symbols()
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes_of[i] = bytes(as_byte[c] for c in token)
        for token, i in special.items():
            self.bytes_of[i] = token.encode()
        self.id_of_byte = [0] * 256
        for char, byte in as_byte.items():
            self.id_of_byte[byte] = vocabulary[char]
        # By left id, then right id: a mergeable pair's rank and the merged id in one number.
        pairs = [{} for _ in self.bytes_of]
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pairs[vocabulary[left]][vocabulary[right]] = rank << 32 | vocabulary[left + right]
        self.after = [following.get for following in pairs]
        self.special = {token: array("I", [i]).tobytes() for token, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.special_split = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None
        # Pieces never cross a chunk: a word with the space before it, or a run of white space.
        self.chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        pattern = SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")
        self.split = regex.compile(pattern).findall
        self.ids_of = Remembered(self.encode_chunk, REMEMBERED)

    @staticmethod
    def read(path: str) -> dict:
        """The parts of a tokenizer file that this class takes, read where the path is visible."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        return {"vocabulary": content["model"]["vocab"], "merges": content["model"]["merges"], "special": special}

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk, packed as little-endian 32-bit numbers."""
        if not (chunk.isascii() and chunk.lstrip(" ").isalpha()):
            # Many are a word with a mark behind it, which needs no search for pieces.
            word, mark = chunk[:-1], chunk[-1]
            if mark in MARKS and word.isascii() and word.lstrip(" ").isalpha():
                return self.ids_of[word] + self.ids_of[mark]
            pieces = self.split(chunk)
            if len(pieces) > 1:
                return b"".join(map(self.ids_of.__getitem__, pieces))
        ids = list(map(self.id_of_byte.__getitem__, chunk.encode()))
        return array("I", self.merge_leaf(ids) if len(ids) <= LEAF + 1 else self.merge_tree(ids)).tobytes()

    def merge_leaf(self, ids: list[int]) -> list[int]:
        """``ids`` with all mergeable pairs merged, for a piece whose ranks fit in one leaf."""
        after = self.after
        ranks = [after[left](right, NONE) for left, right in pairwise(ids)]
        while ranks and (best := min(ranks)) < NONE:
            at = ranks.index(best)
            merged = ids[at] = best & 0xFFFFFFFF
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = after[merged](ids[at + 1], NONE)
            if at:
                ranks[at - 1] = after[ids[at - 1]](merged, NONE)
        return ids

    def merge_tree(self, ids: list[int]) -> list[int]:
        """``ids`` with all mergeable pairs merged, for a piece of any length from two leaves on."""
        n, pair_after = len(ids), self.after
        # Ranks carry their position, so the smallest is the leftmost pair of lowest rank.
        ranked = lambda left, at, right: pair * n + at if (pair := pair_after[left](right)) is not None else NONE
        ranks = [ranked(left, at, right) for at, (left, right) in enumerate(pairwise(ids))]
        width = 1 << (n - 2 >> LEAF_BITS).bit_length()
        tree = [NONE] * width + [min(ranks[a : a + LEAF], default=NONE) for a in range(0, width * LEAF, LEAF)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := tree[1]) < NONE:
            pair, at = divmod(best, n)
            merged = ids[at] = pair & 0xFFFFFFFF
            gone = after[at]
            ids[gone] = -1
            after[at] = follow = after[gone]
            changed = {at >> LEAF_BITS}
            if follow < n:
                before[follow] = at
                ranks[gone] = NONE
                changed.add(gone >> LEAF_BITS)
                ranks[at] = ranked(merged, at, ids[follow])
            else:
                ranks[at] = NONE
            left = before[at]
            if left >= 0:
                ranks[left] = ranked(ids[left], left, merged)
                changed.add(left >> LEAF_BITS)
            for leaf in changed:
                node = width + leaf
                tree[node] = min(ranks[leaf * LEAF : (leaf + 1) * LEAF])
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed; a special token's string becomes that token."""
        if self.special_split is None:
            return b"".join(map(self.ids_of.__getitem__, self.chunks(text)))
        parts = self.special_split.split(text)
        return b"".join(
            self.special[part] if odd % 2 else b"".join(map(self.ids_of.__getitem__, self.chunks(part)))
            for odd, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document and the text that they decode to.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read on the driver.
    Returns one row per row of ``docs``: the id column, ``ids`` (binary: little-endian
    unsigned 32-bit ids), ``decoded`` and ``exact``, whether that equals the document's
    text.  A null text counts as empty and has no ids;
    repeated rows are encoded each; an empty table gives no rows.
    """
    parts = docs.sparkSession.sparkContext.broadcast(BytePairCodec.read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(**parts.value)
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [codec.encode(text) for text in texts]
            decoded = [codec.decode(packed) for packed in ids]
            exact = [a == b for a, b in zip(texts, decoded)]
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded", "exact"])

    kind = docs.schema[id_column].dataType.simpleString()
    encoded = docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, ids binary, decoded string, exact boolean")
    return encoded.withColumnRenamed("id", id_column)
