"""Near-duplicate documents by the bits in which their SimHash fingerprints differ.

Fingerprints of 64 bits that differ in at most four bits agree in at least four of
their eight bytes.  An inverted index over byte positions finds such pairs: each
fingerprint is posted under groups of three positional bytes, chosen so that any four
positions contain a posted group.  (Lists for single bytes would each hold 1/256 of
all fingerprints and make the tally quadratic.)  Within a list, pairs that share fewer
bytes than guaranteed are dropped by their tally and the rest verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import checkpointed, in_slices
from tidewater.llm.components import connected_components

BYTES = 8
HASH_SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# A longer posting list is compared in pairs of blocks of about this many fingerprints.
BLOCK = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text: bit by bit, what over half of its shingles' hashes have.

    Only A-Z are lower-cased.  A text of fewer words than a shingle is one shingle;
    one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, n, 1 << 15):
        part = words[start : start + (1 << 15) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """``(id, bits)`` per document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            bits = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            bits = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["id", "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, bits bigint")


def posted_groups() -> list[tuple[int, int, int]]:
    """Twenty groups of three byte positions, one of which lies in any four positions.

    With the positions in three classes, these are the groups within a class and those
    with two positions in one class and one in the next.
    """
    classes = [0, 0, 0, 1, 1, 1, 2, 2]
    groups = []
    for group in combinations(range(BYTES), 3):
        of = sorted(classes[i] for i in group)
        pair, single = of[1], of[0] + of[2] - of[1]
        if of[0] == of[2] or len(set(of)) == 2 and single == (pair + 1) % 3:
            groups.append(group)
    return groups


def posting_keys(bits: Column) -> Column:
    """The keys a fingerprint is posted under: the group's number and its three bytes."""
    byte = [F.shiftrightunsigned(bits, 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    return F.array(
        *(
            F.lit(number << 24) + byte[i] * 65536 + byte[j] * 256 + byte[k]
            for number, (i, j, k) in enumerate(posted_groups())
        )
    )


def linked(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Pairs that join all of ``members`` connected by links within ``max_distance`` bits.

    Walks from fingerprint to fingerprint and compares each only with those not yet
    reached, so a dense group yields one pair per member instead of all its pairs.
    """
    rest = np.unique(members)
    while rest.size:
        root, rest = int(rest[0]), rest[1:]
        reached = [root]
        while reached and rest.size:
            differing = rest ^ np.int64(reached.pop())
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = shared >= BYTES - max_distance
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_distance
            found = rest[near].tolist()
            rest = rest[~near]
            reached += found
            yield from zip(repeat(root), found)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of the fingerprints in column ``bits`` that connect all near ones."""
    postings = distinct.select(F.explode(posting_keys(F.col("bits"))).alias("key"), "bits")
    long_lists = (
        postings.groupBy("key").count().where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (
        postings.join(long_lists, "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("bits"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            pairs = [p for list_ in batch.column(0) for p in linked(list_.values.to_numpy(), max_distance)]
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The fingerprint of every document and the group of documents it belongs to.

    Documents are linked if their fingerprints differ in at most ``max_distance`` (up to
    four) bits, and grouped with all that links reach.  Returns one row per row of
    ``docs``: the id column, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in the group.  Null and blank texts have fingerprint zero and are linked
    like any other; rows with a null id get their group but never name it.
    """
    if not 0 <= max_distance <= BYTES // 2:
        raise ValueError("max_distance must be between 0 and 4")
    prints = checkpointed(fingerprints(docs, shingle_words, id_column, text_column))
    classes = checkpointed(prints.groupBy("bits").agg(F.min("id").alias("least_id")))
    roots = connected_components(fingerprint_links(classes, max_distance))
    rooted = checkpointed(
        classes.join(roots, classes["bits"] == roots["node"], "left").select(
            "bits", "least_id", F.coalesce("root", "bits").alias("root")
        )
    )
    # Few fingerprints share a root with another; only those need their group's smallest id.
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = checkpointed(rooted.join(least, "root").select("bits", "component_id"))
    return prints.join(named, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
