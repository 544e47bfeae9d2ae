"""Removal of passages that an earlier document already has.

Texts are cut into units at line breaks and sentence ends.  The digests of normalised
units are grouped over the whole corpus and each stays with the earliest document, by
id, that has it.  Every other occurrence is repeated text.  Lines of nothing but repeated
text are removed whatever their length; in a line that also has text of its own, repeated
sentences are removed where those in a row make up enough words, so that short common
sentences stay in their context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import in_slices

# Line breaks, and white space after the end of a sentence.
BREAKS = re.compile(r"(?<=[.!?]) +|\n+")


def units(text: str) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Start and end of each unit in ``text``, and the digest of its lower-case words.

    White space alone is no unit.
    """
    spans, digests, start = [], [], 0
    for end, following in [*(found.span() for found in BREAKS.finditer(text)), (len(text), len(text))]:
        if words := text[start:end].lower().split():
            spans.append((start, end))
            digests.append(xxhash.xxh3_128_digest(" ".join(words)))
        start = following
    return spans, digests


def without_repeats(text: str, kept: set[int], min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its repeated passages, and their offsets in the original.

    ``kept`` has the low halves of the digests that stay with this document; of a unit
    that the document has several times, the first occurrence stays.  Fewer than
    ``min_words`` repeated words in a row stay where they share a line with other text.
    """
    spans, digests = units(text)
    lows = np.frombuffer(b"".join(digests), np.int64)[1::2].tolist()
    starts = [*(start for start, _ in spans), len(text)]
    removed: list[tuple[int, int]] = []
    seen: set[int] = set()

    def begins_line(unit: int) -> bool:
        return unit in (0, len(spans)) or "\n" in text[spans[unit - 1][1] : starts[unit]]

    first = 0  # of the repeated units in a row before this one
    for unit, low in enumerate([*lows, None]):
        if low is not None and (low in seen or low not in kept):
            continue
        seen.add(low)
        last = unit
        if first < last and sum(len(text[a:b].split()) for a, b in spans[first:last]) < min_words:
            while first < last and not begins_line(first):
                first += 1
            while first < last and not begins_line(last):
                last -= 1
        if first < last:
            removed.append((starts[first], starts[last]))
        first = unit + 1
    if not removed:
        return text, removed
    edges = [0, *(edge for span in removed for edge in span), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).rstrip(), removed


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and their places in ``removed``.

    Repeated lines go whatever their length, repeated sentences within a line that has other
    text from ``min_words`` words in a row.
    ``removed`` lists start and end (code points, end excluded) in the original text.  All
    rows stay; a copy of an earlier document is left with an empty text.  Null texts and
    rows without an id are left as they are.  Rows with equal ids count as one document.
    A column named ``removed`` is replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() not in ("removed", "kept_units", "unit_of")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            own = [list(dict.fromkeys(units(text)[1])) for text in batch.column(1).to_pylist()]
            pairs = np.frombuffer(b"".join(d for digests in own for d in digests), np.int64)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(own)), [len(d) for d in own])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(pairs[::2]), pa.array(pairs[1::2])], ["id", "high", "low"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    found = texts.select(id_column, text_column).mapInArrow(digest, f"id {kind}, high bigint, low bigint")
    # Partial sums make one row per digest and task, however many documents share it.
    earliest = found.groupBy("high", "low").agg(F.min("id").alias("unit_of"))
    kept = earliest.groupBy("unit_of").agg(F.collect_list("low").alias("kept_units"))
    joined = docs.join(kept, docs[id_column] == kept["unit_of"], "left").drop("unit_of")
    at, by = docs.columns.index(text_column), docs.columns.index(id_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, removed = [], []
            for text, key, kept in zip(batch.column(at).to_pylist(), batch.column(by), batch.column(len(names) - 1)):
                spans = []
                if text is not None and key.is_valid:
                    stay = set(kept.values.to_numpy().tolist()) if kept.is_valid else set()
                    text, spans = without_repeats(text, stay, min_words)
                texts.append(text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, places)], names)

    names = [*docs.columns, "removed"]
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    return joined.mapInArrow(cut, docs.withColumn("removed", spans).schema)
