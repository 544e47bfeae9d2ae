"""Allow and block rules for URLs, applied by a sorted sweep.

A host is keyed by its labels in reverse (``www.example.org`` as ``org.example.www.``), so
a rule for a host and its subdomains covers an interval of keys.  Rules and pages are
sorted together; the sweep keeps a stack of the nested rules whose interval it is in and
tests a page's path only against those.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.chat import in_batches
from tidewater.llm.common import in_slices

# Hosts sampled per part to choose where parts begin; results don't depend on them.
SAMPLED = 50


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` in reverse, each followed by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def sweep(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``(page_id, host, path, rule, verdict)`` for pages among rules, sorted by part and key.

    A row has part, key, page_id, host, path and verdict; the verdict is null for pages, and
    rules come before pages of the same key.
    """
    part_now: int | None = None
    # Of the hosts whose subdomains the sweep is in: key and, by path, rule and verdict.
    active: list[tuple[str, dict[str, tuple[str, str]]]] = []
    for part, key, page, host, path, verdict in rows:
        if part != part_now:
            part_now, active = part, []
        while active and not key.startswith(active[-1][0]):
            active.pop()
        if verdict is not None:
            if not active or active[-1][0] != key:
                active.append((key, {}))
            active[-1][1][path] = (host + path, verdict)
            continue
        fitting = (
            rules[start]
            for _, rules in active
            for start in ((path[:n] for n in {len(rule) for rule in rules}))
            if start in rules
        )
        rule, found = max(fitting, key=lambda r: len(r[0]), default=(None, None))
        yield page, host, path, rule, found


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """The rule and verdict for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all its
    subdomains where the URL's path starts with the rule's; the longest (host and path) wins, and
    pages that none fits get ``default`` and a null ``rule``.  Returns the id column, ``host``,
    ``path``, ``rule`` and ``verdict``.  A null URL, or one without ``://``, has an empty host and
    path.  Rules with nulls are ignored; of rules that repeat, the last verdict by name counts.
    """
    url = F.col(url_column)
    keyed = pages.select(F.col(id_column).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    keyed = keyed.select(host_key(F.col("host")).alias("key"), "*", F.lit(None).cast("string").alias("verdict"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = keyed.select("key", F.xxhash64("page", "host").alias("h")).orderBy("h").limit(SAMPLED * parts)
    sampled = sorted(row.key for row in sample.collect())
    starts = sampled[SAMPLED::SAMPLED]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            dealt = []
            for key, page, verdict in zip(*(batch.column(i).to_pylist() for i in (0, 1, 4))):
                # A key that begins several parts has its pages spread over them.
                first, last = bisect_left(starts, key), bisect_right(starts, key)
                if verdict is not None:
                    last = bisect_right(starts, key + "\U0010ffff")
                    dealt.append(list(range(first, last + 1)))
                else:
                    dealt.append([first + crc32(str(page).encode()) % (last - first + 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dealt, pa.list_(pa.int32()))], [*names, "parts"])

    listed = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(F.lower("host").alias("host"), "path", "verdict")
        .select(host_key(F.col("host")).alias("key"), F.lit(None).cast(keyed.schema["page"].dataType).alias("page"), "*")
    )
    names = keyed.columns
    kind = keyed.schema["page"].dataType.simpleString()
    both = keyed.unionByName(listed).mapInArrow(
        deal, f"key string, page {kind}, host string, path string, verdict string, parts array<int>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in in_slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        judged = ((*found, verdict or default) for *found, verdict in sweep(rows))
        for batch in in_batches(judged, result):
            yield batch.set_column(3, "rule", batch.column(3).cast(pa.string()))

    result = [id_column, "host", "path", "rule", "verdict"]
    return (
        both.select(F.explode("parts").alias("part"), "key", "page", "host", "path", "verdict")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "key", F.col("verdict").isNull(), "verdict")
        .mapInArrow(run, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
    )
