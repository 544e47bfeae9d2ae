"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A conversation is repaired by the cheapest edits that leave an optional system turn and
then user and assistant turns in alternation.  Its audit names the edit of every turn
and each insertion by one letter; of equally cheap audits the least in ASCII order wins.

Turn by turn, the search keeps one best audit for each role that the repaired text may
end with.  Audits are linked letters that share their beginnings.  Each letter knows
ancestors at distances of powers of two and a rolling hash of the audit up to it, so the
first difference of two audits is found by a search over their common beginning instead
of reading them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.chat import in_batches
from tidewater.llm.common import in_slices

# ASCII white space; a text of nothing else is blank.
BLANKS = " \t\n\v\f\r"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}

# What it costs to leave a turn in that was cut short.
LEFT_TRUNCATED = 5

# The roles, by initial, that a turn may follow; "" stands for the start.
FOLLOWS = {"s": {""}, "u": {"", "s", "a"}, "a": {"u"}}
ROLES = {"u": "user", "a": "assistant"}

# Two insertions make up for any difference between endings, so dearer audits are given up.
CATCH_UP = 2 * COST[INSERT]

HASH_PRIME, HASH_BASE = (1 << 61) - 1, 1_000_003

# Turns after which what all audits share is written down and forgotten, at the earliest.
SETTLE_AFTER = 10_000


class Audit:
    """An audit's last letter, linked to the letters before it.

    ``up`` has the ancestors at distances 1, 2, 4, ... up to the greatest power of two
    that divides ``length``: two on average, and enough to reach any in logarithmic steps.
    """

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter = letter
        self.length, self.hash, self.up = 0, 0, ()
        if before is None:
            return
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME
        up, step = [before], 1
        while self.length % (2 * step) == 0:
            up.append(up[-1].up[len(up) - 1])
            step *= 2
        self.up = tuple(up)

    def __str__(self) -> str:
        letters, at = [], self
        while at.length:
            letters.append(at.letter)
            at = at.up[0]
        return "".join(reversed(letters))

    def beginning(self, length: int) -> Audit:
        """The ancestor that is ``length`` letters long."""
        at = self
        while at.length > length:
            at = at.up[min(len(at.up), (at.length - length).bit_length()) - 1]
        return at


def comes_before(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` is less than ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.beginning(length), b.beginning(length)
    if x.hash == y.hash:
        found = verified(x, y)
        if found is None:
            return a.length < b.length
        return found[0] < found[1]
    while True:
        further = next((pair for pair in zip(reversed(x.up), reversed(y.up)) if pair[0].hash != pair[1].hash), None)
        if further is None:
            break
        x, y = further
    # Everything before this letter has equal hashes.
    found = verified(x.up[0], y.up[0])
    if found is None:
        # Shared from now on, so it is not read again.
        y.up = x.up
        found = x.letter, y.letter
    return found[0] < found[1]


def verified(x: Audit, y: Audit) -> tuple[str, str] | None:
    """The first letters in which two audits of equal length and hash differ, if any do."""
    found = None
    while x is not y and x.length:
        if x.letter != y.letter:
            found = x.letter, y.letter
        x, y = x.up[0], y.up[0]
    return found


class Search:
    """The cheapest audit of the turns seen so far, for each initial that the repaired text may end with."""

    def __init__(self):
        self.settled, self.seen = [], 0
        self.best = {"": (0, Audit())}
        self.insert()

    def offer(self, best: dict, ending: str, cost: int, audit: Audit, letter: str) -> None:
        """Enter ``audit`` with one more letter if it beats the one with the same ending."""
        known = best.get(ending)
        if known is None or cost < known[0]:
            best[ending] = cost, Audit(audit, letter)
        elif cost == known[0]:
            longer = Audit(audit, letter)
            if comes_before(longer, known[1]):
                best[ending] = cost, longer

    def insert(self) -> None:
        for role in ROLES:
            for ending, (cost, audit) in list(self.best.items()):
                if ending in FOLLOWS[role]:
                    self.offer(self.best, role, cost + COST[INSERT], audit, INSERT)

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Go on by a turn."""
        best = {}
        left = LEFT_TRUNCATED if truncated else 0
        for ending, (cost, audit) in self.best.items():
            self.offer(best, ending, cost + COST[DELETE], audit, DELETE)
            if must_go:
                continue
            if ending in FOLLOWS.get(initial, ()):
                self.offer(best, initial, cost + COST[KEEP] + left, audit, KEEP)
            for role in ROLES:
                if ending in FOLLOWS[role]:
                    self.offer(best, role, cost + COST[REROLE] + left, audit, REROLE)
        self.best = best
        self.insert()
        most = min(cost for cost, _ in self.best.values()) + CATCH_UP
        self.best = {ending: found for ending, found in self.best.items() if found[0] <= most}
        self.seen += 1
        if self.seen >= SETTLE_AFTER:
            self.settle()

    def settle(self) -> None:
        """Write down what all audits share and keep only the rest linked."""
        audits = {ending: str(audit) for ending, (_, audit) in self.best.items()}
        shared = commonprefix(list(audits.values()))
        self.settled.append(shared)
        for ending, text in audits.items():
            audit = Audit()
            for letter in text[len(shared) :]:
                audit = Audit(audit, letter)
            self.best[ending] = self.best[ending][0], audit
        # Audits that stay apart for long are rebuilt ever more rarely.
        self.seen = min(0, SETTLE_AFTER - max(audit.length for _, audit in self.best.values()))

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        ends = [found for ending, found in self.best.items() if ending in ("", "a")]
        cost, audit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and comes_before(other, audit):
                cost, audit = other_cost, other
        return cost, "".join(self.settled) + str(audit)


def inspect(conversation: object, turns: Iterable[tuple]) -> tuple:
    """Counts, cost and audit of one conversation, given turn number, role and fault of its turns in order."""
    search = Search()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = numbers = 0
    first = last = before = None
    for number, role, fault in turns:
        initial = role[:1]
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if number is not None and number != last:
            first = number if first is None else first
            last = number
            numbers += 1
        if fault:
            faults[fault] += 1
        search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = last - first + 1 - numbers if numbers else 0
    return conversation, gaps, *faults.values(), illegal, *search.result()


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together in one partition, with nulls as empty text."""
    texts = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", *texts).repartition("conv_id")


ORDER = ("conv_id", "turn", "role", "text")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` and how to repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are read by number,
    nulls first, and those with equal numbers by role and text; null roles and texts count
    as empty, and rows without ``conv_id`` form one conversation.  Returns one row per
    conversation, none for an empty table:

    * ``gaps``: numbers missing between the least and greatest turn;
    * ``blank``, ``duplicate`` (role and text came before), ``truncated`` (does not end with
      ``.``, ``!`` or ``?``): turns by their first fault in this order;
    * ``illegal``: neighbouring turns whose roles may not follow each other;
    * ``cost`` and ``audit`` of the cheapest repair: K keeps a turn, R makes it the user's or
      the assistant's, D deletes it and I inserts an empty turn.

    A conversation is read in order by one task.  It holds the letters on which the
    candidates differ and the finished audit, never the texts.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    words = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(words == "", "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    checked = in_order(turns).withColumn("fault", fault).sortWithinPartitions(*ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        plans = (inspect(key, (row[1:] for row in group)) for key, group in groupby(rows, key=lambda row: row[0]))
        yield from in_batches(plans, names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "".join(f", {name} bigint" for name in names[1:-1])
    return checked.select("conv_id", "turn", "role", "fault").mapInArrow(run, f"conv_id {kind}{counts}, audit string")


def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``(conversation, position, role, text)`` of repaired turns, given each audit before its turns."""
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        turns = iter(group)
        _, audit, _, _ = next(turns)
        position, ending = 0, ""
        for letter in audit:
            role, text = ("", "") if letter == INSERT else next(turns)[2:]
            if letter == DELETE:
                continue
            if letter != KEEP:
                role = ROLES["a" if ending == "u" else "u"]
            yield conversation, position, role, text
            position, ending = position + 1, role[:1]


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, given the same ``turns`` as :func:`plan_repairs` and its result.

    Returns ``conv_id``, ``position`` (from 0), ``role`` and ``text``.  Each conversation's
    turns follow each other in order within one partition.
    """
    audits = plans.select("conv_id", "audit", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    both = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text").union(audits)
    texts = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = (
        both.select("conv_id", "audit", "turn", *texts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
        .select("conv_id", "audit", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in in_slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from in_batches(edited(found), ["conv_id", "position", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, position bigint, role string, text string")
