"""Conversation repair against every possible edit and against a search that keeps whole audits."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tidewater.llm import repair

TURNS = "conv_id bigint, turn bigint, role string, text string"
FAULTS = (None, None, None, "blank", "duplicate", "truncated")


def every_repair(turns: list[tuple]) -> tuple[int, str]:
    """The cheapest audit, ties by ASCII order, among all edits with at most two insertions in a row."""
    gaps = [[("I" * len(roles), roles, 5 * len(roles)) for roles in ("", "u", "a", "ua", "au")]]
    options = list(gaps)
    for initial, fault in turns:
        own = [("D", "", 2)]
        if fault not in ("blank", "duplicate"):
            left = 5 if fault == "truncated" else 0
            own += [("K", initial or "?", left), ("R", "u", 1 + left), ("R", "a", 1 + left)]
        options += [own, *gaps]
    found = []
    for edits in product(*options):
        letters, roles, costs = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            found.append((sum(costs), "".join(letters)))
    return min(found)


def whole_audits(turns: list[tuple]) -> tuple[int, str]:
    """The same by dynamic programming over whole strings."""

    def least(offers):
        best = {}
        for ending, found in offers:
            best[ending] = min(found, best.get(ending, found))
        return best

    def with_insertions(best):
        for role, before in (("u", ("", "s", "a")), ("a", "u")):
            more = [(role, (best[e][0] + 5, best[e][1] + "I")) for e in before if e in best]
            best = least([*best.items(), *more])
        return best

    best = with_insertions({"": (0, "")})
    for initial, fault in turns:
        offers = []
        for ending, (cost, audit) in best.items():
            offers.append((ending, (cost + 2, audit + "D")))
            if fault in ("blank", "duplicate"):
                continue
            left = 5 if fault == "truncated" else 0
            if ending in repair.FOLLOWS.get(initial, ()):
                offers.append((initial, (cost + left, audit + "K")))
            offers += [(r, (cost + 1 + left, audit + "R")) for r in "ua" if ending in repair.FOLLOWS[r]]
        best = with_insertions(least(offers))
    return min(best[e] for e in ("", "a") if e in best)


def searched(turns: list[tuple]) -> tuple[int, str]:
    search = repair.Search()
    for initial, fault in turns:
        search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
    return search.result()


def random_turns(rng: random.Random, n: int) -> list[tuple]:
    return [(rng.choice(["u", "a", "s", "x", ""]), rng.choice(FAULTS)) for _ in range(n)]


def test_no_edits_are_cheaper_or_come_first():
    rng = random.Random(1)
    for _ in range(60):
        turns = random_turns(rng, rng.randrange(4))
        assert searched(turns) == every_repair(turns) == whole_audits(turns), turns


@pytest.mark.parametrize("prime", [repair.HASH_PRIME, 7])
def test_long_conversations_colliding_hashes_and_settled_audits(monkeypatch, prime):
    monkeypatch.setattr(repair, "HASH_PRIME", prime)
    monkeypatch.setattr(repair, "SETTLE_AFTER", 9)
    rng = random.Random(2)
    for _ in range(300):
        turns = random_turns(rng, rng.randrange(80))
        assert searched(turns) == whole_audits(turns), turns
    # The candidates never meet here, as every second turn changes its role in each.
    assert searched([("u", None)] * 501) == whole_audits([("u", None)] * 501)


def test_repaired_conversations(spark):
    # Made-up chat turns with faults put in on purpose.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 4, "assistant", "Hello. "),
        (1, 5, "user", "And"),
        (2, None, "user", "One?"),
        (2, 7, "user", "Two."),
        (3, 0, "user", None),
        (4, 0, "user", " \t\n"),
        (None, 0, None, "Who."),
        (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    plans = repair.plan_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDKD"),
        2: (0, 0, 0, 0, 1, 1, "KR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    repaired = [tuple(row) for row in repair.apply_repairs(turns, plans).collect()]
    assert sorted(repaired, key=str) == sorted(
        [
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 2, "assistant", "Hello. "),
            (2, 0, "user", "One?"),
            (2, 1, "assistant", "Two."),
            (None, 0, "user", "Who."),
            (None, 1, "assistant", "Me."),
        ],
        key=str,
    )


def test_insertions_empty_tables_and_other_columns(spark):
    # An answer alone (made up): deleting it is cheaper than inserting a question.
    rows = [(1, n, role, f"Turn {n}.", 5, 6) for n, role in enumerate(["assistant", "user", "assistant"])]
    turns = spark.createDataFrame(rows, TURNS + ", audit int, fault int")
    plans = repair.plan_repairs(turns)
    assert plans.first().audit == "DKK"
    assert [row.role for row in repair.apply_repairs(turns, plans).collect()] == ["user", "assistant"]
    none = turns.where("false")
    assert repair.plan_repairs(none).isEmpty() and repair.apply_repairs(none, plans.where("false")).isEmpty()
