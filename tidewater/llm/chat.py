"""Conversations formatted for training, with the text that the loss covers marked.

A finite-state machine over roles reads each conversation turn by turn.  A declarative
template says what surrounds a turn's text and whether the loss covers it.  Control
strings inside texts are escaped, so that the output can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import in_slices

START, END = "<|im_start|>", "<|im_end|>"

# Which roles may follow which; None stands for the start of a conversation.
TURN_ORDER = {
    None: {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user"},
}


@dataclass(frozen=True)
class Template:
    """What comes before and after a turn's text, and the roles whose text the loss covers.

    ``before`` and ``after`` are format strings that may use ``{role}``.
    """

    before: str = START + "{role}\n"
    after: str = END + "\n"
    learned: frozenset = frozenset({"assistant"})
    order: dict = field(default_factory=lambda: TURN_ORDER)


def escape(text: str) -> str:
    """``text`` with a backslash more between every ``<`` and ``|`` that meet or have some between."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def one_line(role: str) -> str:
    """``role`` with line breaks written as ``\\n``, for the line that opens a turn."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def many_lines(role: str) -> str:
    """The role that ``one_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def segments(turns: Iterable[tuple], template: Template) -> Iterator[tuple]:
    """``(conversation, position, text, in_loss, in_order)`` for turns sorted by conversation.

    ``turns`` has conversation, role and text.  Each turn gives three segments.
    """
    current, state, position = object(), None, 0
    for conversation, role, text in turns:
        if conversation != current:
            current, state, position = conversation, None, 0
        in_order = role in template.order.get(state, ())
        state = role
        named = one_line(role or "")
        learned = role in template.learned
        for part, in_loss in (
            (template.before.format(role=named), False),
            (escape(text or ""), learned),
            (template.after.format(role=named), False),
        ):
            yield conversation, position, part, in_loss, in_order
            position += 1


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """The segments of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (from 0), ``text``, ``in_loss`` and ``in_order``, false
    for a turn whose role may not follow the one before; such turns are formatted all the
    same.  Joined by position, a conversation's segments are its formatted text.  Turns
    with equal numbers are ordered by role and text, repeated rows stay, null roles and texts
    count as empty, and rows without ``conv_id`` form one conversation.

    A conversation is read in order by one task, which holds a few hundred turns at a time.
    """
    template = template or Template()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in in_slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from in_batches(segments(rows, template), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = ["conv_id", "position", "text", "in_loss", "in_order"]
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(run, f"conv_id {kind}, position bigint, text string, in_loss boolean, in_order boolean")


def in_batches(rows: Iterator[tuple], names: list[str], size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], names)


def read_turns(parts: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str, bool]]:
    """Role, text and loss flag of each turn, from segments formatted by the standard template."""
    role, text, learned = None, [], False
    for part, in_loss in parts:
        if part.startswith(START):
            role, text, learned = many_lines(part[len(START) : -1]), [], False
        elif part.startswith(END):
            yield role, unescape("".join(text)), learned
        else:
            text.append(part)
            learned = learned or in_loss
