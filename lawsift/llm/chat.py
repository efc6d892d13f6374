"""Format conversations as training text that can be read back without loss.

A turn is written as ``### Assistant: <text>``, a line end and ``</turn>``. Control strings
inside a text are escaped only where needed: the rendered turn is parsed again, and if the
parser does not recover the source, conflicting strings are escaped until it does. An
escape puts one more backslash before a control string; the parser takes one away.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROLE_NAMES = {"user": "User", "assistant": "Assistant", "system": "System"}
TURN_END = "\n</turn>\n"
CONTROLS = ("</turn>", "### ")

_HEAD = re.compile(r"### ([A-Za-z]+|=[^:\s]*): ")
_ESCAPED = re.compile(r"\\(\\*(?:" + "|".join(map(re.escape, CONTROLS)) + "))")


class Turn(NamedTuple):
    role: str
    text: str


class Grammar(ValueError):
    """The text is not a sequence of turns."""


def _role_name(role: str) -> str:
    """Known roles by name; any other one percent-encoded after an equals sign."""
    return ROLE_NAMES.get(role) or "=" + quote(role, safe="")


def parse_turns(text: str) -> Iterator[tuple[Turn, int, int]]:
    """Turns of a formatted text with the start and end of each body in it."""
    roles = {name: role for role, name in ROLE_NAMES.items()}
    at = 0
    while at < len(text):
        head = _HEAD.match(text, at)
        if not head:
            raise Grammar(f"no turn starts at {at}")
        name = head.group(1)
        role = unquote(name[1:]) if name.startswith("=") else roles.get(name)
        end = text.find(TURN_END, head.end())
        if role is None or end < 0:
            raise Grammar(f"unknown role or unfinished turn at {at}")
        yield Turn(role, _ESCAPED.sub(r"\1", text[head.end() : end])), head.end(), end
        at = end + len(TURN_END)


def render_turn(turn: Turn) -> str:
    """The turn as text that parses back to exactly this turn."""
    head, body = f"### {_role_name(turn.role)}: ", turn.text
    for control in (*CONTROLS, None):
        rendered = head + body + TURN_END
        try:
            if [t for t, _, _ in parse_turns(rendered)] == [turn]:
                return rendered
        except Grammar:
            pass
        if control:
            body = re.sub(r"(\\*" + re.escape(control) + ")", r"\\\1", body)
    raise AssertionError("a fully escaped turn must parse back")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered turns of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id, turn, formatted, loss_start, loss_end``: a conversation's text is
    its ``formatted`` values in the order of ``turn``, and the loss mask covers the body of
    every assistant turn (positions in ``formatted``, null for other roles). One row per
    input row, repeated rows included; null roles and texts count as empty; other columns
    are ignored. Turns stay separate rows, so no conversation has to fit in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                rendered = render_turn(Turn(role or "", text or ""))
                masked = role == "assistant"
                formatted.append(rendered)
                starts.append(_HEAD.match(rendered).end() if masked else None)
                ends.append(len(rendered) - len(TURN_END) if masked else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation as the parser recovers it from ``format_conversations``.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    ``turns_sha256`` is over role, line end, text, line end of every turn; ``loss_sha256``
    and ``loss_chars`` (code points) over the unescaped text under the loss mask. Rows are
    sorted by turn and streamed, so a task holds one running digest and not a conversation.
    Turns with equal numbers are ordered by content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[tuple] = []
        current, state = None, None

        def close() -> None:
            if state:
                turns, turns_hash, loss, loss_hash, size = state
                done.append((current, turns, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), size))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for conv_id, _, text, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != current:
                    close()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn, start, end in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{turn.role}\n{turn.text}\n".encode())
                    if loss_start is not None and loss_start <= start and end <= loss_end:
                        state[2] += len(turn.text)
                        state[3].update(turn.text.encode())
                state[4] += len(text)
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
