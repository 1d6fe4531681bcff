"""Chat training texts rebuilt from an event log.

A log row is ``conv_id, seq, kind, turn, role, text``.  In order of ``seq``:

* ``message`` opens a new message,
* ``delta`` appends its text to the latest message of that ``turn``,
* ``edit`` replaces that message's text,
* ``regenerate`` removes that message and all after it, and opens a new one.

Every conversation becomes one text with marked turns.  Marks inside messages
are escaped, so ``read_chat`` gives the messages back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"
_MARKS = re.compile(r"([\\#:<])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.)*+)</turn>\n", re.DOTALL)


def fold_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of ``(kind, turn, role, text)`` events in order.

    A ``delta`` or ``edit`` for a turn not seen yet opens it.
    """
    messages: list[list] = []
    for kind, turn, role, text in events:
        at = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None) if kind != "message" else None
        if kind == "regenerate" and at is not None:
            del messages[at:]
        if at is None or kind == "regenerate":
            messages.append([turn, role, [text]])
        elif kind == "delta":
            messages[at][2].append(text)
        else:
            messages[at][2] = [text]
    return [(role, "".join(parts)) for _, role, parts in messages]


def render_chat(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted text and the ``start, end`` spans that a model learns to write."""
    parts, learned, length = [], [], 0
    for role, text in messages:
        head = OPEN + _MARKS.sub(r"\\\1", role) + MIDDLE
        body = _MARKS.sub(r"\\\1", text)
        if role == LEARNED_ROLE:
            learned.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body, CLOSE]
        length += len(head) + len(body) + len(CLOSE)
    return "".join(parts), learned


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages of a formatted text."""
    return [(unescape(role), unescape(text[:-1])) for role, text in _TURN.findall(formatted)]


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted log rows to one row per conversation, holding one conversation at a time."""

    def rows():
        for batch in batches:
            yield from zip(*(batch[c].to_list() for c in ("conv_id", "kind", "turn", "role", "text")))

    done = []
    for conv_id, events in groupby(rows(), key=lambda r: r[0]):
        messages = fold_events(e[1:] for e in events)
        done.append((conv_id, len(messages), *render_chat(messages)))
        if len(done) == 500:
            yield pd.DataFrame(done, columns=["conv_id", "n_turns", "formatted", "learned"])
            done = []
    yield pd.DataFrame(done, columns=["conv_id", "n_turns", "formatted", "learned"])


def format_chats(log: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, learned`` for every conversation of an event log.

    Null roles and texts count as empty, a null ``kind`` as ``message``.  Events
    with equal ``seq`` are taken by turn, role and text; repeated events count
    each.  Rows without a ``conv_id`` are left out, other columns ignored.
    """
    text = lambda c, default="": F.coalesce(F.col(c), F.lit(default)).alias(c)
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn")
    events = log.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "seq", text("kind", "message"), turn, text("role"), text("text")
    )
    ordered = events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "turn", "role", "text")
    return ordered.mapInPandas(
        _format, "conv_id long, n_turns long, formatted string, learned array<struct<start: long, end: long>>"
    )


def message_log(conversations: DataFrame) -> DataFrame:
    """The event log of finished conversations: each row of ``conv_id, turn, role, text`` is one message."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
