r"""Rebuild conversations from their event logs and format them for training.

A chat service logs events, not messages: a message is opened, its text arrives in
pieces, may be edited later or thrown away and generated anew. The log is
partitioned by conversation and message and sorted, and one pass folds each
message's events into its final text. Messages are formatted as they come out, one
row each, so a very long conversation is spread over many tasks. The text of a
conversation is that of its messages in order; its turn marks alone tell where a
turn ends.

Each message is written as::

    <turn assistant>
    text
    </turn>

A text may itself contain ``<turn`` or ``</turn``. A backslash is put before such a
string, in addition to any that are there, and is taken away again on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from learnlake.llm.common import with_python

CONTROL = re.compile(r"(\\*</?turn)")
ESCAPED = re.compile(r"\\(\\*</?turn)")
# A text can't hold the end mark, as it is escaped there.
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", re.DOTALL)
EVENT_COLUMNS = ("conversation", "sequence", "action", "message", "role", "text")
# What a reader of one formatted conversation finds in it.
DIGEST_SCHEMA = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Mark strings that would read as turn marks."""
    return CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str | None, text: str, learnt_role: str) -> tuple[str, int, int]:
    """A formatted message and the span in it (code points) that the model learns to write."""
    head = f"<turn {quote(role or '')}>\n"
    body = escape(text)
    start = len(head)
    return f"{head}{body}\n</turn>\n", start, start + len(body) if role == learnt_role else start


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, body = TURN.fullmatch(formatted).groups()
    return unquote(role), unescape(body)


def split_turns(formatted: str) -> tuple[list[tuple[str, str]], str]:
    """Roles and texts of the complete turns at the start of a formatted text, and what follows them."""
    turns, at = [], 0
    while turn := TURN.match(formatted, at):
        turns.append((unquote(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns, formatted[at:]


def format_events(events: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """Formatted final messages of an event log.

    ``events`` has the columns of ``EVENT_COLUMNS``. ``message`` is the sequence number
    of the event that opened the message and so gives the messages' order. Actions:
    ``open`` sets the role and the first text, ``delta`` adds text, ``edit`` replaces
    the text, ``regenerate`` clears it for a new version. Null texts are empty; a null
    or unknown action counts as ``delta``; a message that was never opened has no role.
    Events without a conversation or message number form one of their own. Repeated
    events are applied as often as they occur.

    Returns ``conversation``, ``message``, ``formatted`` and the span of learnt text,
    ``loss_start`` to ``loss_end`` (empty except in messages of ``learnt_role``).
    """
    kind = events.schema["conversation"].dataType.simpleString()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role, parts, done = None, None, [], []

        def close() -> None:
            if current is not None:
                done.append((*current, *format_turn(role, "".join(parts), learnt_role)))

        def flush() -> pa.RecordBatch:
            values = list(zip(*done)) or [()] * 5
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        names, types = ["conversation", "message", "formatted", "loss_start", "loss_end"], None
        for batch in batches:
            types = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            for conversation, _, action, message, new_role, text in zip(*(batch.column(c).to_pylist() for c in EVENT_COLUMNS)):
                if current != (conversation, message):
                    close()
                    current, role, parts = (conversation, message), None, []
                if action in ("open", "edit", "regenerate"):
                    parts = []
                if action == "open":
                    role = new_role
                if action != "regenerate":
                    parts.append(text or "")
            yield flush()
        if types:
            close()
            yield flush()

    rows = with_python(events).select(*EVENT_COLUMNS)
    return rows.repartition("conversation", "message").sortWithinPartitions("conversation", "message", "sequence").mapInArrow(
        fold, f"conversation {kind}, message long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, made from the formatted text alone.

    The messages' texts are joined and split again at the turn marks, whatever rows they
    came in; text after the last complete turn raises an error. ``turns_sha256`` covers
    role, line feed, text and line feed of each turn, ``loss_sha256`` and ``loss_chars``
    the unescaped text that the model learns.
    """
    kind = formatted.schema["conversation"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", *re.findall(r"(\w+) (?:long|string)", DIGEST_SCHEMA)]
        key, started, types, done, rest = None, False, None, [], ""
        turns = chars = loss_chars = 0
        all_text = loss_text = None

        def close() -> None:
            if rest:
                raise ValueError(f"conversation {key} ends within a turn")
            if started:
                done.append((key, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            values = list(zip(*done)) or [()] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        for batch in batches:
            types = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conversation, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conversation != key:
                    close()
                    key, started, turns, chars, loss_chars = conversation, True, 0, 0, 0
                    all_text, loss_text = hashlib.sha256(), hashlib.sha256()
                complete, rest = split_turns(rest + text)
                for role, said in complete:
                    all_text.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learnt = unescape(text[start:end])
                loss_text.update(learnt.encode("utf-8", "surrogatepass"))
                turns, chars, loss_chars = turns + len(complete), chars + len(text), loss_chars + len(learnt)
            yield flush()
        if types:
            close()
            yield flush()

    return with_python(formatted).repartition("conversation").sortWithinPartitions("conversation", "message").mapInArrow(
        digest, f"conversation {kind}, {DIGEST_SCHEMA}")
