"""Chat formatting: conversations as single training texts with a loss mask.

A turn is written as ``<s>``, its role, a line break, its text and ``</s>``.
Whatever looks like a control string inside a role or text gets a backslash
after its first character, so a text can never open or close a turn, and
reading back removes it again.

The texts are assembled column-wise: segment lengths give cumulative offsets,
the offsets give the position of every byte, and markers, roles and texts are
scattered into one preallocated buffer that becomes an Arrow column.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = b"<s>", b"</s>"
# Control strings of common chat templates, without their first character.
CONTROLS = r"(/?s>|/?INST\]|</?SYS>>|\|[a-z_]+\|>)"
ESCAPED = r"([<\[])(\\*)" + CONTROLS
ROLE_BREAK = "\n"

FORMATTED = "text string, loss array<struct<start:long,end:long>>, n_turns long"


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, ESCAPED, r"\1\\\2\3")


def _escape_role(column: pa.Array) -> pa.Array:
    """Roles end at the line break, so theirs are written as ``\\n``."""
    return _escape(pc.replace_substring(pc.replace_substring(column, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))


def _unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROLS, r"\1\2\3", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its offsets into them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy segment i of ``data`` to ``out[at[i]:]``."""
    out[np.arange(len(data)) + np.repeat(at - offsets[:-1], np.diff(offsets))] = data


def assemble(roles: pa.Array, texts: pa.Array, first_turn: np.ndarray, learned: str) -> pa.StructArray:
    """Conversations from their turns; conversation i owns the turns from
    ``first_turn[i]`` up to ``first_turn[i + 1]``.

    The loss spans cover the texts of ``learned`` turns, in code points of the
    formatted text."""
    role, role_at = _bytes(_escape_role(roles))
    text, text_at = _bytes(_escape(texts))
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    size = len(OPEN) + role_size + len(ROLE_BREAK) + text_size + len(CLOSE)
    start = np.concatenate([[0], np.cumsum(size)])
    text_start = start[:-1] + len(OPEN) + role_size + len(ROLE_BREAK)
    out = np.empty(start[-1], np.uint8)
    for mark, at in ((OPEN, start[:-1]), (ROLE_BREAK.encode(), text_start - 1), (CLOSE, start[1:] - len(CLOSE))):
        for i, byte in enumerate(mark):
            out[at + i] = byte
    _scatter(out, start[:-1] + len(OPEN), role, role_at)
    _scatter(out, text_start, text, text_at)

    bounds = start[first_turn]
    points = np.concatenate([[0], np.cumsum(out & 0xC0 != 0x80)])  # code points before each byte
    own = np.repeat(points[bounds[:-1]], np.diff(first_turn))
    span = [pa.array(points[at] - own) for at in (text_start, text_start + text_size)]
    spans = pa.StructArray.from_arrays(span, ["start", "end"])
    is_learned = pc.fill_null(pc.equal(roles, learned), False).to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(is_learned)])[first_turn]
    loss = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), spans.filter(pa.array(is_learned)))
    whole = pa.LargeStringArray.from_buffers(len(first_turn) - 1, pa.py_buffer(bounds), pa.py_buffer(out))
    return pa.StructArray.from_arrays([whole.cast(pa.string()), loss, pa.array(np.diff(first_turn))], ["text", "loss", "n_turns"])


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the formatted ``text``, its ``loss`` spans and
    ``n_turns``, from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, null first, and by role and text where
    turns share a number; repeated rows stay.  Null roles and texts are empty.
    Rows without ``conv_id`` form one conversation.  A conversation is one
    value of the result, so its turns meet in one task by nature."""
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.arrow_udf(FORMATTED)
    def formatted(conversations: pa.Array) -> pa.Array:
        rows = conversations.flatten()
        sizes = conversations.value_lengths().to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return assemble(rows.field("role"), rows.field("text"), first, learned)

    return whole.select("conv_id", formatted("turns").alias("chat")).select("conv_id", "chat.*")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = text.split(CLOSE.decode())[:-1]
    parts = (t.removeprefix(OPEN.decode()).partition(ROLE_BREAK) for t in turns)
    return [(_unescape_role(role), _unescape(said)) for role, _, said in parts]


def learned_text(text: str, loss: list) -> str:
    """All text under the loss mask, as it was before formatting."""
    return "".join(_unescape(text[s["start"] : s["end"]]) for s in loss)
