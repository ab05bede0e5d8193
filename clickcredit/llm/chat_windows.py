"""Format conversations for training, cut into windows of a token budget.

Running sums of the turns' token counts decide where a conversation is cut, always
between turns. Every window opens with the conversation's system turn and repeats
some of the turns before it as context. Only assistant texts that no earlier window
has trained on are under the loss mask, so each is learned once.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Marks of this kind inside a role or text get a backslash and lose it again
when read, so no text can end its turn or open another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

BUDGET = 1024  # tokens that a window should not exceed
HISTORY = 256  # tokens of earlier turns that it may repeat
CHARS_PER_TOKEN = 4

WINDOWS = "conv_id long, window_no long, text string, repeated long, loss array<struct<start: long, end: long>>"
_START, _END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without any ``<|``: a backslash goes between the two characters, beside those already there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _cost(role: str, text: str) -> int:
    return -(-(len(role) + len(text)) // CHARS_PER_TOKEN) + 4


class _Window:
    """Turns of one window; ``repeated`` of them, at its start, were in an earlier one."""

    def __init__(self, context: list[tuple[str, str]]):
        self.turns, self.repeated = list(context), len(context)
        self.tokens = sum(_cost(*turn) for turn in context)

    def row(self, conv_id, number: int) -> tuple:
        parts, loss, at = [], [], 0
        for k, (role, text) in enumerate(self.turns):
            head, body = f"{_START}{_role(role)}\n", escape(text)
            if role == "assistant" and k >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}{_END}\n")
            at += len(parts[-1])
        return conv_id, number, "".join(parts), self.repeated, loss


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows of conversations whose turns follow each other in order; holds one window at a time."""
    current, number, system, window, rows, size = object(), 0, [], None, [], 0
    for frame in frames:
        for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"], strict=True):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            turn = ("" if role is None else role, "" if text is None else text)
            if conv_id != current or window is None:
                if window is not None:
                    rows.append(window.row(current, number))
                current, number, window = conv_id, 0, _Window([])
                system = [turn] if turn[0] == "system" else []
            elif window.tokens + _cost(*turn) > BUDGET and len(window.turns) > window.repeated:
                rows.append(window.row(current, number))
                # History fills only what the system turn and the next turn leave of the budget.
                history, left = [], min(HISTORY, BUDGET - sum(_cost(*x) for x in (*system, turn)))
                for old in reversed(window.turns[len(system) :]):
                    left -= _cost(*old)
                    if left < 0:
                        break
                    history.insert(0, old)
                number, window = number + 1, _Window(system + history)
            window.turns.append(turn)
            window.tokens += _cost(*turn)
            size += len(turn[1])
            if size > 1 << 20:
                yield _frame(rows)
                rows, size = [], 0
    if window is not None:
        rows.append(window.row(current, number))
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "window_no", "text", "repeated", "loss"])
    return frame.astype({"conv_id": "Int64"})


def formatted(conversations: DataFrame) -> DataFrame:
    """Training windows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per window: its text, how many of its turns repeat earlier ones, and
    the character spans under the loss mask. Turns go by ``turn``, then role and
    text, NULLs first; repeated rows are turns of their own. A NULL text or role is
    an empty one. Rows without conv_id form one conversation. A turn that
    doesn't fit the budget beside the system turn has a window with that turn only. Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInPandas(_windows, WINDOWS)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    return [(_read_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state, rows = object(), None, []

    def close() -> None:
        if state is not None:
            n, turns, chars, loss, total = state
            rows.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), total))

    for frame in frames:
        for conv_id, text, repeated, spans in zip(frame["conv_id"], frame["text"], frame["repeated"], frame["loss"], strict=True):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if conv_id != current or state is None:
                close()
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, body in read_turns(text)[repeated:]:
                state[0] += 1
                state[1].update(f"{role}\n{body}\n".encode())
            for span in spans:
                learned = unescape(text[span["start"] : span["end"]])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(text)
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        rows = []
    close()
    yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Turns and learned texts are counted and hashed once each, in order.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window_no")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInPandas(_digests, schema)
