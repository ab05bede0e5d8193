"""Counts that tell prose from junk, for all texts of a batch at once."""

from __future__ import annotations

import numpy as np

from clickcredit.llm.words import Texts, grams, mix

SYMBOLS = b"#*$%&|<>"
WINDOW = 5


def _table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(65, 91)))
_DIGIT = _table(b"0123456789")
_PUNCTUATION = _table(b".,;:!?'\"()-")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a character in UTF-8


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring bounds."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(sums[bounds])


def _again(keys: np.ndarray, owner: np.ndarray, first_too: bool) -> np.ndarray:
    """Marks keys that the same owner has more than once: all of them, or all but the first."""
    keys = mix(keys ^ mix(owner.astype(np.uint64), 3))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    if first_too:
        marks[order[:-1][same]] = True
    return marks


def text_stats(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated windows, and more.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` counts words covered by a five-word window that the
    text holds at least twice, its first appearance included.
    """
    data, bounds = texts.data, texts.bounds
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    hashes = texts.hashes(starts, ends)

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    windows = grams(hashes, WINDOW)
    whole = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    repeated = np.flatnonzero(whole)[_again(windows[whole], owner[: len(windows)][whole], True)]
    cover = np.zeros(len(starts) + 1, np.int32)
    cover[repeated] += 1
    np.subtract.at(cover, repeated + WINDOW, 1)
    covered = np.cumsum(cover[:-1]) > 0

    line_starts, line_ends, _ = texts.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_first = np.searchsorted(line_starts, bounds)
    line_owner = np.repeat(np.arange(len(texts)), np.diff(line_first))
    dup_lines = _again(texts.hashes(line_starts, line_ends), line_owner, False)

    return {
        "n_words": n_words,
        "word_chars": _per_text(in_word & _FIRST_BYTE[data], bounds),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": _per_text(dup_lines, line_first),
        "n_repeat_words": _per_text(covered, first),
        "n_lines": np.diff(line_first),
        "n_upper": _per_text(_UPPER[data], bounds),
        "n_digits": _per_text(_DIGIT[data], bounds),
        "n_punctuation": _per_text(_PUNCTUATION[data], bounds),
        "n_repeated_words": _per_text(_again(hashes, owner, False), first),
    }
