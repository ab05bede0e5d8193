"""The prefix tree equals one built from nested loops."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clickcredit.llm.conversation_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows: list[tuple], others: list[int]) -> dict:
    talks = {conv_id: [] for conv_id in others if conv_id is not None}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {conv_id: [turn[1:] for turn in sorted(turns)] for conv_id, turns in talks.items()}
    members, children, below = defaultdict(list), defaultdict(set), defaultdict(lambda: [0, 0])
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += not children[node]
            below[node[:depth]][1] += (len(own) - 1) * words
    found = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(own), len(node)] = (parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest())
    return found


def assert_matches(spark, rows, others=(), **options):
    ids = spark.createDataFrame([(c,) for c in others], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids, **options)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == brute_force(rows, list(others))


def made_up_turns() -> list[tuple]:
    """Made-up chats: shared openings, NULLs, ties, repeated rows, ids of both signs and one very long chat."""
    rng = random.Random(6)
    rows = []
    for conv_id in [*range(-5, 60), *range(2040, 2060), 10**12]:
        for turn in range(rng.randrange(7)):
            text = rng.choice(["hello there", "hello there", " how  are\tyou ", None, "", f"number {rng.randrange(3)}"])
            rows.append((conv_id, None if rng.random() < 0.1 else turn, rng.choice(["user", "user", None]), text, "other"))
    rows += [(7, k, "user", "and so on", None) for k in range(700)]
    rows += [(None, 1, "user", "nobody's", None)]
    return rows + rows[:20]


@pytest.mark.parametrize("options", [{}, {"stretch": 3}])
def test_made_up_chats(spark, options):
    assert_matches(spark, made_up_turns(), [3, 100, 101, None], **options)


def test_one_opening_for_nearly_all(spark):
    rows = [(k, 0, "system", "be kind", None) for k in range(3000)] + [(k, 1, "user", f"{k % 5}", None) for k in range(0, 3000, 7)]
    assert_matches(spark, rows)


def test_no_turns(spark):
    assert_matches(spark, [], [])
    assert_matches(spark, [], [4, 9])
