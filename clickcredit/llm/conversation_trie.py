"""The prefix tree of conversations: which openings they share, and what training on each only once would save.

A node is a distinct sequence of opening turns; its members are the conversations that
start with it. The tree is read off *vertical bitmaps*. A shard holds a block of
conversations, one bit each, and a stretch of positions. An index maps each (position, turn)
to the bitset of conversations that have this turn there. Starting from the conversations
that enter the stretch alike, the bitset of a node is intersected with the postings of the next
position: every non-empty result is a child, its bit count the number of members, and whoever has no next
turn ends here. Nodes of different shards are the same if their turns are, which a digest of
the whole opening tells, and their counts add up.

An opening that a third of all conversations share is spread over the shards like any
other, and a very long conversation over many stretches. Sums over a subtree need no
walk: every node counts once, in its first member, and what lies below a node is
what its members count from there on.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.store import saved
from clickcredit.llm.words import WORD
from clickcredit.operators.sequences import sorted_rows, with_running_totals

BLOCK_BITS = 10  # conversations in a shard, as a power of two
STRETCH = 256  # positions in a shard

_SHARD_NODES = "node string, parent string, depth long, block long, conv_id long, n_convs long, words long, ends string"


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def _shard_nodes(first: int, after: int, block: int, frame: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one block of conversations at the depths from ``first`` up to, but not including, ``after``.

    The frame also has the turns at ``after``, which only tell who goes on.
    """
    ids = sorted(frame["conv_id"].unique().tolist())
    bit = {conv_id: 1 << k for k, conv_id in enumerate(ids)}
    postings, present, entering, row_of, turn_of = defaultdict(int), defaultdict(int), defaultdict(int), {}, {}
    for conv_id, depth, turn, node, parent, words in zip(
        *(frame[c].tolist() for c in ("conv_id", "depth", "turn", "node", "parent", "words")), strict=True
    ):
        own = bit[conv_id]
        present[depth] |= own
        if depth < after:
            row_of[own, depth] = (node, parent, words)
            turn_of[own, depth] = turn
            postings[depth, turn] |= own
            if depth == first:
                entering[node] |= own
    found, stack = [], [(first, members) for members in entering.values()]
    while stack:
        depth, members = stack.pop()
        smallest = members & -members
        node, parent, words = row_of[smallest, depth]
        on = members & present[depth + 1]
        ends = ",".join(str(ids[k]) for k in _bits(members ^ on))
        found.append((node, parent, depth, block, ids[smallest.bit_length() - 1], members.bit_count(), words, ends))
        while on and depth + 1 < after:
            child = on & postings[depth + 1, turn_of[on & -on, depth + 1]]
            stack.append((depth + 1, child))
            on ^= child
    return pd.DataFrame(found, columns=["node", "parent", "depth", "block", "conv_id", "n_convs", "words", "ends"])


def _end_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's whole list of ends, from pieces of it that follow each other in order."""
    current, digest = None, None
    for frame in frames:
        done = []
        for node, ends in zip(frame["node"], frame["ends"], strict=True):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, 0 included, with digests of the turn, the opening and the opening before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.lit(1).alias("one"),
        F.struct("turn", role.alias("role"), text.alias("text")).alias("at"),
        F.xxhash64(role, text).alias("turn"),
        F.xxhash64(text, F.lit(7), role).alias("turn_2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ids = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    start = ids.withColumns({"one": F.lit(0), "turn": F.lit(0).cast("long"), "turn_2": F.lit(0).cast("long"), "words": F.lit(0).cast("long")})
    both = said.unionByName(start, allowMissingColumns=True)
    rows = sorted_rows(both, "conv_id", [F.col("one").asc(), F.col("at").asc()], ["conv_id", "one", "turn", "turn_2", "words"])
    rows = with_running_totals(rows, "conv_id", {"depth": F.col("one")}).withColumn("depth", F.col("depth").cast("long"))
    # An opening is known by two sums of 64-bit hashes of its turns and their places.
    own = {f"own_{t}": F.when(F.col("one") == 1, F.xxhash64("depth", t)).otherwise(0).cast("decimal(20,0)") for t in ("turn", "turn_2")}
    rows = with_running_totals(rows.withColumns(own), "conv_id", {"sum_1": F.col("own_turn"), "sum_2": F.col("own_turn_2")})
    node = F.concat_ws(" ", "depth", "sum_1", "sum_2")
    parent = F.concat_ws(" ", F.col("depth") - 1, F.col("sum_1") - F.col("own_turn"), F.col("sum_2") - F.col("own_turn_2"))
    return rows.select(
        "conv_id", "depth", "turn", "words", node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), "_part", "_within"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, then role and text, NULLs first; repeated rows are turns of their own. A NULL
    role or text is an empty one. ``conversations`` (``conv_id``) adds conversations without turns, which
    belong to the root only. Rows without conv_id and other columns are ignored. Without
    conversations there is no root.

    Columns: ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``, that of the opening one turn
    shorter, NULL for the root; ``n_convs``, the members; ``n_children``; ``n_leaves``, openings below or at this one that nobody continues;
    ``saved_tokens``, the words that need not be trained on again if every shared turn below or at this one is
    trained on once; ``ends_sha256``, a digest of the ids of members without further turns, ascending, separated by commas.
    """
    rows = saved(_openings(turns, conversations), "conversation_trie")
    own, before = (F.floor(depth / stretch) for depth in (F.col("depth"), F.greatest(F.col("depth") - 1, F.lit(0))))
    shards = rows.select("*", F.shiftright("conv_id", BLOCK_BITS).alias("block"), F.explode(F.array_distinct(F.array(own, before))).alias("part"))

    def shard_nodes(key: tuple[int, int], frame: pd.DataFrame) -> pd.DataFrame:
        return _shard_nodes(int(key[1]) * stretch, (int(key[1]) + 1) * stretch, int(key[0]), frame)

    parts = saved(shards.groupBy("block", "part").applyInPandas(shard_nodes, _SHARD_NODES), "conversation_trie")

    nodes = parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("words").alias("words")
    )
    nodes = saved(nodes, "conversation_trie")
    below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(below, "node", "left").fillna(0, ["n_children"]).join(above, "parent", "left")
    nodes = saved(nodes, "conversation_trie")

    # Each node counts in the row of its smallest member.
    counted = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("again")
    )
    counted = rows.select("conv_id", "depth", "node", "_part", "_within").join(counted, ["conv_id", "depth"], "left")
    totals = with_running_totals(counted, "conv_id", {"n_leaves": F.col("leaf"), "saved_tokens": F.col("again")}, backwards=True)
    totals = totals.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # Blocks are ranges of ids, so a node's lists follow each other by block.
    ends = parts.where("ends <> ''").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    ends = ends.select("node", "ends").mapInPandas(_end_digests, "node string, ends_sha256 string")
    return nodes.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
