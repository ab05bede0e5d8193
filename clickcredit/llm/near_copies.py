"""Near-copies of texts: an exact Jaccard join on word shingles by parity sketches.

A text is the set of its distinct five-word shingles. Two texts link when their
sets share at least three quarters of their union. Comparing all pairs is out of
the question, so candidates come from *parity sketches*: the shingles are dealt
over parts by their hash, and a part holds the XOR of the hashes dealt to it.
A shingle that only one of two texts has changes one part at most, so the number
of parts that differ is a lower bound of the size of the sets' difference.

* Sets of similar size (a band spans a factor of two) use the same parts; a text
  close to the upper edge also takes those of the next band.
* By the pigeonhole principle some part must agree once there are more parts than
  shingles may differ. Small sets get that many. For larger sets that would take a
  key per three or four shingles, so they get 64 parts of up to six shingles:
  a pair exactly at the threshold then misses every part about once in 70,000
  times, and a closer pair far more rarely.
* Texts that agree in a part form a bucket. Each member is first compared with one
  member only, so a bucket costs its size, not its square. Once the linked texts
  have been joined to components, only buckets whose members are still apart are
  looked at again, in blocks, with wider bit sketches: their Hamming distance is a
  lower bound of the difference too and leaves few pairs.
* Every link is verified on the sets themselves.

Equal sets are one node from the start, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.components import components, joined
from clickcredit.llm.store import saved
from clickcredit.llm.words import Texts, mix, pieces, shingle_sets
from clickcredit.sources.tables import table_path

SHINGLE_WORDS = 5
PERCENT = 75  # links need 100 * intersection >= PERCENT * union
PARTS = 64
PART_SHINGLES = 6
SMALL = 32  # sets up to this size get more parts than shingles may differ
BLOCK = 512
FEW = 16  # buckets up to this size pair all members that are still apart


def _part_keys(hashes: np.ndarray, band: int) -> list[np.ndarray]:
    """Keys of the sketch parts of one set (sorted hashes) in the band of sizes up to 2**band."""
    top = 1 << band
    if top <= SMALL:
        # A link in this band differs in (100 - PERCENT) / (100 + PERCENT) of both sizes at most.
        parts, least, rounds = 2 * top * (100 - PERCENT) // (100 + PERCENT) + 1, 1, 8
    else:
        parts, least = top // PART_SHINGLES, 3
        rounds = -(-PARTS // parts)
    keys, used = [], min(parts, PARTS)
    edges = (np.arange(1, used + 1, dtype=np.float64) * (2.0**64 / parts)).clip(max=2.0**64 - 2048).astype(np.uint64)
    if used == parts:
        edges[-1] = np.uint64(0xFFFFFFFFFFFFFFFF)
    for turn in range(rounds):
        dealt = np.sort(mix(hashes, turn)) if turn else hashes
        ends = np.searchsorted(dealt, edges, "right")
        starts = np.concatenate(([0], ends[:-1]))
        full = np.flatnonzero(ends - starts >= least)
        if len(full):
            # Parts are neighbouring runs of the sorted hashes; the runs between full ones start slices of their own.
            cuts = np.stack([starts[full], ends[full]], axis=1).ravel()
            sums = np.bitwise_xor.reduceat(np.append(dealt, np.uint64(0)), cuts)[::2]
            keys.append(mix(sums ^ (full + (turn * PARTS + band * 4096)).astype(np.uint64), 7))
    return keys


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part keys, and a parity bit sketch with four to eight bits per shingle, of one set."""
    size = len(hashes)
    band = int(size - 1).bit_length()
    keys = _part_keys(hashes, band)
    if 100 * size > PERCENT << band:
        keys += _part_keys(hashes, band + 1)
    bits = max(256, 4 << band)
    odd = np.bincount((mix(hashes, 99) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return (np.concatenate(keys) if keys else np.zeros(0, np.uint64)), np.packbits(odd.astype(np.uint8), bitorder="little")


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values or [np.zeros(0, np.int64)])))


def _node(hashes: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(mix(np.array([hashes.sum() ^ np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sizes, nodes, keys, bits = [], [], [], []
        for hashes in shingle_sets(Texts(batch["text"], lower=True), SHINGLE_WORDS):
            sizes.append(len(hashes))
            nodes.append(_node(hashes) if len(hashes) else None)
            k, b = sketch(hashes) if len(hashes) else (np.zeros(0, np.uint64), np.zeros(0, np.uint8))
            keys.append(k.view(np.int64))
            bits.append(b.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(keys), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "node", "keys", "bits"],
        )


def _set_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sets = [h for h in shingle_sets(Texts(batch["text"], lower=True), SHINGLE_WORDS) if len(h)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_node(h) for h in sets], pa.int64()), _lists([h.view(np.int64) for h in sets])], ["node", "hashes"]
        )


def _differ_most(n, m):
    """The largest difference that two linked sets of these sizes can have."""
    return (n + m) * (100 - PERCENT) // (100 + PERCENT)


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Bit sketches (a row each) as those with fewer bits: equal positions of all slices are XORed."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, size), axis=1)


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both bit sketches, those whose Hamming distance allows a link."""
    for batch in batches:
        a, b = batch["a_bits"].to_pylist(), batch["b_bits"].to_pylist()
        far = np.fromiter((_distance(x, y) for x, y in zip(a, b, strict=True)), np.int64, len(a))
        most = _differ_most(batch["a_n"].to_numpy(), batch["b_n"].to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(far <= most))


def _distance(x: bytes, y: bytes) -> int:
    size = min(len(x), len(y)) // 8
    x, y = (_fold(np.frombuffer(z, np.uint64)[None], size)[0] for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _in_blocks(every: bool):
    """A function for two blocks of a bucket that finds pairs in different components that may link.

    With ``every`` it returns all of them, else for each member and each other
    component the likeliest one only.
    """

    def close(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            size = min(left["bits"].str.len().min(), right["bits"].str.len().min()) // 8
            x, y = (np.stack([_fold(np.frombuffer(b, np.uint64)[None], size)[0] for b in side["bits"]]) for side in (left, right))
            n, m, roots = left["n"].to_numpy(), right["n"].to_numpy(), right["root"].to_numpy()
            nodes = right["node"].to_numpy()
            for i, (node, root) in enumerate(zip(left["node"], left["root"], strict=True)):
                spare = _differ_most(n[i], m) - np.bitwise_count(x[i] ^ y).sum(axis=1, dtype=np.int64)
                near = np.flatnonzero((spare >= 0) & (roots != root))
                if not every and len(near):
                    near = near[np.argsort(-spare[near], kind="stable")]
                    near = near[np.unique(roots[near], return_index=True)[1]]
                found += [sorted((node, other)) for other in nodes[near]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return close


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of candidate pairs ``a, b``, those whose sets reach the threshold."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return both.where(100 * shared >= PERCENT * union).select("a", "b")


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Of candidate pairs ``a, b``, those whose bit sketches allow a link."""
    both = pairs.join(nodes.toDF("a", "a_n", "a_bits"), "a").join(nodes.toDF("b", "b_n", "b_bits"), "b")
    return both.mapInArrow(_close_pairs, "a long, b long")


def _apart_in_blocks(placed: DataFrame, every: bool) -> DataFrame:
    """The same for all members of large buckets, of which two blocks at a time meet."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = placed.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = saved(placed.select("key", "node", "n", "bits", "root", "blocks", "block"), "near_copies")
    left = placed.withColumn("other", F.explode(F.expr("sequence(block, blocks - 1)")))
    right = placed.withColumn("other", F.col("block")).withColumn("block", F.explode(F.expr("sequence(0, other)")))
    met = left.groupBy("key", "block", "other").cogroup(right.groupBy("key", "block", "other"))
    return met.applyInPandas(_in_blocks(every), "a long, b long").distinct()


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included. A NULL or blank text has no shingles and links with nothing.
    Repeated rows are copies of each other. Rows that share a doc_id but not
    their text are compared as texts of their own. A row without doc_id is
    not compared and has no component. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    rows = saved(
        documents.mapInArrow(_sketches, "doc_id long, n_shingles long, node long, keys array<long>, bits binary"),
        "near_copies",
    ).withColumn("node", F.when(F.col("doc_id").isNotNull(), F.col("node")))
    # One row stands for all rows with the same set.
    ids = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    one = rows.join(ids, ["node", "doc_id"], "left_semi")
    keys = one.select(F.explode("keys").alias("key"), "node")
    buckets = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = saved(keys.join(buckets.select("key", "hub"), "key"), "near_copies")

    nodes = one.select("node", F.col("n_shingles").alias("n"), "bits").dropDuplicates(["node"])
    touched = members.select("node").distinct()
    nodes = saved(nodes.join(touched, "node", "left_semi"), "near_copies")

    pairs = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    pairs = saved(_close(pairs, nodes), "near_copies")
    links = _verified(pairs, _sets(documents, one, pairs))
    roots = nodes.select("node").join(components(links, "a", "b"), "node", "left")
    roots = saved(roots.select("node", F.coalesce("root", "node").alias("root")), "near_copies")

    # Buckets whose members are still in several components: small ones pair their members, large ones go by blocks,
    # first with the likeliest partner of each member, then with all that are still apart.
    seen, placed = pairs, None
    for step in ("small", "likely", "all"):
        if placed is None:
            placed = members.select("key", "node").join(roots, "node")
            buckets = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("size"))
            placed = saved(placed.join(buckets.where("x < y and size > 2").select("key", "size"), "key"), "near_copies")
        if step == "small":
            few = placed.where(F.col("size") <= FEW)
            other = few.select("key", F.col("node").alias("b"), F.col("root").alias("b_root"))
            more = few.withColumnRenamed("node", "a").join(other, "key").where("a < b and root <> b_root")
            more = _close(more.select("a", "b").distinct().join(seen, ["a", "b"], "left_anti"), nodes)
        else:
            large = placed.where(F.col("size") > FEW)
            if large.isEmpty():
                break
            more = _apart_in_blocks(large.join(nodes, "node"), step == "all").join(seen, ["a", "b"], "left_anti")
        more = saved(more, "near_copies")
        if more.isEmpty():
            continue
        seen = seen.union(more)
        links = saved(_verified(more, _sets(documents, one, more)), "near_copies")
        if not links.isEmpty():
            roots, placed = joined(roots, links), None

    named = ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("node", "component_id")
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _sets(documents: DataFrame, one: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingle sets of the nodes in ``pairs``, from the text of one document each."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = documents.join(one.join(nodes, "node").select("doc_id"), "doc_id", "left_semi").select("text")
    return texts.mapInArrow(_set_lists, "node long, hashes array<long>").dropDuplicates(["node"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
