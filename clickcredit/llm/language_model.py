"""Text likelihood under a byte-level context-tree model, beside a plain word-count baseline.

Both learn from every document outside the held-out fold. Executors count byte
runs and words of their own documents; only the merged counts travel further.

The tree stays in tables, so it may be of any size. Its branches are built where
their byte runs are. The chances of the most common runs are sent to the executors;
all others are joined with the texts' distinct runs, some thousand texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.context_tree import ContextTree, branch_logs, build
from clickcredit.llm.store import saved
from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

DEPTH = 5  # bytes of context at most
FOLDS, HELD_OUT_FOLD = 7, 2
BRANCH = 3  # nearest context bytes that the runs of a branch share; the tree above is small and sent to the executors
BRANCH_RUNS = 1 << 17  # byte runs whose branches a task builds at a time
COMMON_RUNS = 500_000  # byte runs at most whose chances are sent; the others are joined
PART_BITS = 14  # 16,384 neighbouring texts form a part, whose distinct runs are looked up together
PIECE = 1 << 20  # bytes of text that a task works on at a time
WORDS_MOST = 5_000_000  # a larger vocabulary is joined instead of sent


def _byte_runs(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of each text and at its end mark, and where each text's runs begin.

    A zero byte marks the end; ``depth`` of them precede every text.
    """
    size = np.diff(texts.bounds)
    data = np.zeros(len(texts.data) + depth * (len(texts) + 1), np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(depth * np.arange(1, len(texts) + 1), size)] = texts.data
    runs = np.zeros(len(data) - depth, np.uint64)
    for k in range(depth + 1):
        runs = runs << np.uint64(8) | data[k : len(data) - depth + k]
    # Each text's bytes and its first zero are predicted; the other zeros are context only.
    begin = texts.bounds[:-1] + depth * np.arange(len(texts))
    marks = np.zeros(len(runs) + 1, np.int8)
    np.add.at(marks, begin, 1)
    np.subtract.at(marks, begin + size + 1, 1)
    return runs[np.cumsum(marks[:-1]) > 0], np.concatenate(([0], np.cumsum(size + 1)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return [(keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64))]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each part's byte runs (kind 0) and of words (kind 1), the end of a text being word 0.

    Runs of texts that are not learned from are listed too, with no count.
    """
    part, runs, words = None, [], []
    for number, rows in _by_part(batches):
        if number != part:
            yield from _count_rows(part, 0, runs)
            part, runs = number, []
        for piece in pieces(iter([rows]), "text", PIECE):
            for learned in (True, False):
                texts = Texts(piece.filter(pc.equal(piece["learned"], learned))["text"], lower=True)
                if not len(texts):
                    continue
                keys, counts = np.unique(_byte_runs(texts, DEPTH)[0], return_counts=True)
                runs.append((keys, counts * learned))
                if learned:
                    words.append(np.unique(_words_and_ends(texts)[0], return_counts=True))
            runs, words = (_merged(x) if len(x) > 8 else x for x in (runs, words))
    yield from _count_rows(part, 0, runs)
    yield from _count_rows(None, 1, words)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Neighbouring rows of the same part, without copying them."""
    for batch in batches:
        parts = batch["part"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for a, b in zip(starts, starts[1:], strict=False):
            if a < b:
                yield int(parts[a]), batch.slice(a, b - a)


def _count_rows(part: int | None, kind: int, found: list) -> Iterator[pa.RecordBatch]:
    for keys, counts in _merged(found) if found else []:
        for at in range(0, len(keys), 1 << 16):
            some = slice(at, at + (1 << 16))
            n = len(keys[some])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int64()), pa.array(np.full(n, kind, np.int32)), pa.array(keys[some].view(np.int64)), pa.array(counts[some])],
                ["part", "kind", "key", "n"],
            )


def _arrays(rows: DataFrame, kind: str = "long") -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values ``n``; a float keeps seven digits of a count."""
    table = rows.select("key", F.col("n").cast(kind).alias("n")).toArrow()
    keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    del table  # a large vocabulary should not be held twice
    order = np.argsort(keys)
    return keys[order], counts[order]


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts of some whole branches at a time, from rows in the order of their branches."""
    held, size = [], 0
    for batch in batches:
        held.append((batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()))
        size += batch.num_rows
        if size >= BRANCH_RUNS:
            keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            branch = keys >> np.uint64(8) & np.uint64((1 << (8 * BRANCH)) - 1)
            cut = int(np.searchsorted(branch, branch[-1]))
            if cut:
                yield keys[:cut], counts[:cut]
            held, size = [(keys[cut:], counts[cut:])], len(keys) - cut
    if size:
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        yield keys, counts


def _branch_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _branches(batches):
        nodes, logs = branch_logs(keys, counts, BRANCH, DEPTH)
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(logs)], ["key", "n"])


def run_chances(counts: DataFrame) -> DataFrame:
    """``key, n, log``: the log10 chance of the last byte of each run in ``counts`` (``key``, ``n``) under the tree of all of them."""
    branch = F.shiftrightunsigned("key", 8).bitwiseAND((1 << (8 * BRANCH)) - 1)
    rows = counts.select("key", "n", branch.alias("branch"))
    learned = rows.where("n > 0")
    near = F.col("key").bitwiseAND((1 << (8 * BRANCH)) - 1).alias("key")
    below = learned.repartition("branch").sortWithinPartitions("branch").select("key", "n").mapInArrow(_branch_logs, "key long, n double")
    _, further = _arrays(below.groupBy("key").agg(F.sum("n").alias("n")), "double")
    upper = build(*_arrays(learned.groupBy(near).agg(F.sum("n").alias("n"))), BRANCH - 1, further=further)
    sent = counts.sparkSession.sparkContext.broadcast(upper)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _branches(batches):
            tree: ContextTree = build(keys[n > 0], n[n > 0], DEPTH, upper=sent.value)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(tree.log10(keys))], ["key", "n", "log"])

    return rows.repartition("branch").sortWithinPartitions("branch").select("key", "n").mapInArrow(chances, "key long, n long, log double")


def _common(chances: DataFrame) -> DataFrame:
    """The most frequent runs, ``COMMON_RUNS`` at most."""
    level = F.floor(4 * F.log2("n"))
    least, total = 0, 0
    for row in chances.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON_RUNS:
            least = row.level + 1
            break
    return chances.where((F.col("n") > 0) & (level >= least))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and their chances, with those of one part packed into few rows."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        part, keys, logs = (np.concatenate([batch[name].to_numpy() for batch in held]) for name in ("part", "key", "log"))
        order = np.argsort(part, kind="stable")
        numbers, first = np.unique(part[order], return_index=True)
        packed = [[x.tobytes() for x in np.split(values[order], first[1:])] for values in (keys, logs)]
        return pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(x, pa.binary()) for x in packed)], ["part", "keys", "logs"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= 1 << 19:
            yield rows()
            held, size = [], 0
    if size:
        yield rows()


def held_out(doc_id="doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def likelihoods(documents: DataFrame) -> DataFrame:
    """Log10 likelihoods of each row of ``documents`` (``doc_id``, ``text``), whole and lower-cased (A-Z).

    ``base_score`` sums log10((c+1)/(N+V+1)) over a text's words and its end,
    where the training texts hold c of them, N in all and V different ones.
    ``score`` is that of the context tree, over all bytes and the end. A NULL text
    is an empty one, which has an end only. Repeated rows score alike; a row
    without doc_id is learned from. With nothing to learn from every decision is
    even. Other columns are ignored.
    """
    part = F.shiftright(F.monotonically_increasing_id(), PART_BITS).alias("part")
    texts = saved(documents.select(part, "doc_id", "text"), "language_model")
    found = texts.select("part", "text", (~held_out()).alias("learned")).mapInArrow(_counted, "part long, kind int, key long, n long")
    found = saved(found, "language_model")
    counts = saved(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), "language_model")
    spark = documents.sparkSession
    words = counts.where("kind = 1").select("key", "n")
    size, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = spark.sparkContext.broadcast(_arrays(words, "float") if size <= WORDS_MOST else None)
    below = float(np.log10(total + size + 1))
    chances = saved(run_chances(counts.where("kind = 0").select("key", "n")), "language_model")
    common = _common(chances)
    sent = spark.sparkContext.broadcast(_arrays(common.select("key", F.col("log").alias("n")), "double"))
    rare = found.where("kind = 0").select("part", "key").join(F.broadcast(common.select("key")), "key", "left_anti")
    runs = rare.join(chances, "key").select("part", "key", "log")
    runs = runs.mapInArrow(_packed, "part long, keys binary, logs binary")
    # Each part's runs come right before its texts.
    rows = runs.unionByName(texts, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("keys").isNull())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tree_keys, tree_logs in _with_runs(batches, sent.value):
            texts = Texts(batch["text"], lower=True)
            runs, first = _byte_runs(texts, DEPTH)
            logs = np.concatenate(([0.0], np.cumsum(tree_logs[np.searchsorted(tree_keys, runs)])))
            keys, bounds = _words_and_ends(texts)
            columns = [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(np.diff(logs[first]))]
            if known.value is not None:
                seen = _lookup(*known.value, keys)
                sums = np.concatenate(([0.0], np.cumsum(np.log10(seen.astype(float) + 1))))
                hits = np.concatenate(([0], np.cumsum(seen > 0)))
                columns += [pa.array(np.diff(hits[bounds])), pa.array(np.diff(sums[bounds]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "score", "n_known", "logs"])
            else:
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "n_tokens", "score", "keys"])

    schema = "doc_id long, n_tokens long, score double"
    if size <= WORDS_MOST:
        found = rows.mapInArrow(score, f"{schema}, n_known long, logs double")
    else:
        found = _joined(rows.mapInArrow(score, f"{schema}, keys array<long>"), words)
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * below).alias("base_score"),
        "score",
    )


def _with_runs(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of text with the common runs and those of their part, sorted, and the runs' chances."""
    part, fresh, keys, logs = None, [], *common
    for number, rows in _by_part(batches):
        if number != part:
            part, fresh = number, [common]
        packed = rows.slice(0, rows.num_rows - rows["keys"].null_count)
        for k, v in zip(packed["keys"], packed["logs"], strict=True):
            fresh.append((np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(v.as_buffer(), np.float64)))
        if packed.num_rows == rows.num_rows:
            continue
        if fresh:
            keys = logs = None  # those of the part before are not needed any more
            keys, logs = (np.concatenate(x) for x in zip(*fresh, strict=True))
            order, fresh = np.argsort(keys, kind="stable"), []
            keys, logs = keys[order], logs[order]
            del order
        for piece in pieces(iter([rows.slice(packed.num_rows).select(["doc_id", "text"])]), "text", PIECE):
            yield piece, keys, logs


def _words_and_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a zero after each text's last, and the bounds of the texts in them."""
    starts, ends, first = texts.words()
    bounds = first + np.arange(len(first))
    keys = np.zeros(bounds[-1], np.uint64)
    keys[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))] = texts.hashes(starts, ends)
    return keys, bounds


def _lookup(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    once, where = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, once), len(keys) - 1)
    return np.where(keys[at] == once, counts[at], 0)[where]


def _joined(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``n_known`` and ``logs`` for a vocabulary too large to send: a text's words are joined with their counts."""
    texts = saved(texts.withColumn("row", F.monotonically_increasing_id()), "language_model")
    tokens = texts.select("row", F.explode("keys").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
    sums = tokens.join(words, "key").groupBy("row").agg(
        F.sum("times").alias("n_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")
    )
    return texts.drop("keys").join(sums, "row", "left").fillna({"n_known": 0, "logs": 0.0})


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods of the whole ``documents`` table."""
    return likelihoods(spark.read.parquet(table_path(data_dir, "documents")))
