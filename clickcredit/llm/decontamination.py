"""Find documents that hold benchmark passages, word for word or reworded.

1. *Latent space.* Benchmark passages become TF-IDF vectors over hashed words,
   with frequencies from the whole corpus. A randomised SVD finds the directions
   that tell them apart; tasks multiply their own passages, Spark adds the parts.
2. *Candidates.* Every stretch of every document is projected into that space, in
   windows a little longer than the passage sought. A window is a candidate if it
   points the same way as a passage (cosine) and carries enough of its weight.
3. *Proof.* The longest common subsequence of the window's and the passage's words
   must hold most of the passage, and most of its last words, where a question's
   answer stands. Inserted, dropped and replaced words don't break a subsequence.
   A few words occur in that way by chance, so short passages must be found unbroken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
DIRECTIONS = 96
BLOCK_WORDS = 16
COSINE, WEIGHT = 0.55, 0.5
PASSAGE_SHARE, ANSWER_SHARE = 0.6, 0.5
SHORT = 12  # passages with fewer words must be found word for word
TELLING = 8  # a passage with fewer words is no reason to drop a document: a term or a name is no leak
COMMON = 0.002  # words that make up a larger share of the corpus tell passages apart badly
_SLICES = 32


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for batch in pieces(batches, "text"):
        texts = Texts(batch["text"], lower=True)
        total += np.bincount(_feature(texts.hashes(*texts.words()[:2])), minlength=FEATURES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], ["feature", "n"])


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse frequency of each hashed word in all documents, zero for common ones."""
    counts = documents.select("text").mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table, n = counts.toArrow(), np.zeros(FEATURES)  # a row per hashed word
    n[table["feature"].to_numpy()] = table["n"].to_numpy()
    share = (n + 1) / (n.sum() + FEATURES)
    return np.where(share > max(COMMON, 4 / FEATURES), 0.0, -np.log(share))


def _vectors(texts: Texts, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and unit-length TF-IDF values of each text; a text of common words only counts them all."""
    starts, ends, first = texts.words()
    found = _feature(texts.hashes(starts, ends))
    for a, b in zip(first[:-1], first[1:], strict=True):
        at, times = np.unique(found[a:b], return_counts=True)
        values = times * (weights[at] if weights[at].any() else np.ones(len(at)))
        yield at, values / max(float(np.linalg.norm(values)), 1e-9)


def _times_gram(passages: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A B for the passages' TF-IDF matrix A: each task adds up its rows, Spark adds up the tasks."""
    width = basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, width), np.float32)
        for batch in pieces(batches, "text"):
            for at, values in _vectors(Texts(batch["text"], lower=True), weights):
                total[at] += np.outer(values, values @ basis[at])
        parts = np.split(total, _SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES)), pa.array([p.tobytes() for p in parts])], ["slice", "part"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.float32) for part in rows["part"])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "part": [total.tobytes()]})

    schema = "slice long, part binary"
    sums = passages.select("text").mapInArrow(multiply, schema).groupBy("slice").applyInPandas(add, schema).collect()
    out = np.zeros((_SLICES, FEATURES // _SLICES, width), np.float32)
    for row in sums:
        out[row["slice"]] = np.frombuffer(row["part"], np.float32).reshape(-1, width)
    return out.reshape(FEATURES, width)


def latent_space(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, a row per feature."""
    start = np.random.default_rng(5).standard_normal((FEATURES, DIRECTIONS + 8)).astype(np.float32)
    basis, _ = np.linalg.qr(_times_gram(passages, weights, start))
    values, turn = np.linalg.eigh(basis.T @ _times_gram(passages, weights, basis))
    strong = np.argsort(-values)[:DIRECTIONS]
    return (basis @ turn[:, strong[values[strong] > 1e-6 * max(values.max(), 1e-9)]]).astype(np.float32)


def common_subsequence(words: list[int], others: list[int]) -> int:
    """Length of the longest common subsequence, all rows of its table in the bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(words)) - 1
    row = full
    for word in others:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(words) - row.bit_count()


class _Passages:
    """Benchmark passages with their words, window lengths and latent vectors."""

    def __init__(self, ids: list[int], column: pa.Array, space: np.ndarray, weights: np.ndarray):
        texts = Texts(column, lower=True)
        starts, ends, first = texts.words()
        hashes = texts.hashes(starts, ends)
        self.ids, self.words = ids, [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
        self.active = np.zeros(FEATURES, bool)
        self.scale = weights.copy()
        for at, values in _vectors(texts, weights):
            self.active[at[values > 0]] = True
            self.scale[at[(values > 0) & (weights[at] == 0)]] = 1.0
        self.project = space * self.scale[:, None].astype(np.float32)
        self.vectors = np.zeros((len(ids), space.shape[1]), np.float32)
        for k, words in enumerate(self.words):
            found = _feature(np.array(words, np.uint64))
            self.vectors[k] = self.project[found[self.active[found]]].sum(axis=0)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.blocks = np.array([-(-len(w) // BLOCK_WORDS) + 1 for w in self.words], np.int64)
        self.blocks[self.norms < 1e-6] = 0


def _search(texts: Texts, passages: _Passages) -> Iterator[tuple[int, int, float]]:
    """Text, passage and share of the passage's words found, for each passage that a text holds."""
    starts, ends, first = texts.words()
    hashes, n_words = texts.hashes(starts, ends), np.diff(first)
    found = _feature(hashes)
    live = np.flatnonzero(passages.active[found])
    if not len(live) or not len(passages.ids):
        return
    # Each text gets blocks of its own, and empty ones after them so that no window reaches into the next text.
    gap = int(passages.blocks.max(initial=1))
    begin = np.concatenate(([0], np.cumsum(-(-n_words // BLOCK_WORDS) + gap)))
    owner = np.repeat(np.arange(len(texts)), n_words)[live]
    block = begin[owner] + (live - first[owner]) // BLOCK_WORDS
    heads = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    sums = np.zeros((begin[-1] + 1, passages.project.shape[1]), np.float64)
    sums[block[heads] + 1] = np.add.reduceat(passages.project[found[live]], heads, axis=0)
    np.cumsum(sums, axis=0, out=sums)
    for size in np.unique(passages.blocks[passages.blocks > 0]):
        group = np.flatnonzero(passages.blocks == size)
        windows = (sums[size:] - sums[:-size]).astype(np.float32)
        length = np.linalg.norm(windows, axis=1)
        full = np.flatnonzero(length > WEIGHT * passages.norms[group].min())
        dots = windows[full] @ passages.vectors[group].T
        norms = passages.norms[group]
        near = (dots >= COSINE * length[full, None] * norms) & (dots >= WEIGHT * norms**2)
        rows, columns = np.nonzero(near)
        text = np.searchsorted(begin, full[rows], "right") - 1
        proven: dict[tuple[int, int], float] = {}
        for at, i, k in zip(full[rows].tolist(), text.tolist(), group[columns].tolist(), strict=True):
            if (i, k) in proven:
                continue
            words = passages.words[k]
            a = first[i] + (at - begin[i]) * BLOCK_WORDS
            window = hashes[a : min(a + size * BLOCK_WORDS, first[i + 1])].tolist()
            if len(words) < SHORT:
                if any(window[j : j + len(words)] == words for j, word in enumerate(window) if word == words[0]):
                    proven[i, k] = 1.0
                continue
            share = common_subsequence(words, window) / len(words)
            answer = words[-max(3, len(words) // 5) :]
            if share >= PASSAGE_SHARE and common_subsequence(answer, window) >= ANSWER_SHARE * len(answer):
                proven[i, k] = share
        yield from ((i, k, share) for (i, k), share in proven.items())


def _sought(documents: DataFrame, benchmark: DataFrame):
    """The benchmark's passages, ready to be searched for, as a broadcast variable."""
    weights = word_weights(documents)
    space = latent_space(benchmark, weights)
    items = benchmark.orderBy("item_id", "text").toArrow()
    return documents.sparkSession.sparkContext.broadcast(
        _Passages(items["item_id"].to_pylist(), items["text"].combine_chunks(), space, weights)
    )


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for each benchmark passage (``item_id``, ``text``) that a document holds.

    ``share`` is the part of the passage's words found in order in one window.
    Passages of fewer than ``SHORT`` words only count where they stand word for word.
    NULL and blank texts hold nothing and are held by nothing. Repeated documents
    and passages are all reported; rows without an id are too, with a NULL one.
    Other columns are ignored.
    """
    documents, benchmark = documents.select("doc_id", "text"), benchmark.select("item_id", "text")
    passages = _sought(documents, benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = list(_search(Texts(batch["text"], lower=True), passages.value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array([i for i, _, _ in found], pa.int64())),
                    pa.array([passages.value.ids[k] for _, k, _ in found], pa.int64()),
                    pa.array([share for _, _, share in found], pa.float64()),
                ],
                ["doc_id", "item_id", "share"],
            )

    return documents.mapInArrow(search, "doc_id long, item_id long, share double")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no passage of ``TELLING`` words or more, with all their columns."""
    passages = _sought(documents.select("text"), benchmark.select("item_id", "text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            clean = np.ones(batch.num_rows, bool)
            for i, k, _ in _search(Texts(batch["text"], lower=True), passages.value):
                clean[i] &= len(passages.value.words[k]) < TELLING
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return leaks(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")))
