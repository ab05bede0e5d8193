"""Quality rules: plain counts, then closeness to trusted text.

Texts that are too short or mostly repeat themselves fail outright. The others
are judged by a log-likelihood ratio: how much likelier are the text's hashed
character n-grams under trusted documents than under the whole corpus, per
n-gram? Markup remains, symbol noise and shouting consist of n-grams that the
corpus has and trusted text lacks, so their ratio is well below zero, while that
of ordinary prose stays near zero whatever its topic. One fixed threshold decides
for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.text_stats import text_stats
from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

GRAM_BYTES = 4
BUCKETS = 1 << 14
LEAST_RATIO = -0.4  # natural log per n-gram
_MULTIPLIER = np.uint32(0x9E3779B1)


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-gram that starts at each byte, and which of them lie within one text."""
    data = texts.data.astype(np.uint32)
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    packed = data[3:] << 24 | data[2:-1] << 16 | data[1:-2] << 8 | data[:-3]
    inside = np.ones(len(packed), bool)
    for back in range(1, GRAM_BYTES):
        cut = texts.bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return ((packed * _MULTIPLIER) >> np.uint32(18)).astype(np.int64), inside


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in pieces(batches, "text"):
        found, inside = _buckets(Texts(batch["text"]))
        total += np.bincount(found[inside], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in ``texts`` (``text``). One row per bucket reaches the driver."""
    found = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gram_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in trusted documents to its share in all documents.

    Without trusted documents every ratio is zero, so only the plain counts decide.
    """
    # Ids are hashed within their partition, so texts are shuffled once at any size, but never sorted.
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").hint("shuffle_hash")
    corpus, target = gram_counts(documents), gram_counts(documents.select("doc_id", "text").join(trusted, "doc_id", "left_semi"))
    if not target.any():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((corpus + 1) / (corpus.sum() + BUCKETS))


def _verdicts(texts: Texts, ratios: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its counts, whether these fail, the mean log ratio, and the number of n-grams behind it."""
    stats = text_stats(texts)
    found, inside = _buckets(texts)
    sums = np.concatenate(([0.0], np.cumsum(np.where(inside, ratios[found], 0.0))))
    at = np.minimum(texts.bounds, len(found))
    grams = np.diff(texts.bounds) - GRAM_BYTES + 1
    words, repeated = stats["n_words"], stats["n_repeat_words"]
    failed = (words < 10) | (100 * repeated > 20 * words)
    return stats, failed, np.diff(sums[at]) / np.maximum(grams, 1), grams


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``) its counts and whether to keep it.

    ``base_failed`` marks texts with under ten words or with over a fifth of
    their words in repeated five-word windows, so NULL and blank texts fail.
    ``ratio`` is the mean log ratio per n-gram, NULL for texts under four bytes.
    Repeated rows are judged alike; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    ratios = gram_ratios(documents, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            stats, failed, ratio, grams = _verdicts(Texts(batch["text"]), ratios)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *(pa.array(stats[name]) for name in COUNTS),
                    pa.array(failed),
                    pa.array(~failed & (ratio >= LEAST_RATIO)),
                    pa.array(ratio, mask=grams < 1),
                ],
                ["doc_id", *COUNTS, "base_failed", "kept", "ratio"],
            )

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return documents.mapInArrow(judge, f"doc_id long, {counts}, base_failed boolean, kept boolean, ratio double")


def passing(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`judged` keeps, each judged by its own text, with all their columns."""
    ratios = gram_ratios(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, failed, ratio, _ = _verdicts(Texts(batch["text"]), ratios)
            yield batch.filter(pa.array(~failed & (ratio >= LEAST_RATIO)))

    return documents.mapInArrow(keep, documents.schema)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document of the ``documents`` table."""
    return judged(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels")))
