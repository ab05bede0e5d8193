"""Document quality learned from labelled examples by an additive model on text counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.additive_model import AdditiveModel, fit
from clickcredit.llm.labelled import labelled_sample
from clickcredit.llm.text_stats import text_stats
from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

TRAINING_MOST = 20_000  # labelled documents that the model is fitted on
ACCEPTED = 0.3
HELD_OUT_FOLDS = 5  # every fifth document by the checksum of its id is kept out of training


def features(texts: Texts) -> np.ndarray:
    """One row of features per text, all zero for an empty one."""
    s = text_stats(texts)
    size, words, lines = np.diff(texts.bounds), s["n_words"], s["n_lines"]
    def per(count: np.ndarray, of: np.ndarray) -> np.ndarray:
        return count / np.maximum(of, 1)

    return np.column_stack(
        [
            np.log1p(words),
            per(s["word_chars"], words),
            per(words, lines),
            per(s["n_symbols"], size),
            per(s["n_upper"], size),
            per(s["n_digits"], size),
            per(s["n_punctuation"], size),
            per(s["n_dup_lines"], lines),
            per(s["n_repeat_words"], words),
            per(s["n_repeated_words"], words),
        ]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        found = features(Texts(batch["text"]))
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(found), pa.list_(pa.float64()))], ["label", "features"])


def held_out(doc_id="doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on at most ``TRAINING_MOST`` labelled documents outside the held-out fold."""
    sample = labelled_sample(labels.where(~held_out()), "quality", TRAINING_MOST).withColumnRenamed("doc_id", "sample_id")
    rows = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("sample_id")).select("text", "label")
    # A label and ten numbers for each document of the bounded sample, in an order that repeats.
    found = rows.mapInArrow(_features, "label int, features array<double>").orderBy("features", "label").limit(TRAINING_MOST).toArrow()
    matrix = np.array(found["features"].to_pylist()) if found.num_rows else features(Texts(pa.array([], pa.string())))
    return fit(matrix, (found["label"].to_numpy() > 0).astype(float))


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``documents`` (``doc_id``, ``text``).

    NULL and empty texts are scored like any other, with all features zero;
    repeated rows score alike. A row without doc_id counts as not held out.
    Without usable labels every document gets 0.5. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    model = train(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = model.scores(features(Texts(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    found = documents.mapInArrow(score, "doc_id long, score double")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`scored` predicts to be good, each by its own text, with all their columns."""
    model = train(documents.select("doc_id", "text"), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(model.scores(features(Texts(batch["text"]))) >= ACCEPTED))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    return scored(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels")))
