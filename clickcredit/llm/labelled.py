"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, column: str, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents, the same ones in every run.

    Documents are taken in the order of a hash of their id, so the sample is
    spread evenly. Rows without id or label are left out; of several labels for
    one document the highest counts. The bound makes the result safe to broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
