"""From raw documents to a training mix: filter, deduplicate, decontaminate, weigh sources.

Each stage is a function of (spark, docs, data_dir) over documents that the stage
before kept. :func:`run` stores every stage's result in the cluster's shared folder
before the next one reads it.

Every row is a document of its own, whatever its ``doc_id``: rows without one are filtered
like any other, and of repeated rows one stays. The first, second and fourth stage judge each row by
its text where it lies, without a join. The other two number the rows first. NULL and blank texts
fail the quality rules. Columns beyond ``doc_id``, ``text`` and ``source`` pass through; an empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.decontamination import without_leaks
from clickcredit.llm.mixing import mixed
from clickcredit.llm.near_copies import near_copies
from clickcredit.llm.quality_classifier import accepted
from clickcredit.llm.quality_rules import passing
from clickcredit.llm.store import saved
from clickcredit.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a number, ``row``, that stays the same however often it is read."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "corpus_pipeline/rows")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted(docs, _table(spark, data_dir, "labels"))


def within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing(docs, _table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first, of each group of near-copies."""
    rows = _numbered(docs)
    groups = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, _table(spark, data_dir, "benchmark"))


def weighed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents with ``copies``, how often each is taken, and the sizes behind it."""
    rows = _numbered(docs)
    found = mixed(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")).where("taken > 0")
    found = found.select(
        F.col("doc_id").alias("row"), "size", "source_size", "target", "taken", (F.col("taken") / F.col("size")).cast("long").alias("copies")
    )
    return rows.join(found, "row").select("doc.*", "size", "source_size", "target", "taken", "copies")


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near-copies", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", weighed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus_pipeline/" + name.replace(" ", "_"))
    return docs
