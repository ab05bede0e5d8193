"""Validated readers for the raw tables.

A table is read with its declared schema. Before any data is touched, the
schema that Spark infers for the table is checked: a declared column that is
missing, or stored with a type that cannot be read as the declared one, fails
the read with :class:`SchemaMismatch`.

Spark infers that schema from one file and reads a column that another file lacks
as NULL. Tables of several files are therefore searched for such files first: the
columns get default values, which Spark returns only where a file lacks the
column. Filtered by these values, complete files are skipped by their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clickcredit.config import FEEDS
from clickcredit.sources.schemas import TABLE_SCHEMAS

# Stored type -> declared type pairs that are read by a lossless cast.
_WIDENINGS = {
    (ByteType(), LongType()),
    (ShortType(), LongType()),
    (IntegerType(), LongType()),
    (DateType(), TimestampNTZType()),
}

# Default values that mark a column as absent from a file: at the edge of each type, so that statistics rule them out.
_ABSENT = {
    StringType(): "'\U0010ffff'",
    ByteType(): "-127Y",
    ShortType(): "-32767S",
    IntegerType(): "-2147483647",
    LongType(): "-9223372036854775807L",
    DateType(): "DATE'0001-01-01'",
    TimestampNTZType(): "TIMESTAMP_NTZ'0001-01-01 00:00:00.000001'",
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with an unreadable type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> list[str]:
    """Columns of ``declared`` that ``found`` lacks or stores with an incompatible type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType and (stored[field.name], field.dataType) not in _WIDENINGS:
            problems.append(
                f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns of ``df`` in order, widening types where allowed."""
    problems = check_schema(df.schema, declared, name)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def check_files(spark: SparkSession, path: str, stored: StructType, declared: StructType, name: str) -> None:
    """Fail if any file of the table lacks a declared column; ``stored`` is the schema inferred for the table."""
    absent = {f.name: _ABSENT[stored[f.name].dataType] for f in declared.fields}
    marked = StructType(
        [StructField(c, stored[c].dataType, True, {"CURRENT_DEFAULT": v, "EXISTS_DEFAULT": v}) for c, v in absent.items()]
    )
    lacking = reduce(or_, [F.col(c) == F.expr(v) for c, v in absent.items()])
    suspects = spark.read.schema(marked).parquet(path).where(lacking).select("_metadata.file_path").distinct()
    # Usually none. A file may also hold such a value itself, so its own schema decides.
    for row in suspects.toLocalIterator():
        problems = check_schema(spark.read.parquet(unquote(row.file_path)).schema, declared, name)
        if problems:
            raise SchemaMismatch(f"{'; '.join(problems)} in {row.file_path}")


def read_table(spark: SparkSession, path: str, declared: StructType, name: str) -> DataFrame:
    """Read one Parquet table, checked against and projected onto its declared schema."""
    raw = spark.read.parquet(path)
    rows = conform(raw, declared, name)
    if len(raw.inputFiles()) > 1:
        check_files(spark, path, raw.schema, declared, name)
    return rows


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "sessions"), TABLE_SCHEMAS["sessions"], "sessions")


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "leads"), TABLE_SCHEMAS["leads"], "leads")


def scan_ad_feeds(spark: SparkSession, data_dir: str, feeds=FEEDS) -> dict[str, DataFrame]:
    """One DataFrame per spend feed, keyed by feed (table) name."""
    return {feed: read_table(spark, table_path(data_dir, feed), TABLE_SCHEMAS[feed], feed) for feed in feeds}


def scan_whole_tables(spark: SparkSession, data_dir: str, feeds=FEEDS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Visits and spend feeds with all their columns, undeclared ones included, after the usual checks."""
    scan_sessions(spark, data_dir)
    scan_ad_feeds(spark, data_dir, feeds)
    return spark.read.parquet(table_path(data_dir, "sessions")), {f: spark.read.parquet(table_path(data_dir, f)) for f in feeds}


@dataclass(frozen=True)
class Tables:
    """The four raw inputs of the attribution reports."""

    sessions: DataFrame
    leads: DataFrame
    feeds: dict[str, DataFrame]

    @property
    def feed_list(self) -> list[DataFrame]:
        return list(self.feeds.values())


def load_tables(spark: SparkSession, data_dir: str, feeds=FEEDS) -> Tables:
    """Read sessions, leads and the spend feeds from ``data_dir``."""
    return Tables(scan_sessions(spark, data_dir), scan_leads(spark, data_dir), scan_ad_feeds(spark, data_dir, feeds))
