"""Sinks: CSV exports for BI tools and Parquet tables for the reports to share.

Every writer overwrites its target as a whole, so a job stopped half-way and
run again leaves exactly one copy of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Timestamps keep all six fractional digits so an export reads back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_DATE_FORMAT = "yyyy-MM-dd"


# Marks a quoted empty field while reading, so that it can be told apart from NULL
# (an unquoted empty field); three control characters that no exported text equals.
_EMPTY_MARK = "\u0001\u0002\u0003"


def _csv_options() -> dict:
    # NULL is an unquoted empty field; an empty string is a quoted empty field ("").
    return {
        "header": "true",
        "encoding": "UTF-8",
        "nullValue": "",
        "quoteAll": "false",
        "escapeQuotes": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "dateFormat": CSV_DATE_FORMAT,
    }


def write_csv_report(report: DataFrame, path: str, single_file: bool = False, partition_by=()) -> str:
    """Write ``report`` as UTF-8 CSV with a header: NULL is an empty field, an empty string is ``""``.

    ``single_file`` writes one part file in the report's row order; use it only
    for bounded results such as top-k reports. Large reports are written in
    parallel, one file per partition. ``partition_by`` makes a folder of files for
    each value of the columns named.
    """
    out = report.coalesce(1) if single_file else report
    out.write.mode("overwrite").options(**_csv_options()).partitionBy(*partition_by).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv_report` back with its declared types."""
    raw = (
        spark.read.schema(schema)
        .options(**_csv_options())
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        [
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str, partition_by=()) -> str:
    """Publish ``df`` as a Parquet table at ``path``, replacing any previous version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table published by :func:`write_table`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
