"""Streaming readers for the raw tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickcredit.sources.schemas import TABLE_SCHEMAS
from clickcredit.sources.tables import table_path


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching ``file_glob``).

    New files are picked up in arrival order; ``max_files_per_trigger`` bounds
    the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` stored as ``data_dir/name.parquet`` (a file or a folder of files)."""
    path = table_path(data_dir, name)
    # The file system that holds the table tells whether it is a folder, whatever kind of path this is.
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return stream_files(spark, path, TABLE_SCHEMAS[name], None, max_files_per_trigger)
    return stream_files(spark, data_dir, TABLE_SCHEMAS[name], f"{name}.parquet", max_files_per_trigger)
