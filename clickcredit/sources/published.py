"""Published runs: each run of a job writes a folder of its own and is announced when complete.

Tables of an earlier run, over the same or other raw tables, are never touched,
so whoever reads them goes on reading. A run that stops half-way is not
announced, and :func:`latest_run` keeps naming the one before it.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickcredit.session import source_dir
from clickcredit.sources.sinks import write_table


@contextmanager
def published_run(spark: SparkSession, job: str, data_dir: str) -> Iterator[str]:
    """A new folder for one run of ``job`` over ``data_dir``, announced when the block ends without an error."""
    root = source_dir(spark, job, data_dir)
    started = datetime.datetime.now(datetime.timezone.utc)
    run = f"run={started:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{run}"
    # A folder per announcement: runs that end at the same time don't share a writer's temporary files.
    write_table(spark.range(1).select(F.lit(run).alias("run")), f"{root}/complete/{run}")


def complete_runs(spark: SparkSession, job: str, data_dir: str) -> list[str]:
    """Folders of all complete runs of ``job`` over ``data_dir``, oldest first; none if no run was ever completed."""
    root = source_dir(spark, job, data_dir)
    complete = spark.read.schema("run string").option("recursiveFileLookup", "true")
    try:
        announced = complete.parquet(f"{root}/complete")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [f"{root}/{row.run}" for row in announced.orderBy("run").collect()]


def latest_run(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of the complete run of ``job`` over ``data_dir`` that started last.

    Fails with Spark's PATH_NOT_FOUND error if no run was ever completed.
    """
    root = source_dir(spark, job, data_dir)
    complete = spark.read.schema("run string").option("recursiveFileLookup", "true").parquet(f"{root}/complete")
    return f"{root}/{complete.agg(F.max('run')).first()[0]}"
