"""Versioned state carried between incremental steps (micro-batches or daily batches).

State tables live in two slots below a root folder. Each step reads the slot
of the last finished step and writes the other slot, then records the step
(and the caller's batch number) in that slot's progress marker. A step never
reads what it overwrites, a stop during a step leaves the previous slot
intact, and a batch already recorded is skipped when it is replayed after a
restart. Nothing is appended, so nothing can be counted twice.

The tables a step computes from its inputs are stored together, as one
Parquet table partitioned by table name (each table's columns prefixed with
its name), so a step costs one write job for all of them instead of one per
table; tables built from those stored ones are written after them, one each.

:class:`CarriedState` stores the whole state at every step. :class:`GrowingState`
stores what a step adds, for states that are much larger than a step's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickcredit.sources.sinks import write_table


# Folder of the bundled tables in a slot, its partition column, and the column-name prefix separator.
_BUNDLE = "_tables"
_TABLE = "_table"
_SEP = "__"
# Partition column of the steps of a growing state.
_STEP = "_step"


def _bundle(frames: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``frames`` in one table: each keeps its own prefixed columns."""
    tagged = [
        df.select(*[F.col(c).alias(f"{name}{_SEP}{c}") for c in df.columns], F.lit(name).alias(_TABLE))
        for name, df in frames.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


class CarriedState:
    """Named tables carried from one step to the next, with the last finished step and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: tuple[int, int] | None = None
        self._bundled: frozenset[str] = frozenset()

    def last(self) -> tuple[int, int] | None:
        """(step, batch) of the last finished step, or None before the first one.

        Read from the progress markers once, then tracked in memory (the object
        is the only writer of its folder while it runs).
        """
        if self._known is not None:
            return self._known
        found = []
        for slot in (0, 1):
            try:
                row = self.spark.read.parquet(f"{self.root}/slot={slot}/_progress").first()
            except AnalysisException:
                continue
            if row is not None:
                found.append((int(row["step"]), int(row["batch"]), tuple(row["bundled"] or ())))
        if found:
            step, batch, bundled = max(found)
            self._known, self._bundled = (step, batch), frozenset(bundled)
        return self._known

    def last_batch(self) -> int | None:
        last = self.last()
        return None if last is None else last[1]

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Table ``name`` as of the last finished step (empty before the first step)."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self._reader(f"{self.root}/slot={last[0] % 2}", self._bundled)(name, schema)

    def _reader(self, slot: str, bundled):
        """A ``(name, schema)`` reader of the tables stored in ``slot``; ``bundled`` names those in the bundle."""

        def read(name: str, schema: StructType | str) -> DataFrame:
            if name not in bundled:
                return self.spark.read.schema(schema).parquet(f"{slot}/{name}")
            fields = self._fields(schema)
            stored = StructType(
                [StructField(f"{name}{_SEP}{f.name}", f.dataType, True) for f in fields]
                + [StructField(_TABLE, StringType(), True)]
            )
            # Only the folder of this table is listed and read (partition pruning on the table name).
            rows = self.spark.read.schema(stored).parquet(f"{slot}/{_BUNDLE}").where(F.col(_TABLE) == F.lit(name))
            return rows.select([F.col(f"{name}{_SEP}{f.name}").alias(f.name) for f in fields])

        return read

    def _fields(self, schema: StructType | str) -> list[StructField]:
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        return list(schema.fields)

    def write(self, batch: int, tables: dict) -> None:
        """Store the tables computed for ``batch`` in the free slot, then mark the step finished.

        ``tables`` maps names to DataFrames, or to functions that build a
        DataFrame from tables already written in this step (given a
        ``written(name, schema)`` reader), so later tables start from stored
        results instead of recomputing their lineage.
        """
        last = self.last()
        step = 0 if last is None else last[0] + 1
        slot = f"{self.root}/slot={step % 2}"
        frames = {name: table for name, table in tables.items() if not callable(table)}
        written = self._reader(slot, frames)

        if frames:
            # One write for every table computed from the inputs.
            write_table(_bundle(frames), f"{slot}/{_BUNDLE}", partition_by=(_TABLE,))
        for name, table in tables.items():
            if callable(table):
                write_table(table(written), f"{slot}/{name}")
        marker = self.spark.range(1).select(
            F.lit(step).cast("long").alias("step"),
            F.lit(batch).cast("long").alias("batch"),
            F.array(*[F.lit(n) for n in frames]).cast("array<string>").alias("bundled"),
        )
        write_table(marker.coalesce(1), f"{slot}/_progress")
        self._known, self._bundled = (step, batch), frozenset(frames)


class GrowingState:
    """Named tables to which every step adds its own rows, so a step costs what it adds, not what is already there.

    A step that finds :attr:`merges` true stores its rows merged with all earlier ones. These are the
    steps 1, 2, 4, 8 and so on: however many steps there are, merging writes at most two rows for
    each row added, and never more steps lie unmerged than merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._progress = CarriedState(spark, f"{self.root}/progress")

    def steps(self) -> int:
        """Number of finished steps."""
        last = self._progress.last()
        return 0 if last is None else last[0] + 1

    def last_batch(self) -> int | None:
        return self._progress.last_batch()

    @property
    def merges(self) -> bool:
        """Whether the next step is to store its rows merged with those of :meth:`read`."""
        return self.steps() & (self.steps() + 1) == 0

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Rows of table ``name`` after the last finished step: the merged ones and those added since."""
        if not self.steps():
            return self.spark.createDataFrame([], schema)
        stored = [StructField(f"{name}{_SEP}{f.name}", f.dataType) for f in schema.fields]
        stored += [StructField(_STEP, LongType()), StructField(_TABLE, StringType())]
        merged = 2 ** (self.steps().bit_length() - 1)
        rows = self.spark.read.schema(StructType(stored)).parquet(f"{self.root}/{_BUNDLE}")
        rows = rows.where(F.col(_STEP).between(merged, self.steps()) & (F.col(_TABLE) == name))
        return rows.select([F.col(f"{name}{_SEP}{f.name}").alias(f.name) for f in schema.fields])

    def write(self, batch: int, tables: dict[str, DataFrame]) -> None:
        """Store the tables of the next step, then mark it finished; a step stopped half-way is written anew."""
        write_table(_bundle(tables), f"{self.root}/{_BUNDLE}/{_STEP}={self.steps() + 1}", partition_by=(_TABLE,))
        self._progress.write(batch, {})
