"""Row numbering without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. :func:`number_rows` instead range-sorts the data across the
cluster, saves the sorted partitions with ``checkpoint()`` (so every later use
sees the same partition boundaries), counts rows per partition, and adds each
partition's starting offset to the row's position within it. Only one row per
partition reaches the driver.

:func:`number_within_groups` numbers rows within each group the same way. A
``row_number()`` window partitioned by the group key sorts a group in one
task, so a group holding a large share of all rows (a crawler's visits) would
stall one executor; the range sort spreads such a group over many partitions
and only per-partition counts of each group are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order, name: str = "row_no") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column giving each row's position."""
    sorted_rows = sorted_with_positions(df, order)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    # One row per partition of the sorted data: bounded by the partition count, not the data.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_within") + 1).alias(name), *df.columns
    ).orderBy(name)


def sorted_with_positions(df: DataFrame, order, keep=None) -> DataFrame:
    """``df`` range-sorted by ``order``, saved, with each row's partition and position within it.

    ``keep`` names the columns to save, all by default; those that only decide the order can be left out.
    """
    shared_dir(df.sparkSession)  # checkpoint() needs the shared checkpoint folder
    return (
        df.orderBy(*order)
        .select(*(keep or df.columns))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_within", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS))
        .checkpoint(eager=True)
    )


def number_within_groups(
    df: DataFrame, group: str, order, name: str = "row_no", size: str | None = None
) -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's position within its ``group``
    under ``order`` (and, if ``size`` is given, a column with the group's row count).

    ``order`` must start with ``group`` ascending, so that each group occupies
    a contiguous run of the sorted partitions.
    """
    sorted_rows = sorted_with_positions(df, order)
    # One row per (partition, group): how many of the group's rows the partition holds and where they start.
    pieces = sorted_rows.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_within").alias("_start")
    )
    # A group spans at most as many pieces as there are partitions, so this window stays small per group.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    extra = []
    if size is not None:
        pieces = pieces.withColumn(size, F.sum("_n").over(Window.partitionBy(group)))
        extra = [F.col(size)]
    pieces = pieces.select(
        F.col("_part").alias("_piece_part"), F.col(group).alias("_piece_group"), "_n", "_start", "_before", *extra
    )
    # Joined on (partition, group), so a large group is matched piece by piece, not in one task.
    # A NULL group is a group of its own, as in groupBy.
    numbered = sorted_rows.join(
        pieces, (F.col("_part") == F.col("_piece_part")) & F.col(group).eqNullSafe(F.col("_piece_group"))
    )
    return numbered.select(
        *df.columns, (F.col("_before") + F.col("_within") - F.col("_start") + 1).alias(name), *extra
    )
