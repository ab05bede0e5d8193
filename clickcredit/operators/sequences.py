"""Running totals and neighbours within the sorted rows of a key, for keys of any size.

A window partitioned by the key sorts all its rows in one task, so a crawler's
visits would stall one executor. Here the rows are range-sorted across the cluster
once (:func:`sorted_rows`), and a long key simply spans several sorted partitions.
Windows only look at one partition at a time. What goes over its edge, a
running total or a first row, is one row per partition and is broadcast: its size
follows the number of partitions, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.operators.ordering import sorted_with_positions


def sorted_rows(df: DataFrame, key: str, order: list[Column], keep: list[str] | None = None) -> DataFrame:
    """``df`` sorted by ``key``, then ``order``, in the form that the other functions take; ``key`` must not be NULL.

    Only the columns in ``keep`` are saved, all if it is None.
    """
    return sorted_with_positions(df, [F.col(key).asc(), *order], keep)


def with_running_totals(rows: DataFrame, key: str, totals: dict[str, Column], backwards: bool = False) -> DataFrame:
    """``rows`` with a column per entry of ``totals``: its sum over the key's rows up to and including this one.

    With ``backwards`` the sums run from the key's last row to this one. NULL values add nothing.
    """
    values = {f"_value_{name}": F.coalesce(value, F.lit(0)) for name, value in totals.items()}
    rows = rows.withColumns(values)

    def towards(column: str) -> Column:
        return F.col(column).desc() if backwards else F.col(column).asc()

    # A key goes on in the next partition only if it holds the last rows of this one.
    edge = F.min(key) if backwards else F.max(key)
    edges = F.broadcast(rows.groupBy("_part").agg(edge.alias("_edge")))
    leaving = rows.join(edges, "_part").where(F.col(key) == F.col("_edge"))
    leaving = leaving.groupBy("_part", "_edge").agg(*[F.sum(v).alias(v) for v in values])
    so_far = Window.partitionBy("_edge").orderBy(towards("_part")).rowsBetween(Window.unboundedPreceding, 0)
    leaving = leaving.select("_part", F.struct("_edge", *[F.sum(v).over(so_far).alias(v) for v in values]).alias("_carry"))
    carried = leaving.select("_part", F.lag("_carry").over(Window.orderBy(towards("_part"))).alias("_carry"))

    here = Window.partitionBy("_part", key).orderBy(towards("_within")).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumns({name: F.sum(f"_value_{name}").over(here) for name in totals})
    goes_on = F.col("_carry._edge") == F.col(key)
    return (
        found.join(F.broadcast(carried), "_part")
        .withColumns({name: F.col(name) + F.when(goes_on, F.col(f"_carry._value_{name}")).otherwise(0) for name in totals})
        .drop("_carry", *values)
    )


def with_next(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: ``value`` (not NULL) of the key's next row, NULL at its last row."""
    rows = rows.withColumn("_own", F.struct(F.col(key).alias("key"), value.alias("value")))
    first = rows.groupBy("_part").agg(F.min_by("_own", "_within").alias("_own"))
    after = first.select("_part", F.lead("_own").over(Window.orderBy("_part")).alias("_after"))
    here = Window.partitionBy("_part").orderBy("_within")
    found = rows.withColumn("_next", F.lead("_own").over(here)).join(F.broadcast(after), "_part")
    following = F.coalesce("_next", "_after")
    return found.withColumn(name, F.when(following["key"] == F.col(key), following["value"])).drop("_own", "_next", "_after")
