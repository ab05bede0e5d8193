"""As-of lookup: for each probe row, the latest event of the same key at or before it.

"The latest paid visit before this lead" is an as-of join. Written as a range
join on the key (``event.time <= probe.time``) followed by a ``max``, it pairs
every event of a key with every probe of that key: a visitor with many visits
and many leads multiplies them.

:func:`latest_event_at_or_before` stays linear and splits hot keys:

1. events and probes are stacked into one narrow table and range-sorted by
   ``(key, time, kind)`` across the cluster (events sort before probes at the
   same time, so "at or before" includes equal times). A key holding a large
   share of all rows spans several sorted partitions instead of one task.
   The sorted partitions are saved with ``checkpoint()`` so every later use
   sees the same partition boundaries.
2. Within each sorted partition a running ``max`` of the event time, windowed
   by ``(partition, key)``, answers every probe whose event lies in the same
   partition. Each window holds at most one partition's rows.
3. A probe whose key starts in an earlier partition takes that partition's
   last event: a table with one row per sorted partition (its last event,
   carried forward over partitions with none) is broadcast. Its size is the
   partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.session import shared_dir

_EVENT, _PROBE = 0, 1


def latest_event_at_or_before(
    events: DataFrame, probes: DataFrame, key: str, event_time: str, probe_time: str, name: str = "event_time"
) -> DataFrame:
    """Every probe row with ``name``: the latest ``event_time`` of an event with the same ``key``
    at or before its ``probe_time``.

    ``events`` needs ``key`` and ``event_time``; ``probes`` keeps all of its
    columns. ``name`` is NULL when no event qualifies, and for probes whose
    key or time is NULL (NULLs never match).
    """
    probe_cols = probes.columns
    probe_struct = F.struct(*[F.col(c) for c in probe_cols])
    probe_type = probes.select(probe_struct.alias("_probe")).schema["_probe"].dataType
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(event_time).alias("_t"),
        F.lit(_EVENT).alias("_kind"),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    pr = probes.select(
        F.col(key).alias("_k"),
        F.col(probe_time).alias("_t"),
        F.lit(_PROBE).alias("_kind"),
        probe_struct.alias("_probe"),
    )
    matchable = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    unmatchable = pr.where(~matchable).select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols], F.lit(None).cast(events.schema[event_time].dataType).alias(name)
    )

    shared_dir(events.sparkSession)  # checkpoint() needs the shared checkpoint folder
    sorted_rows = (
        ev.unionByName(pr.where(matchable))
        .orderBy("_k", "_t", "_kind")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Last event of each sorted partition (NULL when it has none), then the last one before each partition.
    last_event = sorted_rows.groupBy("_part").agg(
        F.max(F.when(F.col("_kind") == _EVENT, F.struct("_k", "_t"))).alias("_last")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_event.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    running = Window.partitionBy("_part", "_k").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = (
        sorted_rows.withColumn("_in_part", F.max(F.when(F.col("_kind") == _EVENT, F.col("_t"))).over(running))
        .where(F.col("_kind") == _PROBE)
        # One row per sorted partition: bounded by the partition count, not the data.
        .join(F.broadcast(carry), "_part")
    )
    carried = F.when(F.col("_carry._k") == F.col("_k"), F.col("_carry._t"))
    matched = answered.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols], F.coalesce(F.col("_in_part"), carried).alias(name)
    )
    return matched.unionByName(unmatchable)


__all__ = ["latest_event_at_or_before"]
