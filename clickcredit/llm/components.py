"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.store import saved


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum that no order changes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of an edge.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then each node and its smaller neighbours
    do. Paths shrink by about half each time, so a long chain needs few rounds.
    A node's smallest neighbour is a map-side minimum, never a list of its
    neighbours. Edges with a NULL end and self-loops are ignored.
    """
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a).alias("a"), F.col(b).alias("b"))
    edges = saved(edges.where("a is not null and b is not null and hi <> lo").select("hi", "lo").distinct(), "components")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Every larger neighbour of u is tied to the smallest node known around u.
        tied = both.where("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = tied.groupBy("hi").agg(F.min("lo").alias("m"))
        down = tied.join(lowest, "hi")
        edges = saved(
            down.select("hi", F.col("m").alias("lo"))
            .union(down.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
            .distinct(),
            "components",
        )
        state = _state(edges)
        if state == before:
            break
        before = state
    roots = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(edges.select(F.col("lo"), F.col("lo"))).distinct()


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``node``, ``root``) after further ``links`` (``a``, ``b``) between its nodes.

    Only the components that the links connect are searched, each as a single node.
    """
    ends = links.join(roots.toDF("a", "a_root"), "a").join(roots.toDF("b", "b_root"), "b")
    moved = saved(components(ends, "a_root", "b_root").toDF("root", "new_root"), "components")
    return saved(roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")), "components")
