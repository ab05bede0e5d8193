"""Mix sources to target weights by repeating and leaving out whole documents.

Every source has a target in words. A document of a source that is to be taken,
say, 1.4 times on average is taken once or twice, and *pivotal rounding* decides
which: two documents with fractional copies meet, and a random amount of words
moves from one to the other until one of them has a whole number of copies. The
source's total stays the same at every meeting, and each document's expected
number of copies is exactly its share.

Groups of a few thousand documents do this on their own. At most one document
per group stays fractional; those meet in groups again, level by level, until one
is left for each source, which is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.store import saved
from clickcredit.llm.words import Texts, pieces
from clickcredit.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 4_000


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        _, _, first = Texts(batch["text"]).words()
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in rest), pa.array(np.diff(first))], [*rest, "size"])


def targets(sizes: dict[str | None, int], weights=WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, the NULL source last, take the weights in turn.
    All words together are shared out by weight; a source stops at ``most`` times
    its size, and what it can't take is shared among the others again.
    """
    order = sorted((s for s in sizes if s is not None), key=lambda s: s) + [s for s in sizes if s is None]
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    left, open_, found = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        if not full:
            return found | {s: unit * weight[s] for s in open_}
        for s in full:
            found[s] = float(most * sizes[s])
            left -= found[s]
            open_.remove(s)
    return found


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    """Let the fractional documents of one group meet; at most one stays fractional (``share`` not 0)."""
    # Large documents first, so that what stays open at the end is small.
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size, draw, share = rows["size"].to_numpy(float), rows["draw"].to_numpy(), rows["share"].to_numpy(float).copy()
    open_size = np.where(share > 0, size, 0.0)
    rest, carried = np.cumsum(open_size[::-1])[::-1], -1
    for k in range(len(rows)):
        if share[k] <= 0:
            continue
        if carried >= 0 and rest[k] < 8 * size[carried]:
            # Soon the others could no longer settle this document: round it now, and let all of them make up for it.
            up = float(draw[carried] * 7919 % 1 < share[carried])
            share[k:] += (share[carried] - up) * size[carried] / rest[k] * (share[k:] > 0)
            share[k:] = share[k:].clip(0, 1)
            share[carried], carried = up, -1
        if carried < 0:
            carried = k if share[k] < 1 else -1
            continue
        a, b = carried, k
        up = min((1 - share[a]) * size[a], share[b] * size[b])  # words that can move from b to a
        down = min(share[a] * size[a], (1 - share[b]) * size[b])
        moved = up if draw[k] * (up + down) < down else -down
        share[a] += moved / size[a]
        share[b] -= moved / size[b]
        for x in (a, b):
            if share[x] < 1e-9 or share[x] > 1 - 1e-9:
                share[x] = round(share[x])
        open_ = [x for x in (a, b) if 0 < share[x] < 1]
        carried = open_[0] if open_ else -1
    whole = share >= 1
    return rows.assign(copies=rows["copies"] + whole, share=np.where(whole, 0.0, share))


def mixed(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``documents`` (``doc_id``, ``text``, ``source``).

    Sizes count words; ``taken`` counts the words the mix takes of a row, all
    copies together: 0 to three times its size. NULL and blank texts have size 0
    and give nothing. Repeated rows are rows of their own. The same rows give the
    same mix in every run. Other columns are ignored.
    """
    rows = documents.select("doc_id", "source", "text").mapInArrow(_sizes, "doc_id long, source string, size long")
    rows = saved(rows, "mixing")
    # One row per source.
    found = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goal = targets(found)
    sources = rows.sparkSession.createDataFrame(
        [(s, found[s], goal[s]) for s in found], "name string, source_size long, target double"
    )
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(copies + 1e-12)).withColumn("share", F.greatest(copies - F.col("copies"), F.lit(0.0)))
    # Documents are dealt over the groups by their id, so every run makes the same groups.
    groups = max(1, -(-rows.count() // GROUP))
    names = ["doc_id", "source", "size", "source_size", "target", "copies", "share", "draw", "part"]
    schema = "doc_id long, source string, size long, source_size long, target double, copies long, share double, draw double, part long"
    done, level = None, 0
    while True:
        dealt = F.pmod(F.xxhash64("doc_id", "size", F.lit(-1)), F.lit(groups))
        draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(level)), 11) / float(1 << 53)
        rows = rows.withColumn("part", dealt).withColumn("draw", draw).select(names)
        rows = saved(rows.groupBy("source", "part").applyInPandas(_round, schema), "mixing")
        if groups == 1:
            break
        settled = rows.where("share = 0")
        done = settled if done is None else done.union(settled)
        rows, groups, level = rows.where("share > 0"), -(-groups // GROUP), level + 1
    last = rows.withColumn("copies", F.col("copies") + (F.col("draw") < F.col("share")).cast("long"))
    rows = last if done is None else done.union(last)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mixed(spark.read.parquet(table_path(data_dir, "documents")))
