"""Running totals and neighbours equal a plain loop, also for keys that span many sorted partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickcredit.operators.sequences import sorted_rows, with_next, with_running_totals


@pytest.fixture(params=[False, True], ids=["few partitions", "many partitions"])
def many_partitions(spark, request):
    conf = {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in conf}
    if request.param:
        for key, value in conf.items():
            spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        spark.conf.set(key, value)


def test_totals_and_next_match_a_loop(spark, many_partitions):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b", "zz"]), at, rng.choice([None, 1, 2, 5])) for at in range(900)]
    ordered = sorted_rows(spark.createDataFrame(rows, "key string, at long, value long"), "key", [F.col("at").asc()])
    found = with_running_totals(ordered, "key", {"before": F.col("value"), "rows": F.lit(1)})
    found = with_running_totals(found, "key", {"after": F.col("value") * F.col("rows")}, backwards=True)
    found = with_next(found, "key", F.col("at"), "next_at")
    got = {(r.key, r.at): (r.before, r.rows, r.after, r.next_at) for r in found.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        own = sorted((at, value or 0) for k, at, value in rows if k == key)
        for i, (at, _) in enumerate(own):
            after = sum(v * (j + 1) for j, (_, v) in enumerate(own) if j >= i)
            following = own[i + 1][0] if i + 1 < len(own) else None
            expected[key, at] = (sum(v for _, v in own[: i + 1]), i + 1, after, following)
    assert got == expected


def test_no_rows(spark):
    ordered = sorted_rows(spark.createDataFrame([], "key string, at long"), "key", [F.col("at").asc()])
    assert with_next(with_running_totals(ordered, "key", {"n": F.lit(1)}), "key", F.col("at"), "next_at").collect() == []
