"""The as-of lookup equals a brute-force search, also when one key spans many sorted partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickcredit.operators.asof import latest_event_at_or_before

T0 = dt.datetime(2023, 6, 1)


def brute_force(events, probes):
    """For each probe (id, key, time): the latest event time of its key at or before its time."""
    out = {}
    for pid, key, t in probes:
        times = [et for ek, et in events if key is not None and t is not None and ek == key and et is not None and et <= t]
        out[pid] = max(times) if times else None
    return out


def run(spark, events, probes):
    ev = spark.createDataFrame(events, "visitor_id string, visit_date timestamp_ntz")
    pr = spark.createDataFrame(probes, "lead_id string, visitor_id string, created_at timestamp_ntz")
    result = latest_event_at_or_before(ev, pr, "visitor_id", "visit_date", "created_at")
    assert result.columns == ["lead_id", "visitor_id", "created_at", "event_time"]
    rows = result.collect()
    return {r.lead_id: r.event_time for r in rows}, len(rows)


def test_edge_rows(spark):
    h = dt.timedelta(hours=1)
    events = [
        ("a", T0), ("a", T0 + 2 * h), ("a", T0 + 2 * h), ("a", None),  # repeated time, a NULL time
        ("b", T0 + 5 * h),  # only after b's lead
        (None, T0),  # NULL key never matches
        ("c", T0 + h),
    ]
    probes = [
        ("p1", "a", T0 + 2 * h),  # equal time counts as at-or-before
        ("p2", "a", T0 + h),
        ("p3", "a", T0 - h),  # before every event
        ("p4", "b", T0 + h),
        ("p5", None, T0 + h),  # NULL key
        ("p6", "c", None),  # NULL time
        ("p7", "d", T0),  # key with no events
        ("p8", "c", T0 + 9 * h),
    ]
    got, n = run(spark, events, probes)
    assert n == len(probes)
    assert got == brute_force(events, probes)


@pytest.mark.parametrize("seed", [1, 2])
def test_hot_key_across_partitions(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["k1", "k2", "k3", None]
    events = [(rng.choice(keys), T0 + dt.timedelta(minutes=rng.randrange(600))) for _ in range(3000)]
    probes = [
        (f"p{i}", rng.choice(keys + ["none"]), T0 + dt.timedelta(minutes=rng.randrange(-30, 630)) if i % 17 else None)
        for i in range(800)
    ]
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    # Many small sorted partitions, so the hot key's rows span several of them.
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got, n = run(spark, events, probes)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert n == len(probes)
    assert got == brute_force(events, probes)


def test_lead_lookups_pair_no_visits_with_leads(spark, sf001):
    from clickcredit.plans import assists, audits

    for query in (assists.lead_last_paid_click, audits.leads_before_last_paid_click):
        text = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("NestedLoop", "Cartesian", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text
