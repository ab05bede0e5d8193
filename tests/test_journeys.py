"""Journey tails and channel transitions equal a brute-force reading of the visits,
also when one visitor spans many sorted partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from fixture_tables import leads_df, sessions_df

from clickcredit.config import PAID_MEDIUMS
from clickcredit.operators.attribution import last_paid_click
from clickcredit.plans.assists import journey_steps_of, last_touches_of

T0 = dt.datetime(2024, 4, 1, 8)


def _key(row):
    """Journey order: time, then source, medium, campaign ascending with NULLs last."""
    _, t, s, m, c = row
    return (t, s is None, s or "", m is None, m or "", c is None, c or "")


def brute_force_tails(rows, k):
    """visitor_id -> (touches, sources, mediums) for every visitor with a timed last paid click."""
    by_visitor = {}
    for row in rows:
        if row[0] is not None:
            by_visitor.setdefault(row[0], []).append(row)
    out = {}
    for visitor, visits in by_visitor.items():
        paid = [v for v in visits if v[3] in PAID_MEDIUMS]
        # A paid visit without a time ranks as the latest, so the visitor has no timed credited click.
        if not paid or any(v[1] is None for v in paid):
            continue
        credited_at = max(v[1] for v in paid)
        journey = sorted((v for v in visits if v[1] is not None and v[1] <= credited_at), key=_key)
        tail = journey[-k:]
        out[visitor] = (len(journey), [v[2] for v in tail], [v[3] for v in tail])
    return out


def run_tails(spark, rows, k):
    sessions = spark.createDataFrame(
        [(v, t, "https://school.test/", s, m, c, None) for v, t, s, m, c in rows], sessions_df(spark).schema
    )
    result = last_touches_of(sessions, last_paid_click(sessions, leads_df(spark, [])), k)
    assert result.columns == ["visitor_id", "touches", "last_sources", "last_mediums"]
    got = {r.visitor_id: (r.touches, list(r.last_sources), list(r.last_mediums)) for r in result.collect()}
    assert all(len(s) <= k and len(m) <= k for _, s, m in got.values())
    return got


def at(hours: float):
    return T0 + dt.timedelta(hours=hours)


# visitor_id, visit_date, source, medium, campaign
ODD_ROWS = [
    ("a", at(0), "search", "organic", None),
    ("a", at(1), None, None, None),  # NULL tags stay NULL elements
    ("a", at(2), "vk", "cpc", "beta"),
    ("a", at(2), "vk", "cpc", "beta"),  # exact repeat is a touch of its own
    ("a", at(3), "yandex", "cpc", "alpha"),  # the credited click
    ("a", at(4), "search", "organic", None),  # after the click: not in the journey
    ("a", None, "search", "organic", None),  # no time: not a touch
    ("b", at(1), "telegram", "tg", "gamma"),  # one-touch journey
    ("c", at(1), "vk", "cpc", "beta"),
    ("c", None, "vk", "cpm", "beta"),  # untimed paid visit ranks latest: c has no timed click
    ("d", at(1), "search", "organic", None),  # never paid
    (None, at(1), "vk", "cpc", "beta"),  # no visitor id
    ("e", at(5), "yandex", "cpc", "alpha"),  # tied instant: the tail orders ties by tags
    ("e", at(5), "vk", "cpc", None),
    ("e", at(5), "vk", "cpc", "beta"),
    ("e", at(1), "vk", "CPC", "beta"),  # upper case is not paid, but is a touch
]


@pytest.mark.parametrize("k", [1, 3, 5])
def test_odd_rows(spark, k):
    expected = brute_force_tails(ODD_ROWS, k)
    assert set(expected) == {"a", "b", "e"}
    assert run_tails(spark, ODD_ROWS, k) == expected


def test_hot_visitor_across_partitions(spark):
    rng = random.Random(7)
    mediums = ["cpc", "cpm", "organic", None, "tg"]
    rows = [
        (rng.choice(["hot"] * 8 + ["x", "y", "z", None]), at(rng.randrange(500) / 4), rng.choice(["vk", "yandex", None]),
         rng.choice(mediums), rng.choice(["alpha", "beta", None]))
        for _ in range(2500)
    ]
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    # Many small sorted partitions, so the hot visitor's journey spans several of them.
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = run_tails(spark, rows, 5)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert got == brute_force_tails(rows, 5)


def test_tail_is_the_end_of_the_steps(spark, sf001):
    from clickcredit.sources.tables import scan_leads, scan_sessions

    sessions, leads = scan_sessions(spark, sf001), scan_leads(spark, sf001)
    attributed = last_paid_click(sessions, leads)
    steps = journey_steps_of(sessions, attributed)
    tails = last_touches_of(sessions, attributed, 5)
    # Same visitors and journey lengths, and each tail is as long as the journey allows.
    lengths = {r.visitor_id: r.touches for r in steps.select("visitor_id", "touches").distinct().collect()}
    rows = tails.collect()
    assert {r.visitor_id: r.touches for r in rows} == lengths
    assert all(len(r.last_mediums) == min(5, r.touches) for r in rows)
    tail_mediums = {r.visitor_id: list(r.last_mediums) for r in rows}
    last_steps = {}
    for r in steps.where("step > touches - 5").collect():
        last_steps.setdefault(r.visitor_id, []).append((r.step, r.medium))
    assert tail_mediums == {v: [m for _, m in sorted(s)] for v, s in last_steps.items()}


def brute_force_transitions(rows):
    """(from_source, from_medium, to_source, to_medium) -> (transitions, visitors) over full journeys."""
    counts, visitors = {}, {}
    by_visitor = {}
    for row in rows:
        if row[0] is not None:
            by_visitor.setdefault(row[0], []).append(row)
    for visitor, visits in by_visitor.items():
        paid = [v for v in visits if v[3] in PAID_MEDIUMS]
        if not paid or any(v[1] is None for v in paid):
            continue
        credited_at = max(v[1] for v in paid)
        journey = sorted((v for v in visits if v[1] is not None and v[1] <= credited_at), key=_key)
        for a, b in zip(journey, journey[1:]):
            key = (a[2], a[3], b[2], b[3])
            counts[key] = counts.get(key, 0) + 1
            visitors.setdefault(key, set()).add(visitor)
    return {k: (n, len(visitors[k])) for k, n in counts.items()}


@pytest.mark.parametrize("hot", [False, True])
def test_transitions_match_brute_force(spark, hot):
    from clickcredit.plans.assists import channel_transitions_of

    rows = ODD_ROWS
    if hot:
        rng = random.Random(11)
        rows = ODD_ROWS + [
            ("hot", at(rng.randrange(400) / 4), rng.choice(["vk", "yandex", None]), rng.choice(["cpc", "organic", None]), None)
            for _ in range(1500)
        ]
    sessions = spark.createDataFrame(
        [(v, t, "https://school.test/", s, m, c, None) for v, t, s, m, c in rows], sessions_df(spark).schema
    )
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    # Many small sorted partitions, so the hot visitor's journey spans several of them.
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = channel_transitions_of(sessions, last_paid_click(sessions, leads_df(spark, [])))
        got = {(r.from_source, r.from_medium, r.to_source, r.to_medium): (r.transitions, r.visitors) for r in result.collect()}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert got == brute_force_transitions(rows)
