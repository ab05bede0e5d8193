"""Journey credit against brute force: the Markov chain is solved again without each channel."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from fixture_tables import LEAD_ROWS, SESSION_ROWS, leads_df, sessions_df, ts

from clickcredit.config import PAID_MEDIUMS
from clickcredit.plans import credit


def purchase_chance(paths, without=None) -> float:
    """Chance of a purchase from the start of the observed chain, steps into ``without`` counting as a loss."""
    places = ["start", *sorted({c for path, _ in paths for c in path}, key=repr)]
    counts = {}
    for path, bought in paths:
        for a, b in zip(["start", *path], [*path, "purchase" if bought else "loss"], strict=True):
            counts[a, b] = counts.get((a, b), 0) + 1
    system, buys = np.eye(len(places)), np.zeros(len(places))
    for (a, b), n in counts.items():
        share = n / sum(m for (x, _), m in counts.items() if x == a)
        if b == "purchase":
            buys[places.index(a)] += share
        elif b not in ("loss", without):
            system[places.index(a), places.index(b)] -= share
    return np.linalg.solve(system, buys)[0]


def brute_force_paths(sessions, leads):
    won, paths = {}, []
    for visitor, _, _, created, _, status in leads:
        if status == 142 and visitor:
            won[visitor] = min(won.get(visitor, created), created)
    for visitor in {v for v, *_ in sessions if v}:
        visits = {row for row in sessions if row[0] == visitor and row[1] and row[3] in PAID_MEDIUMS}
        visits = [v for v in visits if v[1] <= won.get(visitor, v[1])]
        visits.sort(key=lambda v: (v[1], v[2] is None, v[2] or "", v[3]))
        if visits:
            paths.append(([(v[2], v[3]) for v in visits], visitor in won))
    return paths


def made_up(hot: bool):
    rng, start = random.Random(4), dt.datetime(2024, 4, 1)
    def at():
        return str(start + dt.timedelta(hours=rng.randrange(2000)))

    names = ["hot"] * 6 * hot + [f"u{k}" for k in range(60)] + [None]
    sessions = [(rng.choice(names), at(), rng.choice(["vk", "yandex", None]), rng.choice(["cpc", "tg", "CPC", None]), None) for _ in range(900)]
    leads = [(rng.choice(names), f"L{k}", rng.choice([None, 0, 700]), at(), None, rng.choice([142, 143])) for k in range(60)]
    return sessions + sessions[:40], leads + leads[:5]


@pytest.mark.parametrize("rows", [(SESSION_ROWS, LEAD_ROWS), made_up(False), made_up(True)], ids=["small", "even", "hot"])
def test_removal_effects_match_the_chain_without_each_channel(spark, rows):
    paths = brute_force_paths(*rows)
    chance, bought = purchase_chance(paths), sum(b for _, b in paths)
    effects = {c: 1 - purchase_chance(paths, c) / chance for path, _ in paths for c in path}
    found = credit.markov_channel_attribution_of(sessions_df(spark, rows[0]), leads_df(spark, rows[1])).collect()
    assert {(r.utm_source, r.utm_medium) for r in found} == set(effects) and len(found) == len(effects)
    for r in found:
        effect = effects[r.utm_source, r.utm_medium]
        assert r.removal_effect == pytest.approx(effect, abs=1e-9)
        assert r.credited_purchases == pytest.approx(bought * effect / sum(effects.values()), abs=1e-9)


def test_no_purchases_or_no_paths(spark):
    lost = [(*row[:5], 143) for row in LEAD_ROWS]
    found = credit.markov_channel_attribution_of(sessions_df(spark), leads_df(spark, lost)).collect()
    assert found and all(r.removal_effect is None and r.credited_purchases is None for r in found)
    assert credit.markov_channel_attribution_of(sessions_df(spark, []), leads_df(spark)).collect() == []


@pytest.mark.parametrize("hot", [False, True])
def test_multi_touch_credit_matches_pairs(spark, hot):
    sessions, leads = made_up(hot)
    clicks = {row for row in sessions if row[0] and row[3] in PAID_MEDIUMS}
    expected = {}
    for visitor, _, amount, created, _, _ in set(leads):
        ages = [(c[2:], (ts(created) - ts(c[1])).total_seconds() / 86400 / 7) for c in clicks if c[0] == visitor and c[1] <= created]
        for tags in {tags for tags, _ in ages}:
            own = expected.setdefault(tags, [0, 0.0, 0.0, 0.0])
            linear = sum(t == tags for t, _ in ages) / len(ages)
            decay = sum(0.5**age for t, age in ages if t == tags) / sum(0.5**age for _, age in ages)
            for k, value in enumerate((1, linear, linear * (amount or 0), decay * (amount or 0))):
                own[k] += value
    found = credit.multi_touch_revenue_credit_of(sessions_df(spark, sessions), leads_df(spark, leads)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == {tags: pytest.approx(own, rel=1e-9) for tags, own in expected.items()}
