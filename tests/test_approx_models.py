"""Approximate aggregates stay inside their tolerances; the models equal a brute-force computation."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest
from oracle import run_sql

from clickcredit.operators import attribution
from clickcredit.plans import approx, models
from clickcredit.plans.core_sql import PAID_LIST, WON_LEAD_LAGS_CTE, with_ctes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_within_five_percent(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_visitors_daily(spark, data_dir).collect()}
    _, exact = run_sql(
        data_dir,
        "SELECT CAST(visit_date AS DATE), source, count(DISTINCT visitor_id) FROM sessions WHERE visit_date IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for day, source, n in exact:
        assert abs(got[(day, source)] - n) <= 0.05 * n


def _position_ok(values, value, q):
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(positions) and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_lag_percentiles_within_one_percent_of_rank(spark, sf001):
    _, rows = run_sql(sf001, with_ctes(WON_LEAD_LAGS_CTE) + "SELECT lag_days FROM lags ORDER BY lag_days")
    values = [r[0] for r in rows]
    got = approx.approx_lag_percentiles(spark, sf001).first()
    for q, v in zip([0.5, 0.9, 0.99], got):
        assert _position_ok(values, v, q)


def test_amount_quantiles_by_source(spark, sf001):
    from clickcredit.sources.tables import scan_leads, scan_sessions

    lpc = attribution.last_paid_click(scan_sessions(spark, sf001), scan_leads(spark, sf001))
    amounts = defaultdict(list)
    for r in lpc.where("status_id = 142 AND amount IS NOT NULL").collect():
        amounts[r["utm_source"]].append(r["amount"])
    for r in approx.approx_amount_quantiles_by_source(spark, sf001).collect():
        values = sorted(amounts[r["utm_source"]])
        assert r["won_leads"] == len(values)
        assert _position_ok(values, r["p50"], 0.5) and _position_ok(values, r["p90"], 0.9)


def test_top_campaigns(spark, sf001):
    _, exact = run_sql(sf001, f"SELECT source, medium, campaign, count(*) FROM sessions WHERE medium IN {PAID_LIST} GROUP BY ALL ORDER BY 4 DESC")
    counts = {tuple(r[:3]): r[3] for r in exact}
    paid_rows = sum(counts.values())
    tenth = exact[min(9, len(exact) - 1)][3]
    top = approx.approx_top_campaigns(spark, sf001).collect()
    assert len(top) == min(10, len(exact))
    for r in top:
        key = (r[0], r[1], r[2])
        assert counts[key] >= tenth - 0.001 * paid_rows
        assert abs(r[3] - counts[key]) <= 0.001 * paid_rows


def test_spend_forecast_is_the_same_weekday_average(spark):
    # Made-up spend: one campaign on every day of four weeks, another on Mondays only.
    start = datetime.date(2024, 5, 6)
    rows = []
    for i in range(28):
        day = start + datetime.timedelta(days=i)
        rows.append((100 + i, 1, "c", "yandex", "cpc", "daily", "x", datetime.datetime.combine(day, datetime.time()), 10 * (i % 7)))
        if day.weekday() == 0:
            rows.append((900, 2, "m", "vk", "cpm", None, "x", datetime.datetime.combine(day, datetime.time(9)), 70))
    feed = spark.createDataFrame(rows, "ad_id long, campaign_id long, campaign_name string, utm_source string, utm_medium string, utm_campaign string, utm_content string, campaign_date timestamp_ntz, daily_spent long")
    got = {(r["forecast_day"], r["utm_campaign"]): (r["forecast_spent"], r["history_days"]) for r in models.daily_spend_forecast_of([feed]).collect()}
    last = start + datetime.timedelta(days=27)
    for k in range(1, 8):
        day = last + datetime.timedelta(days=k)
        assert got[(day, "daily")] == (10.0 * ((day - start).days % 7), 4)
        assert got[(day, None)] == ((70.0, 4) if day.weekday() == 0 else (0.0, 0))


def test_propensity_equals_hand_computed_shrinkage(spark, tables):
    lpc = attribution.last_paid_click(tables.sessions, tables.leads)
    scored = {r["lead_id"]: r for r in models.lead_purchase_propensity_of(lpc, prior_strength=2.0).collect()}
    # Only L08 (status 1) is open. Closed credited leads: L01, L02, L05, L09 (purchases),
    # L04 (lost) and L07 (won without a reason, so not a purchase): overall 4 of 6.
    closed = [r for r in lpc.collect() if r["status_id"] in (142, 143)]
    overall = sum(1 for r in closed if r["status_id"] == 142 and r["closing_reason"]) / len(closed)
    assert overall == pytest.approx(4 / 6)
    p_source = (2 + 2 * overall) / (2 + 2)  # yandex: L01 and L02, both purchases
    p_medium = (2 + 2 * p_source) / (2 + 2)  # yandex/cpc: the same two
    p_campaign = (0 + 2 * p_medium) / (0 + 2)  # yandex/cpc/NULL: no closed lead
    assert set(scored) == {"L08"}
    assert scored["L08"]["purchase_probability"] == pytest.approx(p_campaign)
    assert scored["L08"]["closed_leads"] == 0
    assert Counter(r["status_id"] for r in closed)[142] == 5
