"""The seven reports on the hand-made tables, row by row and in order, plus single-rule variations."""

from __future__ import annotations

import datetime
from decimal import Decimal

from fixture_tables import LEAD_ROWS, SESSION_ROWS, VK_ROWS, fixture_tables

from clickcredit.operators import attribution, funnel, lags
from clickcredit.plans import reports

D = datetime.date
T = datetime.datetime


def dec(x):
    return None if x is None else Decimal(x)


def mart_of(t):
    return funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_last_paid_click_top(tables):
    top = reports.last_paid_click_top(attribution.last_click_if_paid(tables.sessions, tables.leads), 10)
    assert rows(top) == [
        ("v01", D(2024, 3, 1), "yandex", "cpc", "alpha", "L01", T(2024, 3, 3, 9), 1000, "won", 142),
        ("v09", D(2024, 3, 3), "telegram", "cpp", "gamma", "L09", T(2024, 3, 8, 11), 400, "won", 142),
        ("v05", D(2024, 3, 1), "vk", "cpc", "beta", "L05", T(2024, 3, 2, 1), 300, "won", 142),
        ("v06", D(2024, 3, 2), "vk", "cpm", "beta", "L07", T(2024, 3, 4, 9), 200, None, 142),
        ("v04", D(2024, 3, 1), "vk", "cpc", "beta", "L04", T(2024, 3, 1, 13), 50, "lost", 143),
        ("v03", D(2024, 3, 1), "yandex", "cpc", "alpha", None, None, None, None, None),
        ("v07", D(2024, 3, 2), "yandex", "cpc", "alpha", None, None, None, None, None),
        ("v08", D(2024, 3, 3), "yandex", "cpc", None, "L08", T(2024, 3, 3, 15), None, None, 1),
    ]


def test_last_click_if_paid_drops_visitor_who_came_back_unpaid(tables):
    lpc = {r["visitor_id"] for r in attribution.last_paid_click(tables.sessions, tables.leads).collect()}
    lcp = {r["visitor_id"] for r in attribution.last_click_if_paid(tables.sessions, tables.leads).collect()}
    assert "v02" in lpc and "v02" not in lcp
    assert lcp < lpc


def test_campaign_daily_top(tables):
    assert rows(reports.campaign_daily_top(mart_of(tables), 15)) == [
        (D(2024, 3, 1), 3, "yandex", "cpc", "alpha", 100, 2, 2, 1500),
        (D(2024, 3, 3), 1, "telegram", "cpp", "gamma", None, 1, 1, 400),
        (D(2024, 3, 1), 2, "vk", "cpc", "beta", 1600, 2, 1, 350),
        (D(2024, 3, 2), 1, "vk", "cpm", "beta", 0, 1, 0, 200),
        (D(2024, 3, 2), 1, "yandex", "cpc", "alpha", 80, 0, 0, None),
        (D(2024, 3, 3), 1, "yandex", "cpc", None, None, 1, 0, None),
    ]


def test_top_n_cuts_the_same_order(tables):
    assert rows(reports.campaign_daily_top(mart_of(tables), 3)) == rows(reports.campaign_daily_top(mart_of(tables), 15))[:3]


def test_daily_source_kpis(tables):
    assert rows(reports.daily_source_kpis(mart_of(tables))) == [
        (D(2024, 3, 1), "yandex", dec("33.33"), dec("50.00"), dec("50.00"), dec("1400.00")),
        (D(2024, 3, 1), "vk", dec("800.00"), dec("800.00"), dec("1600.00"), dec("-78.13")),
        (D(2024, 3, 2), "vk", dec("0.00"), dec("0.00"), dec("0.00"), dec("0.00")),
        (D(2024, 3, 2), "yandex", dec("80.00"), dec("0.00"), dec("0.00"), dec("0.00")),
        (D(2024, 3, 3), "yandex", None, None, dec("0.00"), dec("0.00")),
    ]


def test_funnel_conversion(tables):
    f = funnel.campaign_funnel(attribution.last_paid_click(tables.sessions, tables.leads))
    assert rows(reports.funnel_conversion(f)) == [
        ("vk", 3, 3, 1, dec("100.00"), dec("33.33")),
        ("yandex", 5, 3, 2, dec("60.00"), dec("66.67")),
    ]


def test_daily_ad_spend(tables):
    assert rows(reports.daily_ad_spend(tables.feed_list)) == [
        (D(2024, 3, 1), "vk", 1600),
        (D(2024, 3, 1), "yandex", 100),
        (D(2024, 3, 2), "vk", 0),
        (D(2024, 3, 2), "yandex", 80),
        (D(2024, 3, 3), "yandex", 30),
        (D(2024, 3, 4), "yandex", 70),
    ]


def test_won_lead_lags_count_elapsed_days_and_ties(tables):
    lag_rows = lags.won_lead_lags(tables.sessions, tables.leads)
    assert sorted(r["lag_days"] for r in lag_rows.collect()) == [0, 1, 2, 3, 5, 5, 9]
    assert rows(reports.days_to_close(lag_rows, 0.9)) == [(9,)]


def test_channel_profit(tables):
    assert rows(reports.channel_profit(mart_of(tables))) == [
        ("yandex", 180, 1500, 1320),
        ("vk", 1600, 550, -1050),
    ]


def test_key_in_both_feeds_counts_twice_in_mart_but_not_in_funnel(spark):
    t = fixture_tables(spark, vk=VK_ROWS + [("2024-03-01 00:00:00", "yandex", "cpc", "alpha", 10)])
    mart = mart_of(t)
    costs = sorted(r["total_cost"] for r in mart.where("visit_date = '2024-03-01' AND utm_campaign = 'alpha'").collect())
    assert costs == [10, 100]
    assert rows(reports.channel_profit(mart))[0] == ("yandex", 190, 3000, 2810)
    f = funnel.campaign_funnel(attribution.last_paid_click(t.sessions, t.leads))
    assert rows(reports.funnel_conversion(f))[1] == ("yandex", 5, 3, 2, dec("60.00"), dec("66.67"))


def test_no_leads(spark):
    t = fixture_tables(spark, leads=[])
    f = funnel.campaign_funnel(attribution.last_paid_click(t.sessions, t.leads))
    conv = rows(reports.funnel_conversion(f))
    assert all(r[4] == dec("0.00") and r[5] is None for r in conv)
    assert all(r[5] == dec("0.00") for r in rows(reports.daily_source_kpis(mart_of(t))))
    assert rows(reports.days_to_close(lags.won_lead_lags(t.sessions, t.leads), 0.9)) == [(None,)]
    assert all(r[3] is None for r in rows(reports.channel_profit(mart_of(t))))


def test_zero_revenue_gives_minus_hundred_roi(spark):
    t = fixture_tables(spark, leads=LEAD_ROWS + [("v07", "L11", 0, "2024-03-02 12:00:00", "lost", 143)])
    kpis = {(r[0], r[1]): r for r in rows(reports.daily_source_kpis(mart_of(t)))}
    assert kpis[(D(2024, 3, 2), "yandex")][5] == dec("-100.00")


def test_null_visit_time_counts_as_latest(spark):
    t = fixture_tables(spark, sessions=SESSION_ROWS + [("v01", None, "vk", "cpc", "beta")])
    v01 = attribution.last_paid_click(t.sessions, t.leads).where("visitor_id = 'v01'").collect()
    assert len(v01) == 1 and v01[0]["visit_date"] is None and v01[0]["lead_id"] is None
    lag_rows = sorted(r["lag_days"] for r in lags.won_lead_lags(t.sessions, t.leads).collect())
    assert lag_rows == [0, 1, 2, 3, 5, 5, 9]


def test_null_visitors_form_one_visitor_counting_zero(spark):
    extra = [(None, "2024-03-05 10:00:00", "vk", "cpc", "beta"), (None, "2024-03-05 11:00:00", "vk", "cpc", "beta")]
    t = fixture_tables(spark, sessions=SESSION_ROWS + extra)
    mart = mart_of(t)
    new_day = mart.where("visit_date = '2024-03-05'").collect()
    assert len(new_day) == 1 and new_day[0]["visitors_count"] == 0
    kpi = [r for r in rows(reports.daily_source_kpis(mart)) if r[0] == D(2024, 3, 5)]
    assert kpi[0][2] == dec("0.00")


def test_empty_tables_keep_schemas(spark):
    t = fixture_tables(spark, sessions=[], leads=[], ya=[], vk=[])
    assert rows(reports.days_to_close(lags.won_lead_lags(t.sessions, t.leads), 0.9)) == [(None,)]
    mart = mart_of(t)
    assert mart.count() == 0
    assert reports.campaign_daily_top(mart, 15).columns[:2] == ["visit_date", "visitors_count"]
    assert rows(reports.channel_profit(mart)) == []
