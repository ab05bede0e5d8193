"""Spend response against a library's least squares; alerts, creatives and exports on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from fixture_tables import feed_df, fixture_tables, leads_df, sessions_df, write_tables

from clickcredit.plans import decisions, exports
from clickcredit.sources.published import latest_run

START = dt.date(2024, 4, 1)


def spend_rows(platform: str, spent: dict[int, int]):
    return [(f"{START + dt.timedelta(days=day)} 05:00:00", platform, "cpc", "alpha", money) for day, money in spent.items()]


def lead_rows(per_day: list[int]):
    days = [day for day, n in enumerate(per_day) for _ in range(n)]
    return [("v", f"L{k}", None, f"{START + dt.timedelta(days=day)} 23:59:59", None, 1) for k, day in enumerate(days)]


def test_spend_response_matches_least_squares(spark):
    rng = random.Random(8)
    size = 40
    ya = {day: rng.randrange(5000) for day in range(size) if day % 5}
    vk = {day: rng.randrange(3000) for day in range(size) if day % 3 or day in (0, size - 1)}
    created = [rng.randrange(9) for _ in range(size + 3)]
    leads = lead_rows(created)
    feeds = [feed_df(spark, spend_rows("yandex", ya), 1), feed_df(spark, spend_rows("vk", vk) + spend_rows("VK", {3: 9}), 500)]
    found = {r.utm_source: r for r in decisions.spend_response_model_of(leads_df(spark, leads + leads[:4]), feeds).collect()}

    days = range(6, size)
    x = np.array([[1, *(sum(s.get(d, 0) for d in range(day - 6, day + 1)) / 7 for s in (ya, vk))] for day in days])
    y = np.array([created[day] for day in days], float)
    solved = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ solved) ** 2).sum() / (len(days) - 3))
    for k, platform in enumerate(("yandex", "vk"), 1):
        assert found[platform].leads_per_rouble == pytest.approx(solved[k])
        assert found[platform].std_error == pytest.approx(errors[k])
        assert found[platform].days == len(days)


@pytest.mark.parametrize(
    "ya, vk, days, known",
    [
        ({0: 70, 20: 70}, {}, 15, False),  # one platform never spends
        ({k: k * k for k in range(12)}, {k: 3 * k * k for k in range(12)}, 6, False),  # both always move together
        ({k: k**3 for k in range(9)}, {k: k * k for k in range(9)}, 3, True),  # as many days as coefficients
        ({0: 5}, {1: 5}, 0, False),  # no day has a whole week behind it
        ({}, {}, 0, False),
    ],
)
def test_undetermined_spend_response(spark, ya, vk, days, known):
    feeds = [feed_df(spark, spend_rows("yandex", ya), 1), feed_df(spark, spend_rows("vk", vk), 500)]
    for r in decisions.spend_response_model_of(leads_df(spark, lead_rows([1, 2, 3, 4, 5, 6, 7, 9])), feeds).collect():
        assert (r.days, r.leads_per_rouble is not None, r.std_error) == (days, known, None)


def test_alerts_for_silence_and_for_change_after_equal_days(spark):
    steady = {day: 100 for day in range(14)}
    feeds = [
        feed_df(spark, spend_rows("yandex", {**steady, 14: 101}), 1),
        feed_df(spark, spend_rows("vk", steady), 500),
        feed_df(spark, spend_rows("partner", {day: 90 + 20 * (day % 2) for day in range(14)} | {14: 130}), 900),  # exactly three deviations
    ]
    found = decisions.campaign_anomaly_alerts_of(sessions_df(spark, []), feeds).collect()
    day = START + dt.timedelta(days=14)
    assert {tuple(r) for r in found} == {
        ("spend", day, "yandex", "cpc", "alpha", 101, 100.0),
        ("spend", day, "vk", "cpc", "alpha", 0, 100.0),
    }


def test_creatives_of_one_campaign_mirror_each_other(spark):
    rows = [("yandex", "cpc", None, "a" if k % 2 else None, f"v{k}", f"L{k}" if k % 2 and k % 3 else None) for k in range(200)]
    rows += [("vk", "cpc", "alone", "a", "w", None), ("yandex", "cpc", None, "a", None, None)]
    schema = "utm_source string, utm_medium string, utm_campaign string, content string, visitor_id string, lead_id string"
    found = {r.content: r for r in decisions.creative_conversion_test_of(spark.createDataFrame(rows, schema)).collect()}
    assert found["a"].z == pytest.approx(-found[None].z)
    assert (found["a"].verdict, found[None].verdict) == ("better", "worse")
    assert (found["a"].visitors, found["a"].leads, found["a"].other_visitors, found["a"].other_leads) == (100, 67, 100, 0)


def test_repaired_tables_need_no_repair(spark, scratch):
    # Made-up tags with stray capitals and white space of several kinds.
    dirty = [("v", "2024-03-01 09:00:00", " Yandex ", "CPC ", "ÄRA\n"), ("v", None, " ", None, "a  b")]
    tables = fixture_tables(spark, sessions=dirty + dirty, ya=[("2024-03-01 00:00:00", "yandex", "cpc", "ära", 60)])
    folder = write_tables(tables, f"{scratch}/tables")
    found = {tuple(r) for r in exports.campaign_tag_repair(spark, folder).collect()}
    assert found == {
        (" Yandex ", "CPC ", "ÄRA\n", "yandex", "cpc", "ära", 2, 0),
        (" ", None, "a  b", "", None, "a  b", 2, 0),
    }
    run = latest_run(spark, "campaign_tag_repair", folder)
    sessions, spend = spark.read.parquet(f"{run}/sessions"), spark.read.parquet(f"{run}/ad_spend")
    assert exports.tag_repairs_of(sessions, [spend]).isEmpty()
    assert sessions.columns == tables.sessions.columns and sessions.count() == 4
    assert {r.feed: r["count"] for r in spend.groupBy("feed").count().collect()} == {"ya_ads": 1, "vk_ads": 2}


def test_one_audience_list_per_platform(spark, scratch):
    visits = [("a", "2024-03-01 09:00:00", "vk", "cpc", None), ("a", None, "yandex", "cpc", None), ("b", None, "vk", "cpm", None)]
    leads = [("b", "L1", None, "2024-01-01 00:00:00", None, 143)]
    folder = write_tables(fixture_tables(spark, sessions=visits, leads=leads), f"{scratch}/tables")
    found = {(r.platform, r.visitor_id, r.last_paid_visit) for r in exports.retargeting_audience_export(spark, folder).collect()}
    assert found == {("vk", "a", dt.datetime(2024, 3, 1, 9)), ("yandex", "a", None)}
    run = latest_run(spark, "retargeting_audience_export", folder)
    for platform in ("vk", "yandex"):
        only = spark.read.csv(f"{run}/audiences/platform={platform}", header=True).collect()
        assert [r.visitor_id for r in only] == ["a"]


def test_budget_split_balances_campaigns_and_brings_more_leads(spark):
    # Made-up weeks: "strong" turns spend into leads better than "weak"; "quiet" has none, "past" spends nothing in the last week.
    rng = random.Random(5)
    spend, funnel = [], []
    for week in range(10):
        for name, gain in (("strong", 0.9), ("weak", 0.3), ("quiet", 0), ("past", 0.5)):
            money = rng.randrange(50, 5000)
            day = START + dt.timedelta(days=7 * week + rng.randrange(7) if week < 9 else 69)
            if name != "past" or week < 9:
                spend.append((f"{day} 03:00:00", "vk", "cpc", name, money))
            funnel.append((day, "vk", "cpc", name, round(gain * money**0.5)))
    spend.append((f"{START} 03:00:00", "vk", "cpc", None, 10**6))
    schema = "visit_date date, utm_source string, utm_medium string, utm_campaign string, leads_count long"
    feeds = [feed_df(spark, spend, 1), feed_df(spark, [], 900)]
    found = {r.utm_campaign: r for r in decisions.budget_reallocation_of(spark.createDataFrame(funnel, schema), feeds).collect()}

    assert set(found) == {"strong", "weak", "quiet"}
    assert sum(r.planned_spend for r in found.values()) == pytest.approx(sum(r.current_spend for r in found.values()))
    assert sum(r.planned_leads for r in found.values()) > sum(r.current_leads for r in found.values())
    assert found["strong"].planned_spend > found["weak"].planned_spend > found["quiet"].planned_spend > 0
    assert len({f"{r.marginal_leads:.9g}" for r in found.values()}) == 1
    # The simulated leads grow with the square root of spend.
    strong = found["strong"]
    assert strong.marginal_leads * strong.planned_spend / strong.planned_leads == pytest.approx(0.5, abs=0.051)

    unknown = decisions.budget_reallocation_of(spark.createDataFrame([], schema), feeds).collect()
    assert all((r.planned_spend, r.planned_leads, r.marginal_leads) == (r.current_spend, 0, 0) for r in unknown) and len(unknown) == 3
    assert decisions.budget_reallocation_of(spark.createDataFrame(funnel, schema), [feeds[1]]).isEmpty()


def test_only_new_purchases_are_uploaded(spark, scratch):
    visits = [("a", "2024-03-01 09:00:00", "vk", "cpc", None), ("a", "2024-03-02 09:00:00", "yandex", "cpm", None)]
    first = [("a", "L1", 5, "2024-03-01 09:00:00", "won", 142), ("a", "L1", 5, "2024-03-01 09:00:00", "won", 142)]
    more = [("a", "L2", None, "2024-03-03 00:00:00", "", 142), ("b", "L3", 1, "2024-03-03 00:00:00", "won", 142)]
    folder = f"{scratch}/tables"

    def uploaded():
        run = latest_run(spark, "offline_conversion_export", folder)
        return {(r.platform, r.lead_id) for r in exports.read_csv_report(spark, f"{run}/uploads", exports.CONVERSIONS).collect()}

    write_tables(fixture_tables(spark, sessions=visits, leads=first), folder)
    assert [r.lead_id for r in exports.offline_conversion_export(spark, folder).collect()] == ["L1"]
    assert uploaded() == {("vk", "L1")}
    write_tables(fixture_tables(spark, sessions=visits, leads=first + more), folder)
    found = {tuple(r) for r in exports.offline_conversion_export(spark, folder).collect()}
    day = dt.datetime(2024, 3, 1, 9)
    assert found == {
        ("vk", "L1", "a", day, day, 5),
        ("vk", "L2", "a", day, dt.datetime(2024, 3, 3), None),
        ("yandex", "L2", "a", day + dt.timedelta(days=1), dt.datetime(2024, 3, 3), None),
    }
    assert uploaded() == {("vk", "L2"), ("yandex", "L2")}
    exports.offline_conversion_export(spark, folder)
    assert uploaded() == set()
    write_tables(fixture_tables(spark, sessions=visits, leads=first + more + [("a", "L4", 2, "2024-03-01 10:00:00", "won", 142)]), folder)
    exports.offline_conversion_export(spark, folder)
    assert uploaded() == {("vk", "L4")}


def test_purge_keeps_totals_and_other_rows(spark, scratch):
    visits = [
        ("old", "2024-03-01 09:00:00", "vk", "cpc", None), ("back", "2024-03-01 10:00:00", "vk", "cpc", None),
        ("back", "2024-06-01 00:00:00", "search", "organic", None), ("untimed", None, "vk", "cpc", None),
        (None, "2024-03-01 10:00:00", "vk", "cpc", None), (None, "2024-03-01 10:00:00", "vk", "cpc", None),
        ("buyer", "2024-03-01 11:00:00", "vk", "cpc", None), ("later", "2024-07-02 11:00:00", "vk", "cpc", "x"),
    ]
    leads = [("old", "L1", 7, "2024-03-02 00:00:00", "won", 142), ("buyer", "L2", 9, "2024-06-05 00:00:00", "won", 142)]
    folder = write_tables(fixture_tables(spark, sessions=visits, leads=leads), f"{scratch}/tables")
    first = {tuple(r) for r in exports.inactive_visitor_purge(spark, folder).collect()}
    assert first == {(dt.date(2024, 3, 1), "vk", "cpc", None, 1, 1, 1, 7)}
    run = latest_run(spark, "inactive_visitor_purge", folder)
    kept = spark.read.parquet(f"{run}/sessions.parquet")
    assert sorted(str(r.visitor_id) for r in kept.collect()) == ["None", "None", "back", "back", "buyer", "later", "untimed"]
    assert [r.lead_id for r in spark.read.parquet(f"{run}/leads.parquet").collect()] == ["L2"]

    assert {tuple(r) for r in exports.inactive_visitor_purge(spark, run, archive=f"{run}/archive").collect()} == first
    # Three months later two more visitors of the same day are inactive.
    later = exports.inactive_visitor_purge(spark, run, "2024-07-01 00:00:00", f"{run}/archive")
    assert {tuple(r) for r in later.collect()} == {(dt.date(2024, 3, 1), "vk", "cpc", None, 3, 2, 2, 16)}
