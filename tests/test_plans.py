"""Physical plans: filters reach the scan, the hot-key window is limited before the shuffle,
no Python UDF, Cartesian product or nested-loop join; results do not depend on partitioning
or the session time zone."""

from __future__ import annotations

import pytest

from clickcredit.operators import attribution, funnel, lags
from clickcredit.operators.ordering import number_rows, number_within_groups
from clickcredit.plans import audits, reports
from clickcredit.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return load_tables(spark, sf001)


def test_mart_plan_shape(spark, raw):
    mart = funnel.build_mart(attribution.last_paid_click(raw.sessions, raw.leads), raw.feed_list)
    text = plan_text(mart)
    assert "WindowGroupLimit" in text and "Partial" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    assert "PushedFilters: [In(medium" in text


def test_scan_reads_only_needed_columns(spark, raw):
    text = plan_text(reports.daily_ad_spend(raw.feed_list))
    assert "ReadSchema: struct<utm_source:string,campaign_date:timestamp_ntz,daily_spent:bigint>" in text


def test_lag_join_is_an_equi_join(raw):
    text = plan_text(lags.won_lead_lags(raw.sessions, raw.leads))
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_results_independent_of_partitioning_and_time_zone(spark, raw):
    def run():
        mart = funnel.build_mart(attribution.last_paid_click(raw.sessions, raw.leads), raw.feed_list)
        return sorted(map(tuple, reports.daily_source_kpis(mart).collect()), key=repr), sorted(
            map(tuple, lags.won_lead_lags(raw.sessions, raw.leads).collect()), key=repr
        )

    baseline = run()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_number_rows_matches_a_single_partition_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).selectExpr("id % 97 as a", "id % 13 as b", "id").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = [tuple(r) for r in number_rows(df, order).collect()]
    expected = [tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*").orderBy("row_no").collect()]
    assert got == expected


def test_number_within_groups_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    # A group with most rows (spread over many sorted partitions), small groups, a NULL group, repeated rows.
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(rng.choice(keys), rng.randrange(50), rng.choice(["x", "y", None])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, t int, tag string")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        from pyspark.sql import functions as F

        order = [F.col("g").asc(), F.col("t").asc(), F.col("tag").asc_nulls_last()]
        got = number_within_groups(df, "g", order, name="pos", size="n").collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    expected = []
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2] is None, r[2] or ""))
        expected += [(*r, i + 1, len(members)) for i, r in enumerate(members)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_attribution_properties(raw):
    lpc = attribution.last_paid_click(raw.sessions, raw.leads)
    lcp = attribution.last_click_if_paid(raw.sessions, raw.leads)
    rows = lpc.collect()
    ids = [r["visitor_id"] for r in rows]
    assert len(ids) == len(set(ids))
    by_id = {r["visitor_id"]: tuple(r) for r in rows}
    for r in lcp.collect():
        assert by_id[r["visitor_id"]] == tuple(r)
    f = funnel.campaign_funnel(lpc).collect()
    assert all(r["purchases_count"] <= r["leads_count"] for r in f)


def _trailing_cpu(rows, day, source, days=7):
    """The contract of the trailing cost per visitor, read literally: sums over the rows of the source
    whose day lies in the span (NULL days lie in no span); 0 when visitors sum to 0, NULL when cost is NULL."""
    import decimal

    inside = [r for r in rows if r[2] == source and day is not None and r[0] is not None and 0 <= (day - r[0]).days < days]
    costs = [r[5] for r in inside if r[5] is not None]
    cost = sum(costs) if costs else None
    visitors = sum(r[1] for r in inside) if inside else None
    if visitors == 0:
        return decimal.Decimal("0.00")
    if cost is None or visitors is None:
        return None
    return (decimal.Decimal(cost) / decimal.Decimal(visitors)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_trailing_cost_per_visitor_matches_its_definition(spark):
    import datetime as dt

    from clickcredit.plans.kpis import source_cpu_moving_average_of
    from clickcredit.sources.schemas import CAMPAIGN_MART

    d = dt.date(2024, 4, 1)
    # visit_date, visitors_count, utm_source, utm_medium, utm_campaign, total_cost, leads, purchases, revenue
    rows = [
        (d, 3, "vk", "cpc", "a", 100, 0, 0, None),
        (d + dt.timedelta(days=2), 0, "vk", "cpc", "b", None, 0, 0, None),  # no visitors, no cost
        (d + dt.timedelta(days=6), 2, "vk", "cpm", "a", 7, 1, 0, 5),  # the first day is still in its span
        (d + dt.timedelta(days=7), 1, "vk", "cpc", "a", None, 0, 0, None),  # the first day has left the span
        (d + dt.timedelta(days=20), 0, "vk", "cpc", "a", None, 0, 0, None),  # a span with no visitors
        (None, 0, "vk", "cpc", "a", None, 0, 0, None),  # the NULL-visitor row of a paid visit without a time
        (None, 4, "yandex", "cpc", "z", None, 0, 0, None),
        (d, 5, "yandex", "cpc", "z", 11, 0, 0, None),
        (d, 1, "telegram", "tg", "t", 9, 0, 0, None),  # not an ad platform
    ]
    mart = spark.createDataFrame(rows, CAMPAIGN_MART)
    got = {(r.visit_date, r.utm_source): r.cpu_7d for r in source_cpu_moving_average_of(mart).collect()}
    keys = {(r[0], r[2]) for r in rows if r[2] in ("vk", "yandex")}
    assert got == {(day, source): _trailing_cpu(rows, day, source) for day, source in keys}
    assert got[(None, "vk")] is None and got[(d + dt.timedelta(days=20), "vk")] == 0


def test_lead_credit_scans_visits_once(tables):
    plan = attribution.last_paid_click(tables.sessions, tables.leads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [row_number") == 1 and "Union" not in plan


def test_visit_checks_gather_no_rows_before_equal_ones_are_together(spark, tables, capsys):
    audits.sessions_quality_report_of(tables.sessions).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan.split("hashpartitioning")[-1]
