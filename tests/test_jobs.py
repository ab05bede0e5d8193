"""Publishing jobs: what they store equals the direct results, and no run disturbs another one's tables."""

from __future__ import annotations

import datetime

import pytest
from fixture_tables import SESSION_ROWS, fixture_tables, write_tables

from clickcredit.operators import attribution
from clickcredit.plans import core, jobs
from clickcredit.sources import ingest
from clickcredit.sources.published import latest_run, published_run
from clickcredit.sources.schemas import SESSIONS
from clickcredit.sources.tables import load_tables


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def data_dir(spark, scratch) -> str:
    return write_tables(fixture_tables(spark), f"{scratch}/tables")


def test_dashboard_holds_the_direct_reports(spark, data_dir):
    manifest = jobs.dashboard_refresh(spark, data_dir).collect()
    direct = [core.daily_source_kpis, core.funnel_conversion, core.daily_ad_spend, core.days_to_close_p90, core.channel_profit]
    assert {r.report for r in manifest} == {report.__name__ for report in direct}
    for report in direct:
        (entry,) = [r for r in manifest if r.report == report.__name__]
        expected = rows(report(spark, data_dir))
        assert rows(spark.read.parquet(entry.path)) == expected and entry.rows == len(expected)
        assert entry.path == f"{latest_run(spark, 'dashboard_refresh', data_dir)}/{entry.report}"


def test_nightly_job_stopped_and_run_again(spark, data_dir, monkeypatch):
    first = jobs.nightly_attribution_job(spark, data_dir)
    before, expected = latest_run(spark, "nightly_attribution_job", data_dir), rows(core.campaign_mart(spark, data_dir))

    def stop(*_):
        raise RuntimeError("stopped between the two tables")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(jobs.funnel, "build_mart", stop)
        jobs.nightly_attribution_job(spark, data_dir)
    assert latest_run(spark, "nightly_attribution_job", data_dir) == before

    again = jobs.nightly_attribution_job(spark, data_dir)
    run = latest_run(spark, "nightly_attribution_job", data_dir)
    assert run > before
    assert rows(first) == rows(again) == rows(spark.read.parquet(f"{run}/campaign_mart")) == expected
    tables = load_tables(spark, data_dir)
    assert rows(spark.read.parquet(f"{run}/attribution")) == rows(attribution.last_paid_click(tables.sessions, tables.leads))


@pytest.mark.parametrize(
    "job",
    [core.attribute_last_paid_click, core.campaign_mart, core.campaign_daily_top, jobs.campaign_report_export, jobs.ingest_sessions],
)
def test_results_of_earlier_runs_stay_readable(spark, data_dir, scratch, job):
    smaller = write_tables(fixture_tables(spark, sessions=SESSION_ROWS[:3]), f"{scratch}/smaller")
    results = [job(spark, folder) for folder in (data_dir, smaller, data_dir)]
    first, other, again = map(rows, results)
    assert first == again != other


def test_session_ingest_keeps_incomplete_rows_apart(spark, data_dir):
    # Made-up visits without a visitor or a time, one of them twice.
    bad = [(None, datetime.datetime(2024, 3, 1, 9)), ("v99", None), ("v99", None)]
    extra = spark.createDataFrame([(*b, "p", "vk", "cpc", "beta", None) for b in bad], SESSIONS)
    extra.write.mode("append").parquet(f"{data_dir}/sessions.parquet")
    clean = jobs.ingest_sessions(spark, data_dir)
    quarantine = spark.read.parquet(f"{latest_run(spark, 'ingest_sessions', data_dir)}/sessions_quarantine")
    assert clean.count() == len(SESSION_ROWS)
    assert rows(quarantine) == rows(extra)


def test_lead_and_spend_ingest_store_each_row_once(spark, data_dir):
    tables = load_tables(spark, data_dir)
    for _ in range(2):
        assert rows(jobs.ingest_leads(spark, data_dir)) == rows(tables.leads)
        assert rows(jobs.ingest_ad_feeds(spark, data_dir)) == rows(ingest.unique_feed_rows(tables.feeds))


def test_only_complete_runs_are_named(spark, scratch):
    with published_run(spark, "some_job", scratch) as first:
        pass
    with pytest.raises(ValueError), published_run(spark, "some_job", scratch) as stopped:
        raise ValueError
    assert stopped != first == latest_run(spark, "some_job", scratch)
