"""Scheduled jobs: ingest, nightly attribution, dashboard refresh and BI export.

Jobs publish below the session's shared folder (``spark.checkpoint.dir``), each
run in a folder of its own, so a run never disturbs readers of an earlier one.
:func:`clickcredit.sources.published.latest_run` names the last complete run of a
job; a run that was stopped half-way is never named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators import attribution, funnel, lags
from clickcredit.plans import reports
from clickcredit.sources import ingest
from clickcredit.sources.published import published_run
from clickcredit.sources.schemas import ATTRIBUTION, CAMPAIGN_MART
from clickcredit.sources.sinks import read_csv_report, read_table_at, write_csv_report, write_table
from clickcredit.sources.tables import Tables, load_tables


def publish_attribution_and_mart(spark: SparkSession, tables: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the attribution table, then the mart computed from it; return both as read back.

    The mart is derived from the written attribution table, which cuts the
    lineage and lets every later report reuse the stored result.
    """
    attr_path = write_table(attribution.last_paid_click(tables.sessions, tables.leads), f"{out_dir}/attribution")
    attributed = read_table_at(spark, attr_path, ATTRIBUTION)
    mart_path = write_table(funnel.build_mart(attributed, tables.feed_list), f"{out_dir}/campaign_mart")
    return attributed, read_table_at(spark, mart_path, CAMPAIGN_MART)


def nightly_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables, publish the attribution table and campaign mart, return the mart."""
    tables = load_tables(spark, data_dir)
    with published_run(spark, "nightly_attribution_job", data_dir) as run:
        _, mart = publish_attribution_and_mart(spark, tables, run)
    return mart


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five dashboard reports from the raw tables and publish them as one set.

    Returns the manifest of the published set: report name, row count and path.
    """
    tables = load_tables(spark, data_dir)
    with published_run(spark, "dashboard_refresh", data_dir) as run:
        return _publish_dashboard(spark, tables, run)


def _publish_dashboard(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    attributed, mart = publish_attribution_and_mart(spark, tables, out)
    built = {
        "daily_source_kpis": reports.daily_source_kpis(mart),
        "funnel_conversion": reports.funnel_conversion(funnel.campaign_funnel(attributed)),
        "daily_ad_spend": reports.daily_ad_spend(tables.feed_list),
        "days_to_close_p90": reports.days_to_close(lags.won_lead_lags(tables.sessions, tables.leads, keep=())),
        "channel_profit": reports.channel_profit(mart),
    }
    entries = []
    for name, report in built.items():
        path = write_table(report, f"{out}/{name}")
        entries.append(read_table_at(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        ))
    manifest = entries[0]
    for e in entries[1:]:
        manifest = manifest.unionByName(e)
    manifest_path = write_table(manifest.coalesce(1), f"{out}/_manifest")
    return read_table_at(spark, manifest_path)


def campaign_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole campaign mart as CSV (header, empty field for NULL) and return it read back."""
    t = load_tables(spark, data_dir)
    mart = funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)
    with published_run(spark, "campaign_report_export", data_dir) as run:
        path = write_csv_report(mart, f"{run}/csv")
    return read_csv_report(spark, path, CAMPAIGN_MART)


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits into a clean table, quarantining rows without visitor or time."""
    with published_run(spark, "ingest_sessions", data_dir) as run:
        return ingest.ingest_sessions_to(spark, data_dir, run)


def ingest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM export into a table with one row per lead."""
    with published_run(spark, "ingest_leads", data_dir) as run:
        return ingest.ingest_leads_to(spark, data_dir, run)


def ingest_ad_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both spend feeds into one table labelled by feed, without repeated rows."""
    with published_run(spark, "ingest_ad_feeds", data_dir) as run:
        return ingest.ingest_ad_feeds_to(spark, data_dir, run)
