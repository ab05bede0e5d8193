"""Attribution, funnel, spend and mart, and the seven reports, run from the raw tables.

Each function here takes ``(spark, data_dir)``: it reads the four raw tables
under ``data_dir`` with their declared schemas and returns the result as a
lazy DataFrame. Functions whose job is to publish something (the attribution
table, the campaign mart, the CSV exports) write it below the session's shared
folder (``spark.checkpoint.dir``), each run in a folder of its own, and return
what they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import attribution, funnel, lags
from clickcredit.plans import reports
from clickcredit.sources.published import published_run
from clickcredit.sources.schemas import ATTRIBUTION, CAMPAIGN_MART
from clickcredit.sources.sinks import read_csv_report, read_table_at, write_csv_report, write_table
from clickcredit.sources.tables import load_tables, scan_ad_feeds, scan_leads, scan_sessions


def _lpc(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.last_paid_click(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)


def _funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.campaign_funnel(_lpc(spark, data_dir))


def attribute_last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the last-paid-click attribution table and return it."""
    with published_run(spark, "attribute_last_paid_click", data_dir) as run:
        path = write_table(_lpc(spark, data_dir), f"{run}/attribution")
    return read_table_at(spark, path, ATTRIBUTION)


def attribute_last_click_if_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors credited only when their very latest visit was paid."""
    return attribution.last_click_if_paid(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per visit day and UTM tags."""
    return _funnel(spark, data_dir)


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per feed, day and UTM tags, feeds stacked."""
    return funnel.campaign_spend(scan_ad_feeds(spark, data_dir).values())


def campaign_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign mart for the reports to share and return it."""
    with published_run(spark, "campaign_mart", data_dir) as run:
        path = write_table(_mart(spark, data_dir), f"{run}/mart")
    return read_table_at(spark, path, CAMPAIGN_MART)


def won_lead_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from the latest paid visit to every won lead at or after it."""
    return lags.won_lead_lags(scan_sessions(spark, data_dir), scan_leads(spark, data_dir), keep=()).select(
        "visitor_id", "lead_id", "visit_date", "created_at", "lag_days"
    )


def _export_in_order(spark: SparkSession, data_dir: str, report: DataFrame, job: str) -> DataFrame:
    with published_run(spark, job, data_dir) as run:
        path = write_csv_report(report, f"{run}/csv", single_file=True)
    return read_csv_report(spark, path, report.schema)


def last_paid_click_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-n visitors by deal value whose latest visit was paid; exported as one ordered CSV file."""
    t_sessions, t_leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    top = reports.last_paid_click_top(attribution.last_click_if_paid(t_sessions, t_leads), n)
    return _export_in_order(spark, data_dir, top, "last_paid_click_top")


def campaign_daily_top(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Top-n campaign-days by revenue; exported as one ordered CSV file."""
    top = reports.campaign_daily_top(_mart(spark, data_dir), n)
    return _export_in_order(spark, data_dir, top, "campaign_daily_top")


def daily_source_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """cpu, cpl, cppu and roi per visit day and ad platform."""
    return reports.daily_source_kpis(_mart(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase conversion per ad platform."""
    return reports.funnel_conversion(_funnel(spark, data_dir))


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spend per day and source, per feed."""
    return reports.daily_ad_spend(scan_ad_feeds(spark, data_dir).values())


def days_to_close_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from last paid click within which 90% of won leads were created."""
    lag_rows = lags.won_lead_lags(scan_sessions(spark, data_dir), scan_leads(spark, data_dir), keep=())
    return reports.days_to_close(lag_rows, 0.9)


def channel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed cost, revenue and profit per ad platform."""
    return reports.channel_profit(_mart(spark, data_dir))
