"""Ingest jobs: load raw exports into clean tables.

Each job reads with the declared schema (failing on missing or mistyped
columns), removes repeated rows, and overwrites its output tables as a whole,
so a run stopped at any point and started again leaves exactly one copy of
every row. Values are kept as they are: no trimming, case folding or Unicode
normalisation, because the reports match tags exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.sources.schemas import AD_FEED, LEADS, SESSIONS
from clickcredit.sources.sinks import read_table_at, write_table
from clickcredit.sources.tables import scan_ad_feeds, scan_leads, scan_sessions

FEED_TABLE_COLUMNS = ["feed", *AD_FEED.fieldNames()]


def together(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by all their columns, so that equal rows share a partition.

    Grouped by all columns, they need no second shuffle, and no task first gathers the mostly
    different rows of a whole file split in memory only to find few repeats. Many copies of
    one row meet in one task, which counts them as they come and keeps one.
    """
    return rows.repartition(*rows.columns)


def split_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct visits, quarantined rows lacking visitor_id or visit_date)."""
    complete = F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    return together(sessions.where(complete)).distinct(), sessions.where(~complete)


def unique_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id (rows sharing a lead_id are copies of one lead)."""
    return leads.dropDuplicates(["lead_id"])


def unique_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Both feeds in one table labelled by feed, one row per feed, ad_id and campaign_date."""
    tagged = [df.select(F.lit(name).alias("feed"), *df.columns) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, tagged).dropDuplicates(["feed", "ad_id", "campaign_date"])


def ingest_sessions_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write clean visits to ``out_dir/sessions`` and incomplete rows to ``out_dir/sessions_quarantine``."""
    clean, quarantine = split_sessions(scan_sessions(spark, data_dir))
    write_table(quarantine, f"{out_dir}/sessions_quarantine")
    path = write_table(clean, f"{out_dir}/sessions")
    return read_table_at(spark, path, SESSIONS)


def ingest_leads_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    path = write_table(unique_leads(scan_leads(spark, data_dir)), f"{out_dir}/leads")
    return read_table_at(spark, path, LEADS).select(*LEADS.fieldNames())


def ingest_ad_feeds_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    path = write_table(unique_feed_rows(scan_ad_feeds(spark, data_dir)), f"{out_dir}/ad_spend")
    return read_table_at(spark, path).select(*FEED_TABLE_COLUMNS)
