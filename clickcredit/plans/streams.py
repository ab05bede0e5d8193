"""Streaming jobs run from the raw tables: each processes every row available, then stops.

Progress and state live below the shared folder, in a subfolder per source
folder, so running a job again continues where it stopped: files already
processed are not read again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.config import FEEDS
from clickcredit.session import source_dir
from clickcredit.sources.schemas import SESSIONS
from clickcredit.streaming import aggregates
from clickcredit.streaming.attribution import stream_attribution_from
from clickcredit.streaming.sources import stream_table


def streaming_last_paid_click(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Last-paid-click attribution kept current as visits and leads stream in."""
    root = source_dir(spark, "streaming_last_paid_click", data_dir)
    return stream_attribution_from(spark, data_dir, root, max_files_per_trigger).attribution()


def streaming_campaign_funnel(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily campaign funnel kept current as visits and leads stream in, moving visitors when needed."""
    root = source_dir(spark, "streaming_campaign_funnel", data_dir)
    return stream_attribution_from(spark, data_dir, root, max_files_per_trigger).funnel()


def streaming_session_dedup(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visit rows, each emitted once at its first arrival."""
    root = source_dir(spark, "streaming_session_dedup", data_dir)
    out = f"{root}/visits"
    aggregates.dedup_visit_stream(stream_table(spark, data_dir, "sessions", max_files_per_trigger), out, f"{root}/checkpoint")
    return spark.read.schema(SESSIONS).parquet(out)


def streaming_paid_visits_hourly(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paid visits per clock hour and source, updated by late rows."""
    root = source_dir(spark, "streaming_paid_visits_hourly", data_dir)
    out = f"{root}/hourly"
    aggregates.paid_visits_hourly_stream(
        stream_table(spark, data_dir, "sessions", max_files_per_trigger), out, f"{root}/checkpoint"
    )
    return spark.read.parquet(out).select("hour_start", "source", "visits")


def streaming_daily_ad_spend(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily spend per feed and source, maintained as spend rows stream in."""
    root = source_dir(spark, "streaming_daily_ad_spend", data_dir)
    out = f"{root}/daily"
    feeds = {name: stream_table(spark, data_dir, name, max_files_per_trigger) for name in FEEDS}
    aggregates.daily_ad_spend_stream(feeds, out, f"{root}/checkpoint")
    return spark.read.parquet(out).select("spend_day", "utm_source", "total_spent")
