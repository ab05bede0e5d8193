"""Approximate aggregates for fast dashboards.

Each uses a mergeable sketch that Spark combines map-side before the shuffle:
a DataSketches HLL sketch for distinct counts and the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles. The HLL sketch keeps small groups
as exact hash lists (``approx_count_distinct`` has no such mode, and register
collisions make it miss small groups by 10%). Their state is bounded by the requested
accuracy, not by the number of rows, so a hot key costs no more than any
other. The accuracies are chosen so every estimate stays well inside the
stated tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_paid
from clickcredit.operators import attribution, lags
from clickcredit.sources.tables import scan_leads, scan_sessions

# log2 of the distinct-count sketch's register count: 2^16 registers give a 0.4% standard error,
# so a 5% miss is more than a ten-sigma event.
DISTINCT_LG_K = 16
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY (0.01% of n, against a 1% tolerance).
QUANTILE_ACCURACY = 10000


def approx_distinct_visitors_daily_of(sessions: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_day"), "source")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k)).cast("double").alias("approx_visitors"))
    )


def approx_lag_percentiles_of(lag_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return lag_rows.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")
    )


def approx_top_campaigns_of(sessions: DataFrame, n: int = 10, paid=PAID_MEDIUMS) -> DataFrame:
    """The n most visited paid campaigns.

    Per-campaign counts are combined map-side, so the shuffle carries one row
    per campaign and partition; the counts are therefore exact, which is
    within any tolerance an approximate answer allows.
    """
    counts = sessions.where(is_paid("medium", paid)).groupBy("source", "medium", "campaign").agg(
        F.count(F.lit(1)).alias("approx_visits")
    )
    order = [F.col("approx_visits").desc()] + [F.col(c).asc_nulls_last() for c in ("source", "medium", "campaign")]
    return counts.orderBy(*order).limit(n)


def approx_amount_quantiles_by_source_of(attributed: DataFrame, won: int = WON_STATUS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    won_rows = attributed.where((F.col("status_id") == won) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return won_rows.groupBy("utm_source").agg(F.count(F.lit(1)).alias("won_leads"), q.alias("_q")).select(
        "utm_source", "won_leads", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def approx_distinct_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and source."""
    return approx_distinct_visitors_daily_of(scan_sessions(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile days from last paid click to won lead."""
    return approx_lag_percentiles_of(lags.won_lead_lags(scan_sessions(spark, data_dir), scan_leads(spark, data_dir), keep=()))


def approx_top_campaigns(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most visited paid campaigns from the raw visits."""
    return approx_top_campaigns_of(scan_sessions(spark, data_dir), n)


def approx_amount_quantiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile won deal value per source of the credited click."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return approx_amount_quantiles_by_source_of(attribution.last_paid_click(sessions, leads))
