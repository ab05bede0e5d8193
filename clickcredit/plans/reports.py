"""The seven attribution reports, as functions of DataFrames.

``campaign_daily_top`` / ``daily_source_kpis`` / ``channel_profit`` take a
prebuilt campaign mart and ``funnel_conversion`` a prebuilt funnel, so that a
caller can build (and persist) the shared stage once and derive every report
from it. ``funnel_conversion`` deliberately uses the funnel rather than the
mart: a key present in both spend feeds appears twice in the mart and would be
counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_platform
from clickcredit.functions.ratios import cost_per, percent_of, profit, roi
from clickcredit.operators.lags import percentile_disc
from clickcredit.sources.schemas import ATTRIBUTION_COLUMNS, MART_COLUMNS


def campaign_day_order():
    """Row order of the campaign-day reports: highest revenue first."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_campaign").desc_nulls_first(),
        F.col("visitors_count").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("total_cost").asc_nulls_last(),
    ]


def last_paid_click_top(attributed_if_paid: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-value visitors whose latest visit was paid (visit day, not time)."""
    rows = attributed_if_paid.select(
        *[calendar_day("visit_date").alias(c) if c == "visit_date" else F.col(c) for c in ATTRIBUTION_COLUMNS]
    )
    order = [F.col("amount").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("visit_date", "utm_source", "utm_medium", "utm_campaign", "visitor_id")
    ]
    return rows.orderBy(*order).limit(n)


def campaign_daily_ordered(mart: DataFrame) -> DataFrame:
    """The whole mart in report order (highest revenue first)."""
    return mart.select(*MART_COLUMNS).orderBy(*campaign_day_order())


def campaign_daily_top(mart: DataFrame, n: int = 15) -> DataFrame:
    """The n highest-revenue campaign-days with funnel counts and same-day cost."""
    return campaign_daily_ordered(mart).limit(n)


def platform_sums(mart: DataFrame, keys, platforms=AD_PLATFORMS) -> DataFrame:
    """Re-sum mart rows of the ad platforms to coarser ``keys``."""
    return (
        mart.where(is_platform("utm_source", platforms))
        .groupBy(*keys)
        .agg(
            F.sum("visitors_count").alias("V"),
            F.sum("leads_count").alias("L"),
            F.sum("purchases_count").alias("P"),
            F.sum("total_cost").alias("C"),
            F.sum("revenue").alias("R"),
        )
    )


def unit_costs(sums: DataFrame, keys) -> DataFrame:
    """cpu, cpl, cppu and roi from V, L, P, C, R group sums."""
    return sums.select(
        *keys,
        cost_per("C", "V").alias("cpu"),
        cost_per("C", "L").alias("cpl"),
        cost_per("C", "P").alias("cppu"),
        roi("R", "C").alias("roi"),
    )


def daily_source_kpis(mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Cost per visitor, lead and paying user, and ROI, per visit day and ad platform."""
    keys = ["visit_date", "utm_source"]
    return unit_costs(platform_sums(mart, keys, platforms), keys).orderBy(
        F.col("visit_date").asc_nulls_last(), F.col("roi").desc_nulls_last(), F.col("utm_source").asc_nulls_last()
    )


def conversion_rates(funnel: DataFrame, keys) -> DataFrame:
    """Summed funnel counts with click-to-lead and lead-to-paid percentages per ``keys``."""
    sums = funnel.groupBy(*keys).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
    )
    return sums.select(
        *keys,
        "visitors_count",
        "leads_count",
        "purchases_count",
        percent_of("leads_count", "visitors_count").alias("click_to_lead"),
        percent_of("purchases_count", "leads_count").alias("lead_to_paid"),
    )


def funnel_conversion(funnel: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase conversion per ad platform over the whole period."""
    return conversion_rates(funnel.where(is_platform("utm_source", platforms)), ["utm_source"]).orderBy(
        F.col("lead_to_paid").asc_nulls_last(), F.col("utm_source").asc_nulls_last()
    )


def daily_ad_spend(feeds) -> DataFrame:
    """All spend per calendar day and source, per feed, feeds stacked without merging."""
    per_feed = [
        f.groupBy(calendar_day("campaign_date").alias("spend_day"), "utm_source").agg(
            F.sum("daily_spent").alias("total_spent")
        )
        for f in feeds
    ]
    return reduce(DataFrame.unionByName, per_feed).orderBy(
        F.col("spend_day").asc_nulls_last(), F.col("utm_source").asc_nulls_last()
    )


def days_to_close(lags: DataFrame, fraction: float = 0.9) -> DataFrame:
    """One row: the lag at sorted position ceil(fraction * n); NULL when there is no lag."""
    return lags.agg(percentile_disc("lag_days", fraction).alias("days_for_close"))


def channel_totals(mart: DataFrame, keys) -> DataFrame:
    """Attributed cost, revenue and profit per ``keys`` over mart rows."""
    sums = mart.groupBy(*keys).agg(F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("total_revenue"))
    return sums.select(*keys, "total_cost", "total_revenue", profit("total_revenue", "total_cost").alias("profit"))


def channel_profit(mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Attributed cost, revenue and profit per ad platform (spend with no credited visitor excluded)."""
    return channel_totals(mart.where(is_platform("utm_source", platforms)), ["utm_source"]).orderBy(
        F.col("utm_source").desc_nulls_last()
    )
