"""Further cuts of the attribution: unit costs, conversion, ROI and revenue by other keys.

All of these re-aggregate the campaign mart, the funnel or the attribution
table; none rescans visits more than the attribution already does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS, WON_STATUS
from clickcredit.functions.dates import calendar_day, month_start, week_start
from clickcredit.functions.predicates import is_platform, is_purchase
from clickcredit.functions.ratios import cost_per, exact_ratio, roi, share_of
from clickcredit.operators import attribution, funnel, lags
from clickcredit.operators.ordering import number_rows
from clickcredit.plans import reports
from clickcredit.sources.schemas import MART_COLUMNS
from clickcredit.sources.tables import load_tables, scan_leads, scan_sessions

UTM = ["utm_source", "utm_medium", "utm_campaign"]


# ---------------------------------------------------------------- DataFrame functions


def campaign_kpis_of(mart: DataFrame) -> DataFrame:
    """Summed funnel, cost and revenue with unit costs and ROI per campaign, all sources."""
    sums = mart.groupBy(*UTM).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("revenue"),
    )
    return sums.select(
        *UTM,
        "visitors_count",
        "leads_count",
        "purchases_count",
        "total_cost",
        "revenue",
        cost_per("total_cost", "visitors_count").alias("cpu"),
        cost_per("total_cost", "leads_count").alias("cpl"),
        cost_per("total_cost", "purchases_count").alias("cppu"),
        roi("revenue", "total_cost").alias("roi"),
    )


def weekly_source_kpis_of(mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Unit costs and ROI per ISO week (Monday) and ad platform."""
    weekly = mart.withColumn("week_start", week_start("visit_date"))
    keys = ["week_start", "utm_source"]
    return reports.unit_costs(reports.platform_sums(weekly, keys, platforms), keys)


def roi_by_medium_of(mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    sums = (
        mart.where(is_platform("utm_source", platforms))
        .groupBy("utm_source", "utm_medium")
        .agg(F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("total_revenue"))
    )
    return sums.select("utm_source", "utm_medium", "total_cost", "total_revenue", roi("total_revenue", "total_cost").alias("roi"))


def top_campaign_days_by_roi_of(mart: DataFrame, n: int = 20) -> DataFrame:
    """The n campaign-days with the highest ROI among those with positive spend."""
    spent = mart.where(F.col("total_cost") > 0)
    gain = F.coalesce(F.col("revenue"), F.lit(0)) - F.col("total_cost")
    rows = spent.select(
        "visit_date", *UTM, "total_cost", "revenue", exact_ratio(gain, F.col("total_cost"), percent=True).alias("roi")
    )
    order = [F.col("roi").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ["visit_date", *UTM, "total_cost"]]
    return rows.orderBy(*order).limit(n)


def campaign_roi_rank_of(kpis: DataFrame) -> DataFrame:
    """Rank campaigns by ROI within their source; equal ROIs share a rank."""
    w = Window.partitionBy("utm_source").orderBy(F.col("roi").desc())
    return kpis.select(*UTM, "roi", F.rank().over(w).cast("long").alias("roi_rank"))


def attributed_revenue_share_of(funnel_rows: DataFrame) -> DataFrame:
    """Each source's revenue and its share of all attributed revenue."""
    by_source = funnel_rows.groupBy("utm_source").agg(F.sum("revenue").alias("revenue"))
    total = by_source.select(F.sum("revenue")).scalar()
    return by_source.select("utm_source", "revenue", share_of(F.col("revenue"), total).alias("revenue_share"))


def lead_status_breakdown_of(attributed: DataFrame) -> DataFrame:
    return (
        attributed.where(F.col("lead_id").isNotNull())
        .groupBy("utm_source", "status_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum("amount").alias("amount_sum"))
    )


def revenue_by_lead_day_of(attributed: DataFrame, won: int = WON_STATUS) -> DataFrame:
    return (
        attributed.where(F.col("lead_id").isNotNull())
        .groupBy(calendar_day("created_at").alias("lead_day"), "utm_source")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count(F.when(is_purchase(won=won), F.lit(1))).alias("purchases"),
            F.sum("amount").alias("revenue"),
        )
    )


def landing_page_conversion_of(attributed_with_page: DataFrame, won: int = WON_STATUS) -> DataFrame:
    return attributed_with_page.groupBy("landing_page").agg(
        F.count("visitor_id").alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.count(F.when(is_purchase(won=won), F.lit(1))).alias("purchases"),
    )


def content_performance_of(attributed_with_content: DataFrame) -> DataFrame:
    return attributed_with_content.groupBy("utm_source", "content").agg(
        F.count("visitor_id").alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.sum("amount").alias("revenue"),
    )


def attribution_model_comparison_of(lpc: DataFrame, lcp: DataFrame) -> DataFrame:
    """Visitors, leads and revenue per source under both last-click models, side by side.

    One pass over the stacked models with conditional aggregates; no join.
    """
    both = lpc.select("utm_source", "visitor_id", "lead_id", "amount", F.lit("lpc").alias("_model")).unionByName(
        lcp.select("utm_source", "visitor_id", "lead_id", "amount", F.lit("lcp").alias("_model"))
    )

    def measures(model):
        hit = F.col("_model") == model
        return [
            F.count(F.when(hit, F.col("visitor_id"))).alias(f"visitors_{model}"),
            F.count(F.when(hit, F.col("lead_id"))).alias(f"leads_{model}"),
            F.sum(F.when(hit, F.col("amount"))).alias(f"revenue_{model}"),
        ]

    return both.groupBy("utm_source").agg(*measures("lpc"), *measures("lcp"))


def days_to_close_by_source_of(lag_rows: DataFrame, fraction: float = 0.9) -> DataFrame:
    return lag_rows.groupBy(F.col("source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("won_leads"), lags.percentile_disc("lag_days", fraction).alias("days_for_close")
    )


def lead_lag_histogram_of(lag_rows: DataFrame) -> DataFrame:
    """Pairs per whole-day lag with the cumulative share of pairs up to that lag.

    The running sum runs over the histogram (one row per distinct lag in days),
    not over the pairs.
    """
    hist = lag_rows.groupBy("lag_days").agg(F.count(F.lit(1)).alias("pairs"))
    total = hist.select(F.sum("pairs")).scalar()
    running = F.sum("pairs").over(Window.orderBy(F.col("lag_days").asc_nulls_first()))
    return hist.select("lag_days", "pairs", (running.cast("double") / total.cast("double")).alias("cumulative_share"))


def channel_profit_monthly_of(mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    monthly = mart.where(is_platform("utm_source", platforms)).withColumn("month_start", month_start("visit_date"))
    return reports.channel_totals(monthly, ["month_start", "utm_source"])


def source_cpu_moving_average_of(mart: DataFrame, platforms=AD_PLATFORMS, days: int = 7) -> DataFrame:
    """Trailing ``days``-day cost per attributed visitor, per day with mart rows and ad platform."""
    daily = (
        mart.where(is_platform("utm_source", platforms))
        .groupBy("visit_date", "utm_source")
        .agg(F.sum("total_cost").alias("C"), F.sum("visitors_count").alias("V"))
        .withColumn("_day", F.unix_date("visit_date"))
    )
    trailing = Window.partitionBy("utm_source").orderBy("_day").rangeBetween(-(days - 1), 0)
    # A day that is NULL is within no span of days, so its trailing sums cover no rows (NULL),
    # whereas a range frame would gather all NULL days of the source together.
    return daily.select(
        "visit_date",
        "utm_source",
        F.when(
            F.col("visit_date").isNotNull(), cost_per(F.sum("C").over(trailing), F.sum("V").over(trailing))
        ).alias("cpu_7d"),
    )


def campaign_daily_full_of(mart: DataFrame) -> DataFrame:
    """Every mart row in report order with its 1-based position."""
    return number_rows(mart.select(*MART_COLUMNS), reports.campaign_day_order(), "row_no")


def visitor_lead_multiplicity_of(attributed: DataFrame, leads: DataFrame) -> DataFrame:
    """Credited visitors with two or more leads eligible for their last paid click."""
    a = attributed.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visitor_id", "visit_date", F.col("lead_id").alias("credited_lead_id")
    )
    lead = leads.select(F.col("visitor_id").alias("lead_visitor_id"), "lead_id", "created_at")
    eligible = a.join(lead, (a.visitor_id == lead.lead_visitor_id) & (lead.created_at >= a.visit_date), "inner")
    counted = eligible.groupBy("visitor_id", "credited_lead_id").agg(F.countDistinct("lead_id").alias("eligible_leads"))
    return counted.where(F.col("eligible_leads") >= 2).select("visitor_id", "eligible_leads", "credited_lead_id")


# ---------------------------------------------------------------- runners (spark, data_dir)


def _mart(spark, data_dir):
    t = load_tables(spark, data_dir)
    return funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)


def _lpc(spark, data_dir, **kw):
    return attribution.last_paid_click(scan_sessions(spark, data_dir), scan_leads(spark, data_dir), **kw)


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit costs and ROI per campaign over the whole period, all sources."""
    return campaign_kpis_of(_mart(spark, data_dir))


def weekly_source_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit costs and ROI per ISO week and ad platform."""
    return weekly_source_kpis_of(_mart(spark, data_dir))


def daily_source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per visit day and ad platform."""
    f = funnel.campaign_funnel(_lpc(spark, data_dir))
    return reports.conversion_rates(f.where(is_platform("utm_source")), ["visit_date", "utm_source"])


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per campaign over the whole period, all sources."""
    return reports.conversion_rates(funnel.campaign_funnel(_lpc(spark, data_dir)), UTM)


def roi_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed cost, revenue and ROI per ad platform and medium."""
    return roi_by_medium_of(_mart(spark, data_dir))


def top_campaign_days_by_roi(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n campaign-days with the highest ROI among those with spend."""
    return top_campaign_days_by_roi_of(_mart(spark, data_dir), n)


def campaign_roi_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns ranked by ROI within their source."""
    return campaign_roi_rank_of(campaign_kpis_of(_mart(spark, data_dir)))


def attributed_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's share of all attributed revenue."""
    return attributed_revenue_share_of(funnel.campaign_funnel(_lpc(spark, data_dir)))


def lead_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited leads per source and CRM status."""
    return lead_status_breakdown_of(_lpc(spark, data_dir))


def revenue_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited leads, purchases and revenue booked to the lead's creation day."""
    return revenue_by_lead_day_of(_lpc(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed visitors, leads and purchases per landing page of the last paid click."""
    return landing_page_conversion_of(_lpc(spark, data_dir, keep=("landing_page",), extra_tiebreak=("landing_page",)))


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed visitors, leads and revenue per ad creative of the last paid click."""
    return content_performance_of(_lpc(spark, data_dir, keep=("content",), extra_tiebreak=("content",)))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, leads and revenue per source under last-paid-click and last-click-if-paid."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return attribution_model_comparison_of(
        attribution.last_paid_click(sessions, leads), attribution.last_click_if_paid(sessions, leads)
    )


def days_to_close_p90_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """90th-percentile days from last paid click to won lead, per source of that click."""
    return days_to_close_by_source_of(lags.won_lead_lags(scan_sessions(spark, data_dir), scan_leads(spark, data_dir)))


def lead_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-lead pairs per whole-day lag from the last paid click, with cumulative share."""
    return lead_lag_histogram_of(lags.won_lead_lags(scan_sessions(spark, data_dir), scan_leads(spark, data_dir)))


def channel_profit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed cost, revenue and profit per month and ad platform."""
    return channel_profit_monthly_of(_mart(spark, data_dir))


def source_cpu_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing cost per attributed visitor per ad platform."""
    return source_cpu_moving_average_of(_mart(spark, data_dir))


def campaign_daily_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaign-days in report order, numbered, for a BI extract."""
    return campaign_daily_full_of(_mart(spark, data_dir))


def visitor_lead_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited visitors whose last paid click had several eligible leads."""
    leads = scan_leads(spark, data_dir)
    return visitor_lead_multiplicity_of(attribution.last_paid_click(scan_sessions(spark, data_dir), leads), leads)



def first_paid_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor credited to their earliest timed paid visit and the first lead at or after it."""
    return attribution.first_paid_click(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))
