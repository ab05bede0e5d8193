"""Raw volume reports over visits, leads and spend (no attribution involved)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_paid, is_paid_flag
from clickcredit.sources.tables import scan_ad_feeds, scan_leads, scan_sessions

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def _tagged_feeds(feeds: dict) -> DataFrame:
    """Both feeds stacked with a ``feed`` column naming the table each row came from."""
    return reduce(DataFrame.unionByName, [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()])


# ---------------------------------------------------------------- DataFrame functions


def daily_visit_volume_of(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(calendar_day("visit_date").alias("visit_day"), "source", "medium").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("visitor_id").alias("visitors")
    )


def daily_lead_volume_of(leads: DataFrame) -> DataFrame:
    return (
        leads.dropDuplicates(["lead_id"])
        .groupBy(calendar_day("created_at").alias("lead_day"), "status_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum("amount").alias("amount_sum"))
    )


def paid_visit_share_daily_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    counts = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_day"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(is_paid("medium", paid), 1)).alias("paid_visits"))
    )
    return counts.withColumn("paid_share", F.col("paid_visits").cast("double") / F.col("visits").cast("double"))


def visits_per_visitor_histogram_of(sessions: DataFrame) -> DataFrame:
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("visits"))
    return per_visitor.groupBy("visits").agg(F.count(F.lit(1)).alias("visitors"))


def new_vs_returning_daily_of(sessions: DataFrame) -> DataFrame:
    """Per day, first-time visitors and visitors who came on an earlier day.

    Visits are first reduced to distinct (visitor, day) pairs, so a visitor's
    window holds at most one row per day they visited.
    """
    visitor_days = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", calendar_day("visit_date").alias("visit_day"))
        .distinct()
    )
    first_day = F.min("visit_day").over(Window.partitionBy("visitor_id"))
    flagged = visitor_days.withColumn("_first", first_day)
    return flagged.groupBy("visit_day").agg(
        F.count(F.when(F.col("visit_day") == F.col("_first"), 1)).alias("new_visitors"),
        F.count(F.when(F.col("visit_day") > F.col("_first"), 1)).alias("returning_visitors"),
    )


def hourly_visit_profile_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(F.hour("visit_date").alias("hour_of_day"), is_paid_flag("medium", paid).alias("paid"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def campaign_spend_totals_of(feeds: dict) -> DataFrame:
    return (
        _tagged_feeds(feeds)
        .groupBy(*UTM)
        .agg(
            F.sum("daily_spent").alias("total_spent"),
            F.countDistinct(calendar_day("campaign_date")).alias("active_days"),
            F.countDistinct("feed", "ad_id").alias("ads"),
        )
    )


def ad_level_spend_of(feeds: dict) -> DataFrame:
    """Spend per feed and ad with exact repeats counted once, and the ad's active days."""
    rows = _tagged_feeds(feeds).distinct().withColumn("day", calendar_day("campaign_date"))
    return rows.groupBy("feed", "ad_id").agg(
        F.sum("daily_spent").alias("total_spent"),
        F.countDistinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def cumulative_spend_by_source_of(feeds: dict) -> DataFrame:
    """Spend per day and source over both feeds, with the running total per source.

    The running sum is a window over the daily totals (one row per day and
    source), not over the raw spend rows.
    """
    daily = (
        _tagged_feeds(feeds)
        .groupBy(calendar_day("campaign_date").alias("spend_day"), "utm_source")
        .agg(F.sum("daily_spent").alias("day_spent"))
    )
    running = Window.partitionBy("utm_source").orderBy(F.col("spend_day").asc_nulls_first())
    return daily.withColumn("cumulative_spent", F.sum("day_spent").over(running))


def repeat_purchasers_of(leads: DataFrame, won: int = WON_STATUS) -> DataFrame:
    won_leads = leads.dropDuplicates(["lead_id"]).where(F.col("visitor_id").isNotNull() & (F.col("status_id") == won))
    per_visitor = won_leads.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("won_leads"),
        F.sum("amount").alias("total_amount"),
        F.min("created_at").alias("first_won_at"),
        F.max("created_at").alias("last_won_at"),
    )
    return per_visitor.where(F.col("won_leads") >= 2)


# ---------------------------------------------------------------- runners (spark, data_dir)


def daily_visit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits and distinct visitors per day, source and medium."""
    return daily_visit_volume_of(scan_sessions(spark, data_dir))


def daily_lead_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """New leads and their value per creation day and status."""
    return daily_lead_volume_of(scan_leads(spark, data_dir))


def paid_visit_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's visits that came through paid media."""
    return paid_visit_share_daily_of(scan_sessions(spark, data_dir))


def visits_per_visitor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitor ids make each number of visits."""
    return visits_per_visitor_histogram_of(scan_sessions(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time versus returning visitors per day."""
    return new_vs_returning_daily_of(scan_sessions(spark, data_dir))


def hourly_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by hour of day, paid and unpaid."""
    return hourly_visit_profile_of(scan_sessions(spark, data_dir))


def campaign_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend, active days and ads per campaign tag set."""
    return campaign_spend_totals_of(scan_ad_feeds(spark, data_dir))


def ad_level_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per individual ad with its first and last active day."""
    return ad_level_spend_of(scan_ad_feeds(spark, data_dir))


def cumulative_spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of ad spend per source, day by day."""
    return cumulative_spend_by_source_of(scan_ad_feeds(spark, data_dir))


def repeat_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with more than one won lead."""
    return repeat_purchasers_of(scan_leads(spark, data_dir))
