"""Simple, explainable models built from group statistics: lead propensity and spend forecast.

Both are expressed as aggregations and joins, so they train and score on the
whole tables in one distributed pass and need no model library.

* Lead propensity: an empirical-Bayes purchase rate for each click tag set,
  learned from closed leads (won or lost) that the last paid click credits.
  The campaign rate is shrunk toward its medium's rate, which is shrunk toward
  its source's rate, which is shrunk toward the overall rate, each with the
  weight of ``prior_strength`` pseudo-leads. A campaign with few closed leads
  therefore borrows strength from its channel instead of scoring 0 or 1.
* Spend forecast: next week's daily spend per platform and campaign as the
  same-weekday average of the last ``weeks`` weeks (a day without a spend row
  counts as 0), which follows the weekly budget cycle of ad campaigns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import WON_STATUS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_purchase
from clickcredit.operators import attribution
from clickcredit.sources.tables import scan_ad_feeds, scan_leads, scan_sessions

LOST_STATUS = 143
TAG_LEVELS = (["utm_source"], ["utm_source", "utm_medium"], ["utm_source", "utm_medium", "utm_campaign"])


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def lead_purchase_propensity_of(
    attributed: DataFrame, won: int = WON_STATUS, lost: int = LOST_STATUS, prior_strength: float = 20.0
) -> DataFrame:
    """Score each credited open lead with a smoothed purchase rate of its click tags.

    Columns: lead_id, visitor_id, utm_source, utm_medium, utm_campaign,
    status_id, closed_leads (closed leads with the same tags),
    purchase_probability.
    """
    credited = attributed.where(F.col("lead_id").isNotNull())
    closed = credited.where(F.col("status_id").isin(won, lost)).withColumn(
        "_bought", F.when(is_purchase(won=won), 1.0).otherwise(0.0)
    )
    overall = closed.select(F.avg("_bought")).scalar()
    base = F.coalesce(overall, F.lit(0.0))

    scored = credited.where(~F.col("status_id").isin(won, lost) | F.col("status_id").isNull()).select(
        "lead_id", "visitor_id", "utm_source", "utm_medium", "utm_campaign", "status_id"
    ).withColumn("purchase_probability", base)
    for level, keys in enumerate(TAG_LEVELS):
        stats = closed.groupBy(*keys).agg(F.sum("_bought").alias(f"_b{level}"), F.count(F.lit(1)).alias(f"_n{level}"))
        scored = _null_safe_join(scored, stats, keys)
        prior = F.col("purchase_probability")
        n, b = F.coalesce(F.col(f"_n{level}"), F.lit(0)), F.coalesce(F.col(f"_b{level}"), F.lit(0.0))
        scored = scored.withColumn("purchase_probability", (b + F.lit(prior_strength) * prior) / (n + F.lit(prior_strength)))
    return scored.select(
        "lead_id",
        "visitor_id",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "status_id",
        F.coalesce(F.col("_n2"), F.lit(0)).cast("long").alias("closed_leads"),
        "purchase_probability",
    )


def daily_spend_forecast_of(feeds, horizon_days: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast daily spend per platform and campaign for the ``horizon_days`` after the last spend day.

    Columns: forecast_day, utm_source, utm_campaign, forecast_spent (double),
    history_days (days with spend among the ones averaged).
    """
    daily = (
        reduce(DataFrame.unionByName, [f.select("campaign_date", "utm_source", "utm_campaign", "daily_spent") for f in feeds])
        .groupBy(calendar_day("campaign_date").alias("day"), "utm_source", "utm_campaign")
        .agg(F.sum("daily_spent").alias("spent"))
    )
    last_day = daily.select(F.max("day")).scalar()
    series = daily.select("utm_source", "utm_campaign").distinct()
    ahead = series.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead")
    ).withColumn("forecast_day", F.date_add(last_day, F.col("_ahead")))
    lagged = ahead.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_week")
    ).withColumn("day", F.date_sub(F.col("forecast_day"), F.col("_week") * 7))
    history = _history_null_safe(lagged, daily)
    return history.groupBy("forecast_day", "utm_source", "utm_campaign").agg(
        (F.sum(F.coalesce(F.col("spent"), F.lit(0))) / F.lit(float(weeks))).alias("forecast_spent"),
        F.count("spent").alias("history_days"),
    )


def _history_null_safe(lagged: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach past spend to each (series, forecast day, week back); NULL tags match NULL tags."""
    d = daily.select(
        F.col("utm_source").alias("_s"), F.col("utm_campaign").alias("_c"), F.col("day").alias("_d"), "spent"
    )
    cond = lagged.utm_source.eqNullSafe(d._s) & lagged.utm_campaign.eqNullSafe(d._c) & (lagged.day == d._d)
    return lagged.join(d, cond, "left")


def lead_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase propensity of every credited open lead, learned from closed leads and their click tags."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return lead_purchase_propensity_of(attribution.last_paid_click(sessions, leads))


def daily_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily spend per platform and campaign."""
    return daily_spend_forecast_of(scan_ad_feeds(spark, data_dir).values())
