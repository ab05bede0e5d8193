"""Temporary views for analysts who query the attribution in SQL.

:func:`register_views` names the validated raw tables and the shared
attribution stages in the session's catalog, so reports can be written as
``spark.sql(...)`` statements over ``campaign_mart`` or ``last_paid_click``
instead of re-deriving the attribution in every statement. The views are
lazy plans: each statement is optimised as a whole (filters and column
pruning reach the Parquet scans through the views), and nothing is computed
or cached when they are registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.config import FEEDS, PAID_MEDIUMS, WON_STATUS
from clickcredit.operators import attribution, funnel
from clickcredit.sources.tables import load_tables


def attribution_views(
    spark: SparkSession, data_dir: str, paid=PAID_MEDIUMS, won: int = WON_STATUS, feeds=FEEDS
) -> dict[str, DataFrame]:
    """The raw tables and shared stages under the names :func:`register_views` gives them.

    * ``sessions``, ``leads`` and one view per spend feed: the raw tables, read
      with their declared schemas;
    * ``last_paid_click``: each visitor's latest paid visit and the first lead at
      or after it; ``last_click_if_paid``: visitors whose very latest visit was paid;
    * ``campaign_funnel``: credited visitors, leads, purchases and revenue per
      visit day and UTM tags;
    * ``campaign_spend``: spend per feed, day and UTM tags, feeds stacked;
    * ``campaign_mart``: each funnel row with its same-day cost.
    """
    t = load_tables(spark, data_dir, feeds)
    credited = attribution.last_paid_click(t.sessions, t.leads, paid)
    credited_funnel = funnel.campaign_funnel(credited, won)
    spend = funnel.campaign_spend(t.feed_list)
    return {
        "sessions": t.sessions,
        "leads": t.leads,
        **t.feeds,
        "last_paid_click": credited,
        "last_click_if_paid": attribution.last_click_if_paid(t.sessions, t.leads, paid),
        "campaign_funnel": credited_funnel,
        "campaign_spend": spend,
        "campaign_mart": funnel.campaign_mart(credited_funnel, spend),
    }


def register_views(spark: SparkSession, data_dir: str, prefix: str = "", **options) -> list[str]:
    """Register :func:`attribution_views` as temporary views named ``prefix + name``; returns the names.

    ``options`` (``paid``, ``won``, ``feeds``) are passed to :func:`attribution_views`.
    """
    names = []
    for name, df in attribution_views(spark, data_dir, **options).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
