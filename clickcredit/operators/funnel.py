"""Campaign-day funnel, spend per feed and the campaign mart that joins them.

All three are plain ``groupBy`` / ``join`` plans: aggregation is two-phase
(partial sums before the shuffle), and the mart joins funnel and spend on the
same five keys the funnel is already partitioned by. Spend is one row per day
and campaign per feed, so it is small; Spark's adaptive execution broadcasts it
when its measured size is under the broadcast threshold and sort-merges
otherwise, so no size assumption is baked in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.config import WON_STATUS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_purchase
from clickcredit.sources.schemas import MART_COLUMNS

UTM = ("utm_source", "utm_medium", "utm_campaign")


def funnel_measures(won: int = WON_STATUS):
    """visitors, leads, purchases and revenue over attribution rows."""
    return [
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(is_purchase(won=won), F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    ]


def campaign_funnel(attributed: DataFrame, won: int = WON_STATUS) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per visit day and UTM tags.

    NULL tags form groups. The NULL visitor counts as 0 visitors. A purchase is
    a won lead with a closing reason; revenue sums every credited amount.
    """
    return attributed.groupBy(calendar_day("visit_date").alias("visit_date"), *UTM).agg(*funnel_measures(won))


def feed_spend(feed: DataFrame) -> DataFrame:
    """One feed's spend per calendar day and UTM tags (repeated rows included)."""
    return feed.groupBy(calendar_day("campaign_date").alias("campaign_date"), *UTM).agg(
        F.sum("daily_spent").alias("total_cost")
    )


def campaign_spend(feeds) -> DataFrame:
    """Spend per feed, day and UTM tags, feeds stacked without merging.

    A key reported by two feeds gives two rows (see ``feed_overlap_check``).
    """
    return reduce(DataFrame.unionByName, [feed_spend(f) for f in feeds])


def campaign_mart(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Each funnel row with every same-day spend row of exactly equal tags.

    Left join: a funnel row without spend keeps a NULL cost; NULL tags never
    match; a key in two feeds appears twice. Spend that matches no funnel row
    is dropped (see ``spend_without_visitors``).
    """
    f = funnel.alias("f")
    s = spend.alias("s")
    cond = (F.col("f.visit_date") == F.col("s.campaign_date")) & reduce(
        lambda a, b: a & b, [F.col(f"f.{c}") == F.col(f"s.{c}") for c in UTM]
    )
    joined = f.join(s, cond, "left")
    return joined.select(
        *[F.col("s.total_cost").alias(c) if c == "total_cost" else F.col(f"f.{c}").alias(c) for c in MART_COLUMNS]
    )


def build_mart(attributed: DataFrame, feeds, won: int = WON_STATUS) -> DataFrame:
    """campaign_mart from the attribution table and the raw feeds."""
    return campaign_mart(campaign_funnel(attributed, won), campaign_spend(feeds))
