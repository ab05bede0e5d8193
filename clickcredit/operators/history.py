"""How the daily campaign funnel grows: what each day's visits and leads change in it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_paid, is_purchase
from clickcredit.operators.attribution import VISIT_TAGS, credit_leads, visit_order
from clickcredit.operators.funnel import UTM

MEASURES = ("visitors_count", "leads_count", "purchases_count", "revenue")


def credited_spans(sessions: DataFrame, leads: DataFrame, first_day: datetime.date) -> DataFrame:
    """Every credit that a visitor's last paid click held at the end of some day.

    Attribution columns with ``arrived``, the first day of the credit,
    ``replaced``, the day on which a later paid visit took over (NULL if none
    did), and ``lead_on``, the day on which its lead arrived (NULL if none did
    in time). Visits without a time arrive on ``first_day`` and are never replaced.

    Only one visit per visitor and day gets to the second window, so a visitor
    with a large share of all visits adds one row a day there.
    """
    visits = sessions.select("visitor_id", "visit_date", *VISIT_TAGS).where(is_paid("medium"))
    visits = visits.withColumn("arrived", F.coalesce(calendar_day("visit_date"), F.lit(first_day)))
    within_day = Window.partitionBy("visitor_id", "arrived").orderBy(*visit_order())
    daily = visits.withColumn("_rank", F.row_number().over(within_day)).where("_rank = 1").drop("_rank")

    timeline = Window.partitionBy("visitor_id").orderBy("arrived")
    earlier = timeline.rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        daily.withColumn("_settled", F.coalesce(F.max(F.col("visit_date").isNull()).over(earlier), F.lit(False)))
        .withColumn("replaced", F.when(F.col("visit_date").isNotNull(), F.lead("arrived").over(timeline)))
        .where(~F.col("_settled"))
    )
    # The credited lead is the earliest one, so if it came too late for this visit, all did.
    lead_day = calendar_day("created_at")
    in_time = F.col("replaced").isNull() | (lead_day < F.col("replaced"))
    return credit_leads(spans, leads, keep=("arrived", "replaced")).withColumn("lead_on", F.when(in_time, lead_day))


def funnel_changes(spans: DataFrame) -> DataFrame:
    """Signed changes of the campaign funnel per day of arrival, visit day and tags.

    Summed over all days up to one, they give the funnel at the end of that day.
    ``credits`` counts the attributed rows behind a key and ``amounts`` those with
    an amount: a key without credits has vanished, revenue without amounts is NULL.
    """
    lead = F.when(F.col("lead_on").isNotNull(), 1).otherwise(0)
    changes = F.array(
        F.struct(F.col("arrived").alias("day"), F.lit(1).alias("visit"), F.lit(0).alias("lead")),
        F.struct(F.col("lead_on").alias("day"), F.lit(0).alias("visit"), lead.alias("lead")),
        F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("visit"), (-lead).alias("lead")),
    )
    rows = spans.withColumn("_change", F.explode(changes)).where("_change.day is not null")
    visit, lead = F.col("_change.visit"), F.col("_change.lead")
    return rows.groupBy(F.col("_change.day").alias("day"), calendar_day("visit_date").alias("visit_date"), *UTM).agg(
        F.sum(visit).alias("credits"),
        F.sum(F.when(F.col("visitor_id").isNotNull(), visit).otherwise(0)).alias("visitors_count"),
        F.sum(F.when(F.col("lead_id").isNotNull(), lead).otherwise(0)).alias("leads_count"),
        F.sum(F.when(is_purchase(), lead).otherwise(0)).alias("purchases_count"),
        F.sum(F.coalesce(lead * F.col("amount"), F.lit(0))).alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), lead).otherwise(0)).alias("amounts"),
    )


def funnel_from(changes: DataFrame) -> DataFrame:
    """The campaign funnel that ``changes`` add up to; vanished keys stay, with NULL measures."""
    sums = changes.groupBy("visit_date", *UTM).agg(*[F.sum(c).alias(c) for c in ("credits", "amounts", *MEASURES)])
    sums = sums.withColumn("revenue", F.when(F.col("amounts") > 0, F.col("revenue")))
    return sums.select("visit_date", *UTM, *[F.when(F.col("credits") > 0, F.col(c)).alias(c) for c in MEASURES])
