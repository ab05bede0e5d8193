"""Acquisition weeks: what the visitors that a week first brought have earned since, and what they will.

A visitor belongs to the calendar week and ad platform of their first paid click.
``acquisition_cohort_payback`` sets the revenue of a cohort's leads, week by week,
against the platform's spend in that week. ``cohort_revenue_projection`` carries
young cohorts on to the age of the oldest one with the growth that earlier
cohorts showed.

Only the join of first clicks and leads touches raw rows (one click per visitor);
everything after it works on a few rows per week and platform.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS
from clickcredit.functions.dates import week_start
from clickcredit.functions.predicates import is_paid, is_platform
from clickcredit.operators.attribution import pick_visit
from clickcredit.operators.touches import one_row_per_lead
from clickcredit.sources.tables import load_tables


def _weeks_between(first: str, last: str) -> Column:
    return (F.datediff(last, first) / 7).cast("long")


def acquisition_cohort_payback_of(
    sessions: DataFrame, leads: DataFrame, feeds, platforms=AD_PLATFORMS, paid=PAID_MEDIUMS
) -> DataFrame:
    """Visitors, spend and running revenue per acquisition week, platform and week of age.

    Every cohort has a row for each age up to the week of the latest lead, also for
    weeks in which nothing was earned.
    """
    timed = sessions.where(is_paid("medium", paid) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    first = pick_visit(timed.select("visitor_id", "visit_date", "source", "medium", "campaign"), latest=False)
    first = first.where(is_platform("source", platforms)).select(
        "visitor_id", "visit_date", week_start("visit_date").alias("cohort_week"), F.col("source").alias("utm_source")
    )
    cohort = ["cohort_week", "utm_source"]
    visitors = first.groupBy(*cohort).agg(F.count(F.lit(1)).alias("visitors"))
    spend = reduce(DataFrame.unionByName, [f.select("campaign_date", "utm_source", "daily_spent") for f in feeds])
    spend = spend.where(is_platform("utm_source", platforms)).groupBy(week_start("campaign_date").alias("cohort_week"), "utm_source")
    spend = spend.agg(F.sum("daily_spent").alias("spend"))

    earned = first.join(one_row_per_lead(leads).select("visitor_id", "created_at", "amount"), "visitor_id")
    earned = earned.where("created_at >= visit_date").withColumn("lead_week", week_start("created_at"))
    earned = earned.groupBy(*cohort, _weeks_between("cohort_week", "lead_week").alias("weeks_since")).agg(F.sum("amount").alias("earned"))

    latest = F.broadcast(leads.agg(week_start(F.max("created_at")).alias("latest_week")))  # one row
    ages = F.sequence(F.lit(0).cast("long"), _weeks_between("cohort_week", "latest_week"))
    grid = visitors.join(spend, cohort, "full").crossJoin(latest).where("cohort_week <= latest_week")
    grid = grid.withColumn("weeks_since", F.explode(ages)).join(earned, [*cohort, "weeks_since"], "left")
    so_far = Window.partitionBy(*cohort).orderBy("weeks_since").rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.coalesce(F.sum("earned").over(so_far), F.lit(0))
    return grid.select(
        *cohort, "weeks_since", F.coalesce("visitors", F.lit(0)).alias("visitors"), "spend", revenue.alias("revenue_to_date")
    ).withColumn("payback", F.when(F.col("spend") != 0, F.col("revenue_to_date").cast("double") / F.col("spend")))


def cohort_revenue_projection_of(payback: DataFrame) -> DataFrame:
    """Revenue each cohort will have at the age of its platform's oldest one.

    The growth from one age to the next is that of all cohorts old enough to show it,
    taken together. A cohort is multiplied by the growth of every age still ahead of it.
    """
    by_age = Window.partitionBy("cohort_week", "utm_source").orderBy("weeks_since")
    steps = payback.withColumn("next_revenue", F.lead("revenue_to_date").over(by_age))
    grown = steps.where("next_revenue is not null").groupBy("utm_source", "weeks_since").agg(
        F.sum("next_revenue").alias("after"), F.sum("revenue_to_date").alias("before")
    )
    growth = F.when(F.col("before") == 0, 1.0).otherwise(F.col("after").cast("double") / F.col("before"))
    ahead = Window.partitionBy("utm_source").orderBy(F.desc("weeks_since")).rowsBetween(Window.unboundedPreceding, 0)
    factors = grown.select("utm_source", F.col("weeks_since").alias("weeks_observed"), F.product(growth).over(ahead).alias("factor"))
    # The last age of a cohort is the one without a next.
    now = steps.where("next_revenue is null").select(
        "cohort_week", "utm_source", F.col("weeks_since").alias("weeks_observed"), F.col("revenue_to_date").alias("observed_revenue")
    )
    projected = F.col("observed_revenue") * F.coalesce("factor", F.lit(1.0))
    return now.join(factors, ["utm_source", "weeks_observed"], "left").select(
        "cohort_week", "utm_source", "weeks_observed", "observed_revenue", projected.alias("projected_revenue")
    )


def acquisition_cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each week's ad spend is earned back by the visitors it first brought."""
    t = load_tables(spark, data_dir)
    return acquisition_cohort_payback_of(t.sessions, t.leads, t.feed_list)


def cohort_revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final revenue of each acquisition week, judged by how earlier weeks grew."""
    return cohort_revenue_projection_of(acquisition_cohort_payback(spark, data_dir))
