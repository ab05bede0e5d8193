"""Time from the last paid click to won leads, and exact discrete percentiles.

``won_lead_lags`` keeps every paid session tied at a visitor's latest paid
time (``rank() = 1``, which Spark also limits before the shuffle) and pairs it
with every won lead row of that visitor created at or after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.dates import whole_days_between
from clickcredit.functions.predicates import is_paid


def won_lead_lags(
    sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS, won: int = WON_STATUS, keep=("source",)
) -> DataFrame:
    """Whole days from each visitor's latest paid visit to every won lead at or after it.

    Columns: visitor_id, lead_id, visit_date, created_at, lag_days, plus the
    session columns in ``keep`` (the paired session's source by default).
    """
    paid_visits = sessions.where(is_paid("medium", paid) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    w = Window.partitionBy("visitor_id").orderBy(F.col("visit_date").desc())
    latest = (
        paid_visits.select("visitor_id", "visit_date", *keep)
        .withColumn("_time_rank", F.rank().over(w))
        .where(F.col("_time_rank") == 1)
        .drop("_time_rank")
        .alias("v")
    )
    won_leads = (
        leads.where(F.col("status_id") == F.lit(won))
        .select(F.col("visitor_id").alias("lead_visitor_id"), "lead_id", "created_at")
        .alias("l")
    )
    pairs = latest.join(
        won_leads,
        (F.col("v.visitor_id") == F.col("l.lead_visitor_id")) & (F.col("l.created_at") >= F.col("v.visit_date")),
        "inner",
    )
    return pairs.select(
        F.col("v.visitor_id").alias("visitor_id"),
        F.col("l.lead_id").alias("lead_id"),
        F.col("v.visit_date").alias("visit_date"),
        F.col("l.created_at").alias("created_at"),
        whole_days_between(F.col("v.visit_date"), F.col("l.created_at")).alias("lag_days"),
        *[F.col(f"v.{c}").alias(c) for c in keep],
    )


def percentile_disc(column: str, fraction: float) -> Column:
    """Exact discrete percentile: the value at sorted position ceil(fraction * n), NULLs ignored.

    Aggregated as a value -> count map per partition, merged after the shuffle,
    so its state grows with distinct values, not rows.
    """
    return F.expr(f"percentile_disc({float(fraction)!r}) WITHIN GROUP (ORDER BY {column})").cast("long")
