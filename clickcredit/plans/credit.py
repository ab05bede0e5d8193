"""Credit for whole journeys: every paid click before a lead, and channels that purchases depend on.

* ``multi_touch_revenue_credit`` shares each lead's value among all paid clicks
  before it, equally or with more for recent clicks.
* ``markov_channel_attribution`` reads all visitors' paths as a Markov chain and
  asks which purchases would be lost without a channel.

Neither pairs a visitor's clicks with their leads or gathers a path: a crawler
with a large share of all visits stays spread over many sorted partitions
(:mod:`clickcredit.operators.sequences`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.dates import elapsed_days
from clickcredit.operators.funnel import UTM
from clickcredit.operators.sequences import sorted_rows, with_next, with_running_totals
from clickcredit.operators.touches import one_row_per_lead, paid_touches
from clickcredit.sources.tables import scan_leads, scan_sessions

HALF_LIFE_DAYS = 7
MOST_CHANNELS = 4000  # the driver solves a dense system of this many channels in about a second
_CHANNEL = "struct<source: string, medium: string>"


def multi_touch_revenue_credit_of(
    sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Leads and revenue of each paid source, medium and campaign, shared among all clicks before a lead.

    A lead gives a click its value divided by the sum of weights of all clicks
    before the lead. That sum is a running total over the visitor's clicks, and what a
    click earns is a running total, backwards, over the leads after it. Weights are
    relative to the visitor's latest lead; the common factor cancels out.
    """
    leads = one_row_per_lead(leads).select("visitor_id", "created_at", "amount")
    latest = leads.groupBy("visitor_id").agg(F.max("created_at").alias("latest_lead"))
    touches = paid_touches(sessions, paid).join(latest, "visitor_id").where("visit_date <= latest_lead")
    # Far below any weight that matters, yet above the smallest double.
    halvings = F.least(elapsed_days("visit_date", "latest_lead") / half_life_days, F.lit(1000.0))
    events = touches.select(
        "visitor_id", F.col("visit_date").alias("at"), F.pow(F.lit(2.0), -halvings).alias("weight"),
        F.lit(None).cast("double").alias("amount"), "source", "medium", "campaign",
    ).unionByName(
        leads.select("visitor_id", F.col("created_at").alias("at"), F.coalesce("amount", F.lit(0)).cast("double").alias("amount")),
        allowMissingColumns=True,
    )
    # A click at the instant of a lead comes before it.
    is_touch = F.col("weight").isNotNull()
    rows = sorted_rows(events, "visitor_id", [F.col("at").asc(), F.col("weight").isNull().asc()])
    rows = with_running_totals(rows, "visitor_id", {"clicks": F.when(is_touch, 1), "weights": F.col("weight")})
    credited = ~is_touch & (F.col("clicks") > 0)
    rows = with_running_totals(
        rows,
        "visitor_id",
        {
            "leads": F.when(credited, 1),
            "linear_leads": F.when(credited, 1.0 / F.col("clicks")),
            "linear_revenue": F.when(credited, F.col("amount") / F.col("clicks")),
            "decay_revenue": F.when(credited, F.col("amount") / F.col("weights")),
        },
        backwards=True,
    )
    # Of a visitor's clicks with the same tags, the first has all the leads that any of them has.
    per_visitor = rows.where(is_touch).groupBy("visitor_id", "source", "medium", "campaign").agg(
        F.max("leads").alias("leads"),
        F.sum("linear_leads").alias("linear_leads"),
        F.sum("linear_revenue").alias("linear_revenue"),
        F.sum(F.col("weight") * F.col("decay_revenue")).alias("decay_revenue"),
    )
    tags = [F.col(old).alias(new) for old, new in zip(("source", "medium", "campaign"), UTM, strict=True)]
    measures = ("leads", "linear_leads", "linear_revenue", "decay_revenue")
    return per_visitor.groupBy(*tags).agg(*[F.sum(m).alias(m) for m in measures])


def path_steps(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS, won: int = WON_STATUS) -> DataFrame:
    """How often visitors' paths go from one paid channel to the next, or end there.

    Columns ``channel``, ``next`` (NULL at the end of a path), ``bought`` (whether
    the path ends in a purchase) and ``steps``. A path stops at the visitor's first
    won lead; visitors without a click up to then have none.
    """
    bought = one_row_per_lead(leads.where(F.col("status_id") == won)).groupBy("visitor_id").agg(F.min("created_at").alias("bought_at"))
    path = paid_touches(sessions, paid).join(bought, "visitor_id", "left").where("bought_at is null or visit_date <= bought_at")
    path = path.select("visitor_id", "visit_date", "source", "medium", F.col("bought_at").isNotNull().alias("bought"))
    order = [F.col("visit_date").asc(), F.col("source").asc_nulls_last(), F.col("medium").asc_nulls_last()]
    channel = F.struct("source", "medium").cast(_CHANNEL)
    steps = with_next(sorted_rows(path, "visitor_id", order), "visitor_id", channel, "next")
    return steps.groupBy(channel.alias("channel"), "next", "bought").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple]) -> list[tuple[tuple, float | None, float | None]]:
    """Each channel's removal effect and share of the purchases, from rows of :func:`path_steps`.

    Without a channel, exactly those purchases are lost whose paths go through it: the
    chance of ever reaching the channel times the chance of a purchase from there.
    One inverse gives both for all channels.
    """
    channels = sorted({row[0] for row in steps}, key=repr)
    at = {channel: k for k, channel in enumerate(channels)}
    moves, buys, ends = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for channel, following, bought, n in steps:
        if following is not None:
            moves[at[channel], at[following]] += n
        else:
            ends[at[channel]] += n
            buys[at[channel]] += n * bought
    if not buys.any():
        return [(channel, None, None) for channel in channels]
    seen = moves.sum(axis=1) + ends
    starts = (seen - moves.sum(axis=0)) / ends.sum()  # whatever no step leads to is the start of a path
    visits = np.linalg.inv(np.eye(len(at)) - moves / seen[:, None])
    chance = visits @ (buys / seen)
    effects = (starts @ visits) / np.diag(visits) * chance / (starts @ chance)
    return [(c, float(e), float(p)) for c, e, p in zip(channels, effects, buys.sum() * effects / effects.sum(), strict=True)]


def markov_channel_attribution_of(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS, won: int = WON_STATUS) -> DataFrame:
    """Removal effect and credited purchases of each paid channel (source and medium).

    Spark counts the steps; the driver gets one row per pair of channels and solves
    the chain. More than ``MOST_CHANNELS`` channels raise an error.
    """
    steps = path_steps(sessions, leads, paid, won).persist()
    try:
        channels = steps.select("channel").distinct().count()
        if channels > MOST_CHANNELS:
            raise ValueError(f"{channels} paid channels, more than the {MOST_CHANNELS} that can be solved: repair the tags first")
        rows = [(tuple(r.channel), r.next and tuple(r.next), r.bought, r.steps) for r in steps.collect()]
    finally:
        steps.unpersist()
    found = [(*channel, effect, purchases) for channel, effect, purchases in removal_effects(rows)]
    schema = "utm_source string, utm_medium string, removal_effect double, credited_purchases double"
    return sessions.sparkSession.createDataFrame(found, schema)


def multi_touch_revenue_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and revenue shared among all paid clicks before each lead, per source, medium and campaign."""
    return multi_touch_revenue_credit_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of purchases that would be lost without a paid channel, and purchases credited by it."""
    return markov_channel_attribution_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))
