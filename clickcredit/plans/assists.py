"""Lead-level credit and channel assists: two views the visitor-level last paid click hides.

* ``lead_last_paid_click`` credits every lead (not every visitor) to the
  latest paid visit of its visitor at or before the lead's creation. A lead
  created before the visitor's final paid visit is lost by the visitor-level
  model; here it keeps the click that preceded it.
* ``channel_assist_counts`` counts, per source and medium, the credited
  visitors who visited through that channel at or before their last paid
  click: how often a channel assists a conversion path even when another
  channel gets the credit. It summarises journeys without materialising them.
* ``visitor_journey_steps`` lists each credited visitor's journey up to the
  last paid click as one row per touch (step number, medium, journey length),
  the form in which a journey of any length stays spread over the cluster.
* ``last_touches_before_paid_click`` keeps the tail of each journey: the
  last few channels (source and medium) up to the credited click, as two
  short arrays per visitor, with the full journey length beside them. A
  bounded path is what a path report can chart; the full list of a crawler
  cookie's visits is not.
* ``channel_transitions`` counts how often one channel (source and medium)
  is followed by another in those journeys, and by how many visitors: the
  transition table behind path and Markov-style attribution analyses.

The per-lead lookup is an as-of search over visits and leads sorted together
across the cluster (:mod:`clickcredit.operators.asof`), so a visitor with very
many visits and leads is neither paired visit by lead nor held in one task.
The assist counts first reduce each visitor's visits to the earliest one per
channel, then join them to the visitor's single credited click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.predicates import is_paid, is_purchase
from clickcredit.operators import attribution
from clickcredit.operators.asof import latest_event_at_or_before
from clickcredit.operators.ordering import number_within_groups
from clickcredit.sources.tables import scan_leads, scan_sessions

LEAD_CREDIT_COLUMNS = [
    "lead_id", "visitor_id", "created_at", "visit_date", "utm_source", "utm_medium", "utm_campaign",
    "amount", "closing_reason", "status_id",
]


def lead_last_paid_click_of(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """One row per distinct lead with the latest paid visit of its visitor at or before the lead.

    Visit ties at that time go to the smallest source, medium, campaign (NULLs
    last). Visit columns are NULL when no timed paid visit precedes the lead.
    """
    one_per_lead = leads.dropDuplicates(["lead_id"]).select(
        "lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id"
    )
    paid_visits = sessions.where(is_paid("medium", paid) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    preceding = latest_event_at_or_before(
        paid_visits.select("visitor_id", "visit_date"),
        one_per_lead.select("lead_id", "visitor_id", "created_at"),
        key="visitor_id",
        event_time="visit_date",
        probe_time="created_at",
        name="visit_date",
    ).where(F.col("visit_date").isNotNull())
    # The tags of the paid visit at that time: smallest source, medium, campaign with NULLs last.
    tag_order = F.struct(
        F.col("source").isNull(), F.col("source"), F.col("medium").isNull(), F.col("medium"),
        F.col("campaign").isNull(), F.col("campaign"),
    )
    tags = (
        paid_visits.select(F.col("visitor_id").alias("t_id"), F.col("visit_date").alias("t_time"), tag_order.alias("_tags"))
        .groupBy("t_id", "t_time")
        .agg(F.min("_tags").alias("_tags"))
    )
    credited = preceding.join(
        tags, (F.col("visitor_id") == F.col("t_id")) & (F.col("visit_date") == F.col("t_time")), "inner"
    ).select(
        "lead_id",
        "visit_date",
        F.col("_tags.source").alias("utm_source"),
        F.col("_tags.medium").alias("utm_medium"),
        F.col("_tags.campaign").alias("utm_campaign"),
    )
    return one_per_lead.join(credited, "lead_id", "left").select(*LEAD_CREDIT_COLUMNS)


def lead_credit_by_source_of(lead_credit: DataFrame, won: int = WON_STATUS) -> DataFrame:
    """Leads, purchases and revenue per source of the lead-level credited click."""
    return lead_credit.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(is_purchase(won=won), 1)).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )


def channel_assist_counts_of(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per source and medium: credited visitors who visited through it at or before their credited click,
    and how many of them were credited to it."""
    credited = attributed.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        F.col("visitor_id").alias("c_id"),
        F.col("visit_date").alias("c_time"),
        F.col("utm_source").alias("c_source"),
        F.col("utm_medium").alias("c_medium"),
    )
    # A channel was used at or before the click if its earliest use was, so each visitor needs one row per
    # channel; this map-side minimum shrinks a crawler's visits before the join.
    touches = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", "source", "medium")
        .agg(F.min("visit_date").alias("visit_date"))
        .join(credited, (F.col("visitor_id") == F.col("c_id")) & (F.col("visit_date") <= F.col("c_time")), "inner")
        .groupBy("visitor_id", "source", "medium")
        .agg(
            F.max(F.col("source").eqNullSafe(F.col("c_source")) & F.col("medium").eqNullSafe(F.col("c_medium"))).alias(
                "_credited"
            )
        )
    )
    return touches.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("touching_visitors"),
        F.count(F.when(F.col("_credited"), 1)).alias("credited_visitors"),
    )


def numbered_journeys(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Every touch of each credited visitor up to their last paid click, with its step number.

    A touch is a timed visit at or before the credited visit's time (repeats
    kept). Steps count from 1 in visit order: time, then source, medium,
    campaign ascending with NULLs last. ``touches`` is the journey's length.

    The journey is never gathered into one row: a crawler cookie's history
    can be a large share of all visits. Steps are numbered by a cluster-wide
    sort (:func:`number_within_groups`), so one long journey spans many tasks.
    """
    credited = attributed.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        F.col("visitor_id").alias("c_id"), F.col("visit_date").alias("c_time")
    )
    touches = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", "visit_date", "source", "medium", "campaign")
        .join(credited, (F.col("visitor_id") == F.col("c_id")) & (F.col("visit_date") <= F.col("c_time")), "inner")
        .select("visitor_id", "visit_date", "source", "medium", "campaign")
    )
    order = [F.col("visitor_id").asc(), F.col("visit_date").asc()] + [
        F.col(c).asc_nulls_last() for c in ("source", "medium", "campaign")
    ]
    return number_within_groups(touches, "visitor_id", order, name="step", size="touches")


def journey_steps_of(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """One row per touch of each credited visitor up to their last paid click (see :func:`numbered_journeys`)."""
    return numbered_journeys(sessions, attributed).select("visitor_id", "step", "medium", "touches")


def last_touches_of(sessions: DataFrame, attributed: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` touches of each credited visitor's journey, oldest first.

    One row per credited visitor with a timed click: ``touches`` (the whole
    journey's length), and ``last_sources`` / ``last_mediums``, the source and
    medium of the journey's final ``min(k, touches)`` steps in step order
    (NULL tags kept as NULL elements). Only those steps are gathered, so each
    visitor's row holds at most ``k`` elements however long the journey is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tail = numbered_journeys(sessions, attributed).where(F.col("step") > F.col("touches") - k)
    # At most k rows per visitor reach the aggregate; sorting the structs by step restores the order.
    grouped = tail.groupBy("visitor_id", "touches").agg(
        F.array_sort(F.collect_list(F.struct("step", "source", "medium"))).alias("_tail")
    )
    return grouped.select(
        "visitor_id",
        "touches",
        F.col("_tail.source").alias("last_sources"),
        F.col("_tail.medium").alias("last_mediums"),
    )


def lead_last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead credited to its visitor's latest paid visit at or before the lead."""
    return lead_last_paid_click_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))


def lead_credit_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, purchases and revenue per source under lead-level last-paid-click credit."""
    return lead_credit_by_source_of(lead_last_paid_click(spark, data_dir))


def channel_assist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credited visitors each source and medium touched before their last paid click."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return channel_assist_counts_of(sessions, attribution.last_paid_click(sessions, leads))


def channel_transitions_of(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per ordered pair of channels (from, to): how often a journey step through ``from`` is
    followed directly by a step through ``to``, and how many credited visitors made that move.

    Consecutive steps of each journey (see :func:`numbered_journeys`) are paired by an
    equi-join on (visitor, step): a long journey is spread over the cluster by step
    instead of being walked in one task. NULL tags are values.
    """
    steps = numbered_journeys(sessions, attributed).select("visitor_id", "step", "source", "medium")
    following = steps.select(
        F.col("visitor_id").alias("_next_id"),
        (F.col("step") - 1).alias("_next_of"),
        F.col("source").alias("to_source"),
        F.col("medium").alias("to_medium"),
    )
    pairs = steps.join(
        following, (F.col("visitor_id") == F.col("_next_id")) & (F.col("step") == F.col("_next_of")), "inner"
    )
    return pairs.groupBy(
        F.col("source").alias("from_source"), F.col("medium").alias("from_medium"), "to_source", "to_medium"
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("visitor_id").alias("visitors"))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each channel follows another in credited visitors' journeys up to the last paid click."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return channel_transitions_of(sessions, attribution.last_paid_click(sessions, leads))


def last_touches_before_paid_click(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The last k channels of each credited visitor's journey up to their last paid click."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return last_touches_of(sessions, attribution.last_paid_click(sessions, leads), k)


def visitor_journey_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credited visitor's channels up to their last paid click, one row per touch in order."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return journey_steps_of(sessions, attribution.last_paid_click(sessions, leads))
