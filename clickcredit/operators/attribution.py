"""Visitor-level attribution: which visit gets the credit, and which lead goes with it.

Three models share one design:

* :func:`last_paid_click`      each visitor's latest paid visit
* :func:`last_click_if_paid`   each visitor's latest visit of any kind, kept only if paid
* :func:`first_paid_click`     each visitor's earliest timed paid visit

The visit is picked per visitor **before** leads are joined. A window
``row_number() = 1`` keyed by ``visitor_id`` becomes a ``WindowGroupLimit``
that Spark runs on both sides of the shuffle, so a crawler cookie holding a
large share of all visits is cut to one row per input partition before it is
exchanged. The lead join then sees one row per visitor on the left, and the
first eligible lead is a ``min`` aggregate, partial before any shuffle.

Ordering rules (fixed, so results never depend on partitioning):

* visits: ``visit_date`` (latest first, a NULL time counting as latest; or
  earliest first), then ``source``, ``medium``, ``campaign`` ascending NULLs
  last, then any extra columns given;
* leads: ``created_at`` ascending, then ``lead_id`` ascending, NULLs last.

A NULL ``visitor_id`` forms one visitor. NULL ids or times never match a lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS
from clickcredit.functions.predicates import is_paid
from clickcredit.sources.schemas import ATTRIBUTION_COLUMNS

VISIT_TAGS = ("source", "medium", "campaign")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def visit_order(latest: bool = True, extra_tiebreak=()) -> list[Column]:
    """Sort keys that rank a visitor's visits, best first."""
    first = F.col("visit_date").desc_nulls_first() if latest else F.col("visit_date").asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in (*VISIT_TAGS, *extra_tiebreak)]


def pick_visit(visits: DataFrame, latest: bool = True, extra_tiebreak=()) -> DataFrame:
    """Keep the best-ranked visit of each visitor_id (one row per visitor, NULL id included)."""
    w = Window.partitionBy("visitor_id").orderBy(*visit_order(latest, extra_tiebreak))
    return visits.withColumn("_visit_rank", F.row_number().over(w)).where(F.col("_visit_rank") == 1).drop("_visit_rank")


def credit_leads(visits: DataFrame, leads: DataFrame, keep=()) -> DataFrame:
    """Attach to each chosen visit its first lead created at or after the visit.

    ``visits`` has one row per visitor with ``visitor_id, visit_date, source,
    medium, campaign`` (plus ``keep``). Returns the attribution columns (plus
    ``keep``); lead columns are NULL when no lead qualifies.

    One left join from the visits to the leads finds the eligible ones, and a
    ``min`` per visit keeps the first. Visits are unique per visitor, so
    grouping by the visit's columns groups by visitor; the minimum combines
    before any shuffle, and a visit without a match, the one with a NULL id
    included, stays as it is.
    """
    v = visits.select("visitor_id", "visit_date", *VISIT_TAGS, *keep)
    lead = leads.select(F.col("visitor_id").alias("lead_visitor_id"), *LEAD_COLUMNS)
    eligible = v.join(
        lead, (F.col("visitor_id") == F.col("lead_visitor_id")) & (F.col("created_at") >= F.col("visit_date")), "left"
    )
    # Ordered by creation time, then lead id with NULL ids last; the rest of the lead rides along.
    first_key = F.struct(
        F.col("created_at"), F.col("lead_id").isNull(), F.col("lead_id"), "amount", "closing_reason", "status_id"
    )
    matched = F.when(F.col("lead_visitor_id").isNotNull(), first_key)
    joined = eligible.groupBy(*v.columns).agg(F.min(matched).alias("_lead"))
    return joined.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *[F.col(f"_lead.{c}").alias(c) for c in LEAD_COLUMNS],
        *keep,
    )


def _visit_columns(sessions: DataFrame, keep=()) -> DataFrame:
    return sessions.select("visitor_id", "visit_date", *VISIT_TAGS, *keep)


def last_paid_click(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS, keep=(), extra_tiebreak=()) -> DataFrame:
    """Each visitor's latest paid visit, with at most one lead created at or after it.

    A lead created before that visit is lost even if an earlier paid visit
    preceded it. ``keep`` carries extra session columns (such as
    ``landing_page``) through to the result; ``extra_tiebreak`` orders visits
    left tied by time and tags.
    """
    cols = tuple(dict.fromkeys((*keep, *extra_tiebreak)))
    paid_visits = _visit_columns(sessions, cols).where(is_paid("medium", paid))
    chosen = pick_visit(paid_visits, latest=True, extra_tiebreak=extra_tiebreak)
    return credit_leads(chosen, leads, keep)


def last_click_if_paid(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Each visitor's latest visit of any kind, dropped unless that visit was paid.

    A visitor who clicked an ad and later came back organically is absent.
    """
    chosen = pick_visit(_visit_columns(sessions), latest=True).where(is_paid("medium", paid))
    return credit_leads(chosen, leads)


def first_paid_click(sessions: DataFrame, leads: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Each visitor's earliest paid visit with a known time, and the first lead at or after it."""
    paid_visits = _visit_columns(sessions).where(is_paid("medium", paid) & F.col("visit_date").isNotNull())
    return credit_leads(pick_visit(paid_visits, latest=False), leads)


def latest_visit(sessions: DataFrame) -> DataFrame:
    """Each visitor's latest visit of any medium (same ordering and tie rule as the attribution)."""
    return pick_visit(_visit_columns(sessions), latest=True)


__all__ = [
    "ATTRIBUTION_COLUMNS",
    "credit_leads",
    "first_paid_click",
    "last_click_if_paid",
    "last_paid_click",
    "latest_visit",
    "pick_visit",
    "visit_order",
]
