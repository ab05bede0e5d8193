"""The paid clicks behind a visitor's leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS
from clickcredit.functions.digests import row_digest
from clickcredit.functions.predicates import is_paid


def paid_touches(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """``visitor_id, visit_date, source, medium, campaign`` of the distinct paid visits with an id and a time.

    Visits that are equal in every column are repeats of one. A digest of the row
    tells them apart, so long landing pages are not shuffled.
    """
    timed = sessions.where(is_paid("medium", paid) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    tags = ("visitor_id", "visit_date", "source", "medium", "campaign")
    return timed.select(*tags, row_digest(sessions).alias("_digest")).distinct().select(*tags)


def one_row_per_lead(leads: DataFrame) -> DataFrame:
    """Leads with an id and a time for their visitor, each ``lead_id`` once."""
    return leads.dropDuplicates(["lead_id"]).where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
