"""Row predicates shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS, WON_STATUS


def is_paid(medium: Column | str = "medium", paid=PAID_MEDIUMS) -> Column:
    """True when the medium is exactly one of ``paid``; NULL medium is never paid (the result is NULL)."""
    return F.col(medium).isin(*paid) if isinstance(medium, str) else medium.isin(*paid)


def is_paid_flag(medium: Column | str = "medium", paid=PAID_MEDIUMS) -> Column:
    """Two-valued version of :func:`is_paid`: false for NULL medium."""
    return F.coalesce(is_paid(medium, paid), F.lit(False))


def is_platform(source: Column | str = "utm_source", platforms=AD_PLATFORMS) -> Column:
    """True when the source is exactly one of the ad platforms."""
    return F.col(source).isin(*platforms) if isinstance(source, str) else source.isin(*platforms)


def is_purchase(status: str = "status_id", reason: str = "closing_reason", won: int = WON_STATUS) -> Column:
    """A purchase: a won status with a closing reason present."""
    return (F.col(status) == F.lit(won)) & F.col(reason).isNotNull()


def normalized_paid_variant(medium: str = "medium", paid=PAID_MEDIUMS) -> Column:
    """The paid medium a value becomes after trimming and lower-casing, when it is not already exactly paid.

    NULL when the value is exactly paid, or when it is not paid even after normalising.
    """
    normalized = F.lower(F.regexp_replace(F.col(medium), r"^\s+|\s+$", ""))
    return F.when(~is_paid_flag(medium, paid) & normalized.isin(*paid), normalized)
