"""Calendar helpers over TIMESTAMP_NTZ columns (independent of the session time zone)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_start(day) -> Column:
    """The Monday of the ISO week containing ``day``."""
    return F.trunc(_col(day), "week")


def month_start(day) -> Column:
    """The first day of the calendar month containing ``day``."""
    return F.trunc(_col(day), "month")


def whole_days_between(start, end) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded toward zero: 47 hours is 1.

    Counts elapsed time, not midnights crossed, and does not depend on the time zone.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def elapsed_days(start, end) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, fractions included, independent of the time zone."""
    gap = _col(end) - _col(start)
    seconds = (
        F.extract(F.lit("HOUR"), gap) * 3600 + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap).cast("double")
    )
    return F.extract(F.lit("DAY"), gap) + seconds / 86400


def hour_start(ts) -> Column:
    """The timestamp truncated to its clock hour, staying TIMESTAMP_NTZ.

    Built from the timestamp's own fields: ``date_trunc`` returns a zoned
    timestamp, which shifts wall-clock hours inside a daylight-saving gap.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
