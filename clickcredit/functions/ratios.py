"""Exact unit-cost, conversion and ROI expressions.

Every ratio is a ratio of group sums, computed in exact decimals: both operands
are cast to ``decimal(20,2)`` (after multiplying by 100 for percentages), the
quotient keeps 18 fractional digits, and the result is rounded to 2 places with
halves going away from zero. Doubles would misround (23/160 gives 14.37% in
floating point instead of 14.38%).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcredit.config import RATIO_TYPE


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator, denominator, percent: bool = False) -> Column:
    """round(numerator [* 100] / denominator, 2) in exact decimal arithmetic.

    NULL when either side is NULL. The caller guards a zero denominator.
    """
    num = _col(numerator) * F.lit(100) if percent else _col(numerator)
    quotient = num.cast(RATIO_TYPE) / _col(denominator).cast(RATIO_TYPE)
    return F.round(quotient, 2).cast(RATIO_TYPE)


def cost_per(cost, count) -> Column:
    """Unit cost: 0 when the count is 0, otherwise cost / count (NULL when cost is NULL)."""
    return F.when(_col(count) == 0, F.lit(0).cast(RATIO_TYPE)).otherwise(exact_ratio(cost, count))


def roi(revenue, cost) -> Column:
    """(revenue - cost) * 100 / cost; 0 when cost is 0 or NULL, or revenue is NULL."""
    revenue, cost = _col(revenue), _col(cost)
    undefined = cost.isNull() | (cost == 0) | revenue.isNull()
    return F.when(undefined, F.lit(0).cast(RATIO_TYPE)).otherwise(exact_ratio(revenue - cost, cost, percent=True))


def percent_of(part, whole) -> Column:
    """part * 100 / whole, NULL when whole is 0 or NULL."""
    return F.when(_col(whole) != 0, exact_ratio(part, whole, percent=True))


def profit(revenue, cost) -> Column:
    """revenue - cost, NULL when either is NULL."""
    return _col(revenue) - _col(cost)


def share_of(part, whole) -> Column:
    """part / whole as a double; NULL when either is NULL or whole is 0."""
    return F.when(_col(whole) != 0, _col(part).cast("double") / _col(whole).cast("double"))
