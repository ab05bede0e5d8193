"""clickcredit: last-paid-click marketing attribution on Spark.

Given website visits, CRM leads and daily ad-spend feeds, the library credits
each visitor to their last paid click, books their lead to that click, joins
same-day ad cost and derives funnel conversion, unit costs, ROI and profit.

Layout:

* ``sources``    declared schemas, validated readers, CSV and table sinks, ingest jobs
* ``functions``  column expressions: paid-medium predicates, exact ratios, calendar helpers
* ``operators``  DataFrame -> DataFrame building blocks (attribution, funnel, spend, mart, lags)
* ``plans``      the reports and jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS, WON_STATUS

__all__ = ["AD_PLATFORMS", "PAID_MEDIUMS", "WON_STATUS"]
