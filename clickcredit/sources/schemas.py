"""Declared schemas of the four raw tables and of the shared intermediate results."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SESSIONS = _schema(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("landing_page", StringType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("content", StringType()),
)

LEADS = _schema(
    ("lead_id", StringType()),
    ("visitor_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
    ("learning_format", StringType()),
)

AD_FEED = _schema(
    ("ad_id", LongType()),
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("utm_content", StringType()),
    ("campaign_date", TimestampNTZType()),
    ("daily_spent", LongType()),
)

TABLE_SCHEMAS = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "ya_ads": AD_FEED,
    "vk_ads": AD_FEED,
}

# One row per credited visitor (the attribution table).
ATTRIBUTION = _schema(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("lead_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
)

# One row per attributed campaign-day and matching spend row (the campaign mart).
CAMPAIGN_MART = _schema(
    ("visit_date", DateType()),
    ("visitors_count", LongType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("total_cost", LongType()),
    ("leads_count", LongType()),
    ("purchases_count", LongType()),
    ("revenue", LongType()),
)

ATTRIBUTION_COLUMNS = ATTRIBUTION.fieldNames()
MART_COLUMNS = CAMPAIGN_MART.fieldNames()
