"""Reference SQL (DuckDB dialect) for the streaming and day-by-day jobs: after all rows arrive they equal the batch results."""

from clickcredit.plans.core_sql import (
    ATTRIBUTE_LAST_PAID_CLICK_SQL,
    CAMPAIGN_FUNNEL_SQL,
    CAMPAIGN_MART_SQL,
    DAILY_AD_SPEND_SQL,
    PAID_LIST,
)

STREAMING_SESSION_DEDUP_SQL = """
SELECT DISTINCT visitor_id, visit_date, landing_page, source, medium, campaign, content FROM sessions"""

STREAMING_PAID_VISITS_HOURLY_SQL = f"""
SELECT date_trunc('hour', visit_date) AS hour_start, source, count(*) AS visits
FROM sessions WHERE visit_date IS NOT NULL AND medium IN {PAID_LIST}
GROUP BY ALL"""

REFERENCE_SQL = {
    "streaming_last_paid_click": ATTRIBUTE_LAST_PAID_CLICK_SQL,
    "streaming_campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "streaming_daily_ad_spend": DAILY_AD_SPEND_SQL,
    "streaming_session_dedup": STREAMING_SESSION_DEDUP_SQL,
    "streaming_paid_visits_hourly": STREAMING_PAID_VISITS_HOURLY_SQL,
    "mart_daily_upsert": CAMPAIGN_MART_SQL,
    "rolling_mart_backfill": CAMPAIGN_MART_SQL,
}
