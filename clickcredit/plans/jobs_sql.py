"""Reference SQL (DuckDB dialect) for the jobs in :mod:`clickcredit.plans.jobs` that return a fixed result."""

from clickcredit.plans.core_sql import CAMPAIGN_MART_SQL

INGEST_SESSIONS_SQL = """
SELECT DISTINCT visitor_id, visit_date, landing_page, source, medium, campaign, content
FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL"""

INGEST_LEADS_SQL = """
SELECT DISTINCT ON (lead_id) lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format
FROM leads"""

INGEST_AD_FEEDS_SQL = """
SELECT DISTINCT ON (feed, ad_id, campaign_date)
       feed, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
       campaign_date, daily_spent
FROM (SELECT 'ya_ads' AS feed, * FROM ya_ads UNION ALL SELECT 'vk_ads' AS feed, * FROM vk_ads)"""

REFERENCE_SQL = {
    "nightly_attribution_job": CAMPAIGN_MART_SQL,
    "campaign_report_export": CAMPAIGN_MART_SQL,
    "ingest_sessions": INGEST_SESSIONS_SQL,
    "ingest_leads": INGEST_LEADS_SQL,
    "ingest_ad_feeds": INGEST_AD_FEEDS_SQL,
}
