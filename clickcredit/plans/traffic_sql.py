"""Reference SQL (DuckDB dialect) for the queries in :mod:`clickcredit.plans.traffic`."""

from clickcredit.plans.core_sql import PAID_LIST

_FEEDS = """(SELECT 'ya_ads' AS feed, * FROM ya_ads UNION ALL SELECT 'vk_ads' AS feed, * FROM vk_ads)"""

DAILY_VISIT_VOLUME_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_day, source, medium, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM sessions GROUP BY ALL"""

DAILY_LEAD_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS lead_day, status_id, count(*) AS leads, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM (SELECT DISTINCT ON (lead_id) * FROM leads) GROUP BY ALL"""

PAID_VISIT_SHARE_DAILY_SQL = f"""
SELECT visit_day, visits, paid_visits, CAST(paid_visits AS DOUBLE) / visits AS paid_share
FROM (SELECT CAST(visit_date AS DATE) AS visit_day, count(*) AS visits,
             count(*) FILTER (WHERE medium IN {PAID_LIST}) AS paid_visits
      FROM sessions WHERE visit_date IS NOT NULL GROUP BY ALL)"""

VISITS_PER_VISITOR_HISTOGRAM_SQL = """
SELECT visits, count(*) AS visitors
FROM (SELECT visitor_id, count(*) AS visits FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id)
GROUP BY visits"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH vd AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS visit_day FROM sessions
            WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
     fd AS (SELECT visitor_id, min(visit_day) AS first_day FROM vd GROUP BY visitor_id)
SELECT vd.visit_day, count(*) FILTER (WHERE vd.visit_day = fd.first_day) AS new_visitors,
       count(*) FILTER (WHERE vd.visit_day > fd.first_day) AS returning_visitors
FROM vd JOIN fd USING (visitor_id) GROUP BY vd.visit_day"""

HOURLY_VISIT_PROFILE_SQL = f"""
SELECT CAST(hour(visit_date) AS INTEGER) AS hour_of_day, coalesce(medium IN {PAID_LIST}, FALSE) AS paid,
       count(*) AS visits
FROM sessions WHERE visit_date IS NOT NULL GROUP BY ALL"""

CAMPAIGN_SPEND_TOTALS_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_spent,
       count(DISTINCT CAST(campaign_date AS DATE)) AS active_days, count(DISTINCT (feed, ad_id)) AS ads
FROM {_FEEDS} GROUP BY ALL"""

AD_LEVEL_SPEND_SQL = f"""
SELECT feed, ad_id, CAST(sum(daily_spent) AS BIGINT) AS total_spent, count(DISTINCT CAST(campaign_date AS DATE)) AS days,
       min(CAST(campaign_date AS DATE)) AS first_day, max(CAST(campaign_date AS DATE)) AS last_day
FROM (SELECT DISTINCT * FROM {_FEEDS}) GROUP BY feed, ad_id"""

CUMULATIVE_SPEND_BY_SOURCE_SQL = f"""
SELECT spend_day, utm_source, day_spent,
       CAST(sum(day_spent) OVER (PARTITION BY utm_source ORDER BY spend_day) AS BIGINT) AS cumulative_spent
FROM (SELECT CAST(campaign_date AS DATE) AS spend_day, utm_source, CAST(sum(daily_spent) AS BIGINT) AS day_spent
      FROM {_FEEDS} GROUP BY ALL)"""

REPEAT_PURCHASERS_SQL = """
SELECT visitor_id, count(*) AS won_leads, CAST(sum(amount) AS BIGINT) AS total_amount,
       min(created_at) AS first_won_at, max(created_at) AS last_won_at
FROM (SELECT DISTINCT ON (lead_id) * FROM leads) WHERE visitor_id IS NOT NULL AND status_id = 142
GROUP BY visitor_id HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "daily_visit_volume": DAILY_VISIT_VOLUME_SQL,
    "daily_lead_volume": DAILY_LEAD_VOLUME_SQL,
    "paid_visit_share_daily": PAID_VISIT_SHARE_DAILY_SQL,
    "visits_per_visitor_histogram": VISITS_PER_VISITOR_HISTOGRAM_SQL,
    "new_vs_returning_daily": NEW_VS_RETURNING_DAILY_SQL,
    "hourly_visit_profile": HOURLY_VISIT_PROFILE_SQL,
    "campaign_spend_totals": CAMPAIGN_SPEND_TOTALS_SQL,
    "ad_level_spend": AD_LEVEL_SPEND_SQL,
    "cumulative_spend_by_source": CUMULATIVE_SPEND_BY_SOURCE_SQL,
    "repeat_purchasers": REPEAT_PURCHASERS_SQL,
}
