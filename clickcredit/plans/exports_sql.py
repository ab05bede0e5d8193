"""Reference SQL (DuckDB dialect) for :mod:`clickcredit.plans.exports`."""

from clickcredit.plans.audits_sql import CRAWLER_VISITOR_DETECTION_SQL
from clickcredit.plans.core_sql import FUNNEL_CTE, LAST_PAID_CLICK_CTE, PAID_LIST, PLATFORM_LIST, with_ctes


def _repaired(tag: str) -> str:
    return rf"lower(regexp_replace({tag}, '^[\s\v\x1C-\x1F\x{{85}}\p{{Z}}]+|[\s\v\x1C-\x1F\x{{85}}\p{{Z}}]+$', '', 'g'))"


CAMPAIGN_TAG_REPAIR_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, {_repaired('utm_source')} AS repaired_source,
       {_repaired('utm_medium')} AS repaired_medium, {_repaired('utm_campaign')} AS repaired_campaign,
       CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(spend) AS BIGINT) AS spend
FROM (
    SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, 1 AS visits, 0 AS spend FROM sessions
    UNION ALL SELECT utm_source, utm_medium, utm_campaign, 0, daily_spent FROM ya_ads
    UNION ALL SELECT utm_source, utm_medium, utm_campaign, 0, daily_spent FROM vk_ads
)
GROUP BY utm_source, utm_medium, utm_campaign
HAVING (utm_source, utm_medium, utm_campaign) IS DISTINCT FROM (repaired_source, repaired_medium, repaired_campaign)"""

RETARGETING_AUDIENCE_EXPORT_SQL = f"""
SELECT source AS platform, visitor_id, max(visit_date) AS last_paid_visit
FROM sessions s
WHERE source IN {PLATFORM_LIST} AND medium IN {PAID_LIST} AND visitor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.visitor_id = s.visitor_id)
GROUP BY source, visitor_id"""

CRAWLER_SPEND_CLAIM_SQL = f"""
WITH crawler AS ({CRAWLER_VISITOR_DETECTION_SQL}), click AS (
    SELECT CAST(visit_date AS DATE) AS campaign_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           count(*) AS clicks, count(*) FILTER (WHERE visitor_id IN (SELECT visitor_id FROM crawler)) AS crawler_clicks
    FROM (SELECT DISTINCT * FROM sessions) WHERE medium IN {PAID_LIST} GROUP BY ALL
), spend AS (
    SELECT feed, CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM (
        SELECT DISTINCT ON (feed, ad_id, campaign_date) *
        FROM (SELECT 'ya_ads' AS feed, * FROM ya_ads UNION ALL SELECT 'vk_ads', * FROM vk_ads)
    ) GROUP BY ALL
)
SELECT feed, campaign_date, utm_source, utm_medium, utm_campaign, clicks, crawler_clicks, total_cost,
       CAST(total_cost AS DOUBLE) * crawler_clicks / clicks AS claim
FROM spend JOIN click USING (campaign_date, utm_source, utm_medium, utm_campaign) WHERE crawler_clicks > 0"""

OFFLINE_CONVERSION_EXPORT_SQL = f"""
SELECT s.source AS platform, l.lead_id, l.visitor_id, max(s.visit_date) AS click_time, l.created_at AS conversion_time, l.amount AS value
FROM (SELECT DISTINCT ON (lead_id) * FROM leads) l
JOIN sessions s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
WHERE l.status_id = 142 AND l.closing_reason IS NOT NULL AND s.source IN {PLATFORM_LIST} AND s.medium IN {PAID_LIST}
GROUP BY ALL"""

# Erasing whole visitors leaves the credit of all others as it is.
INACTIVE_VISITOR_PURGE_SQL = (
    with_ctes(
        LAST_PAID_CLICK_CTE.replace(
            "WHERE s.medium",
            """WHERE s.visitor_id IS NOT NULL
          AND s.visitor_id NOT IN (
              SELECT visitor_id FROM sessions
              WHERE visitor_id IS NOT NULL AND (visit_date IS NULL OR visit_date >= TIMESTAMP '2024-06-01')
              UNION ALL SELECT visitor_id FROM leads
              WHERE visitor_id IS NOT NULL AND (created_at IS NULL OR created_at >= TIMESTAMP '2024-06-01')
          ) AND s.medium""",
        ),
        FUNNEL_CTE,
    )
    + "SELECT * FROM funnel"
)

REFERENCE_SQL = {
    "offline_conversion_export": OFFLINE_CONVERSION_EXPORT_SQL,
    "inactive_visitor_purge": INACTIVE_VISITOR_PURGE_SQL,
    "crawler_spend_claim": CRAWLER_SPEND_CLAIM_SQL,
    "campaign_tag_repair": CAMPAIGN_TAG_REPAIR_SQL,
    "retargeting_audience_export": RETARGETING_AUDIENCE_EXPORT_SQL,
}
