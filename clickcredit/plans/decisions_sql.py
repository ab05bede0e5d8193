"""Reference SQL (DuckDB dialect) for :mod:`clickcredit.plans.decisions`."""

from clickcredit.plans.core_sql import (
    ATTRIBUTE_LAST_PAID_CLICK_SQL,
    PAID_LIST,
    PLATFORM_LIST,
    last_paid_click_cte_keeping,
    with_ctes,
)
from clickcredit.plans.kpis_sql import CAMPAIGN_KPIS_SQL, FIRST_PAID_CLICK_ATTRIBUTION_SQL

# Compares every day of the full campaign calendar with the fourteen days before it, in whole numbers.
CAMPAIGN_ANOMALY_ALERTS_SQL = f"""
WITH daily AS (
    SELECT 'spend' AS metric, CAST(campaign_date AS DATE) AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS value
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY ALL
    UNION ALL
    SELECT 'visits', CAST(visit_date AS DATE), source, medium, campaign, count(*)
    FROM sessions WHERE visit_date IS NOT NULL AND medium IN {PAID_LIST} GROUP BY ALL
), campaigns AS (
    SELECT metric, utm_source, utm_medium, utm_campaign, min(day) AS first FROM daily GROUP BY ALL
), calendar AS (
    SELECT c.*, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
    FROM campaigns c JOIN (SELECT metric, max(day) AS last FROM daily GROUP BY metric) USING (metric)
), series AS (
    SELECT c.*, coalesce(d.value, 0) AS value
    FROM calendar c LEFT JOIN daily d
      ON d.metric = c.metric AND d.day = c.day AND d.utm_source IS NOT DISTINCT FROM c.utm_source
     AND d.utm_medium IS NOT DISTINCT FROM c.utm_medium AND d.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
), compared AS (
    SELECT *, sum(value) OVER w AS s, sum(value * value) OVER w AS q
    FROM series
    WINDOW w AS (PARTITION BY metric, utm_source, utm_medium, utm_campaign ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT metric, day, utm_source, utm_medium, utm_campaign, CAST(value AS BIGINT) AS value, s / 14 AS baseline_mean
FROM compared
WHERE day >= first + 14 AND (14 * value - s) * (14 * value - s) > 9 * (14 * q - s * s)"""

CREATIVE_CONVERSION_TEST_SQL = with_ctes(last_paid_click_cte_keeping("content")) + """,
creative AS (
    SELECT utm_source, utm_medium, utm_campaign, content, count(*) AS visitors, count(lead_id) AS leads
    FROM lpc WHERE visitor_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, CAST(sum(visitors) OVER w - visitors AS BIGINT) AS other_visitors, CAST(sum(leads) OVER w - leads AS BIGINT) AS other_leads
    FROM creative WINDOW w AS (PARTITION BY utm_source, utm_medium, utm_campaign)
), tested AS (
    SELECT *, (leads + other_leads) / (visitors + other_visitors) AS p,
           CASE WHEN p > 0 AND p < 1 THEN
               (leads / visitors - other_leads / other_visitors) / sqrt(p * (1 - p) * (1 / visitors + 1 / other_visitors))
           END AS z
    FROM pairs WHERE other_visitors > 0
)
SELECT utm_source, utm_medium, utm_campaign, content, visitors, leads, other_visitors, other_leads, z,
       CASE WHEN z IS NULL OR least(leads + other_leads, visitors + other_visitors - leads - other_leads)
                              * least(visitors, other_visitors) < 5 * (visitors + other_visitors) THEN 'unclear'
            WHEN z > 1.96 THEN 'better' WHEN z < -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM tested"""

CAMPAIGN_PROFIT_VERDICT_SQL = f"""
WITH worth AS (
    SELECT utm_source, utm_medium, utm_campaign, coalesce(amount, 0) AS worth
    FROM ({ATTRIBUTE_LAST_PAID_CLICK_SQL}) WHERE visitor_id IS NOT NULL
), campaign AS (
    SELECT utm_source, utm_medium, utm_campaign, count(*) AS visitors, CAST(sum(worth) AS BIGINT) AS revenue FROM worth GROUP BY ALL
), spread AS (
    SELECT CASE WHEN count(*) > 1 THEN sqrt(CAST(count(*) * sum(CAST(worth AS HUGEINT) * worth) - sum(worth) * sum(worth) AS DOUBLE)
                                            / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS spread
    FROM worth
), judged AS (
    SELECT c.*, k.total_cost, c.revenue - k.total_cost AS profit,
           1.96 * spread * sqrt(visitors) AS margin
    FROM spread, campaign c JOIN ({CAMPAIGN_KPIS_SQL}) k USING (utm_source, utm_medium, utm_campaign) WHERE k.total_cost > 0
)
SELECT *, CASE WHEN profit > margin THEN 'gain' WHEN profit < -margin THEN 'loss' ELSE 'unclear' END AS verdict FROM judged"""

LEAD_ARRIVAL_CURVE_SQL = f"""
WITH watched AS (
    SELECT utm_source, created_at, date_sub('day', visit_date, coalesce(created_at, latest)) AS days
    FROM ({FIRST_PAID_CLICK_ATTRIBUTION_SQL}), (SELECT max(created_at) AS latest FROM leads)
    WHERE visitor_id IS NOT NULL AND utm_source IN {PLATFORM_LIST} AND coalesce(created_at, latest) >= visit_date
), daily AS (
    SELECT utm_source, days, count(created_at) AS new_leads,
           (SELECT count(*) FROM watched o WHERE o.utm_source = w.utm_source AND o.days >= w.days) AS at_risk
    FROM watched w GROUP BY utm_source, days HAVING count(created_at) > 0
)
SELECT utm_source, days, at_risk, new_leads,
       1 - (SELECT product(1 - e.new_leads / e.at_risk) FROM daily e WHERE e.utm_source = d.utm_source AND e.days <= d.days) AS lead_share
FROM daily d"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""
WITH campaign AS (
    SELECT source, medium, campaign, row_number() OVER (ORDER BY source NULLS LAST, medium, campaign NULLS LAST) AS no
    FROM (SELECT DISTINCT source, medium, campaign FROM sessions WHERE medium IN {PAID_LIST})
), reached AS (
    SELECT DISTINCT c.*, visitor_id, count(DISTINCT visitor_id) OVER (PARTITION BY no) AS visitors
    FROM sessions s JOIN campaign c
      ON s.medium = c.medium AND s.source IS NOT DISTINCT FROM c.source AND s.campaign IS NOT DISTINCT FROM c.campaign
    WHERE visitor_id IS NOT NULL
)
SELECT *, shared_visitors / least(a_visitors, b_visitors) AS overlap
FROM (
    SELECT a.source AS a_source, a.medium AS a_medium, a.campaign AS a_campaign,
           b.source AS b_source, b.medium AS b_medium, b.campaign AS b_campaign,
           a.visitors AS a_visitors, b.visitors AS b_visitors, count(*) AS shared_visitors
    FROM reached a JOIN reached b ON a.visitor_id = b.visitor_id AND a.no < b.no
    GROUP BY ALL
)"""

REFERENCE_SQL = {
    "campaign_audience_overlap": CAMPAIGN_AUDIENCE_OVERLAP_SQL,
    "campaign_profit_verdict": CAMPAIGN_PROFIT_VERDICT_SQL,
    "lead_arrival_curve": LEAD_ARRIVAL_CURVE_SQL,
    "campaign_anomaly_alerts": CAMPAIGN_ANOMALY_ALERTS_SQL,
    "creative_conversion_test": CREATIVE_CONVERSION_TEST_SQL,
}
