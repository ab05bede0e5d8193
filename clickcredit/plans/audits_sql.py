"""Reference SQL (DuckDB dialect) for the queries in :mod:`clickcredit.plans.audits`."""

from clickcredit.plans.core_sql import (
    FUNNEL_CTE,
    LAST_CLICK_IF_PAID_CTE,
    LAST_PAID_CLICK_CTE,
    MART_CTE,
    PAID_LIST,
    PLATFORM_LIST,
    SPEND_CTE,
    with_ctes,
)

_VARIANT = f"(medium IS NULL OR medium NOT IN {PAID_LIST}) AND lower(regexp_replace(medium, '^\\s+|\\s+$', '', 'g')) IN {PAID_LIST}"

SESSIONS_QUALITY_REPORT_SQL = f"""
WITH c AS (
    SELECT count(*) AS total,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS repeated,
           count(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor_id,
           count(*) FILTER (WHERE visit_date IS NULL) AS null_visit_date,
           count(*) FILTER (WHERE {_VARIANT}) AS medium_variant,
           count(*) FILTER (WHERE medium IN {PAID_LIST}) AS paid
    FROM sessions
)
SELECT 'rows' AS check_name, CAST(total AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'repeated_rows', repeated FROM c
UNION ALL SELECT 'null_visitor_id', null_visitor_id FROM c
UNION ALL SELECT 'null_visit_date', null_visit_date FROM c
UNION ALL SELECT 'medium_variant', medium_variant FROM c
UNION ALL SELECT 'paid', paid FROM c"""

LEADS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (lead_id) * FROM leads),
v AS (SELECT visitor_id, min(visit_date) AS first_visit FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id),
c AS (
    SELECT (SELECT count(*) FROM leads) AS total,
           (SELECT count(*) FROM leads) - (SELECT count(DISTINCT lead_id) FROM leads) AS repeated,
           count(*) FILTER (WHERE d.visitor_id IS NULL) AS null_visitor_id,
           count(*) FILTER (WHERE d.visitor_id IS NOT NULL
                            AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.visitor_id = d.visitor_id)) AS unknown_visitor,
           count(*) FILTER (WHERE d.status_id = 142 AND d.closing_reason IS NULL) AS won_without_reason,
           count(*) FILTER (WHERE d.amount IS NOT NULL AND (d.status_id IS NULL OR d.status_id <> 142)) AS amount_not_won,
           count(*) FILTER (WHERE d.created_at < v.first_visit) AS before_any_visit
    FROM d LEFT JOIN v ON d.visitor_id = v.visitor_id
)
SELECT 'rows' AS check_name, CAST(total AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'repeated_rows', repeated FROM c
UNION ALL SELECT 'null_visitor_id', null_visitor_id FROM c
UNION ALL SELECT 'unknown_visitor', unknown_visitor FROM c
UNION ALL SELECT 'won_without_reason', won_without_reason FROM c
UNION ALL SELECT 'amount_not_won', amount_not_won FROM c
UNION ALL SELECT 'before_any_visit', before_any_visit FROM c"""

MEDIUM_VARIANT_AUDIT_SQL = f"""
SELECT source, medium, lower(regexp_replace(medium, '^\\s+|\\s+$', '', 'g')) AS normalized_medium,
       count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM sessions WHERE {_VARIANT}
GROUP BY ALL"""

FEED_OVERLAP_CHECK_SQL = """
WITH a AS (SELECT CAST(campaign_date AS DATE) AS d, utm_source, utm_medium, utm_campaign,
                  CAST(sum(daily_spent) AS BIGINT) AS c FROM ya_ads GROUP BY ALL),
     b AS (SELECT CAST(campaign_date AS DATE) AS d, utm_source, utm_medium, utm_campaign,
                  CAST(sum(daily_spent) AS BIGINT) AS c FROM vk_ads GROUP BY ALL)
SELECT a.d AS campaign_date, a.utm_source, a.utm_medium, a.utm_campaign, a.c AS ya_cost, b.c AS vk_cost
FROM a JOIN b ON a.d = b.d AND a.utm_source = b.utm_source AND a.utm_medium = b.utm_medium
              AND a.utm_campaign = b.utm_campaign"""

LEAD_OUTCOME_ANOMALIES_SQL = """
SELECT lead_id,
       CASE WHEN status_id = 142 AND closing_reason IS NULL THEN 'won_without_reason' ELSE 'amount_not_won' END AS anomaly,
       status_id, amount
FROM (SELECT DISTINCT ON (lead_id) * FROM leads)
WHERE (status_id = 142 AND closing_reason IS NULL)
   OR (amount IS NOT NULL AND (status_id IS NULL OR status_id <> 142))"""

CRAWLER_VISITOR_DETECTION_SQL = """
WITH v AS (SELECT visitor_id, count(*) AS visits FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id),
     t AS (SELECT count(*) AS total FROM sessions)
SELECT v.visitor_id, v.visits, CAST(v.visits AS DOUBLE) / t.total AS visit_share,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM sessions s
                            WHERE s.visitor_id = v.visitor_id AND s.visit_date IS NOT NULL
                            GROUP BY CAST(s.visit_date AS DATE))) AS busiest_day_visits
FROM v, t WHERE v.visits >= 0.01 * t.total"""

UNATTRIBUTED_SPEND_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE) + f""",
p AS (SELECT * FROM (VALUES ('yandex'), ('vk')) t(utm_source)),
f AS (SELECT utm_source, CAST(sum(daily_spent) AS BIGINT) AS feed_spend
      FROM (SELECT utm_source, daily_spent FROM ya_ads UNION ALL SELECT utm_source, daily_spent FROM vk_ads)
      WHERE utm_source IN {PLATFORM_LIST} GROUP BY utm_source),
a AS (SELECT utm_source, CAST(sum(total_cost) AS BIGINT) AS attributed_cost
      FROM mart WHERE utm_source IN {PLATFORM_LIST} GROUP BY utm_source)
SELECT p.utm_source, f.feed_spend, a.attributed_cost,
       CASE WHEN f.feed_spend IS NULL AND a.attributed_cost IS NULL THEN NULL
            ELSE coalesce(f.feed_spend, 0) - coalesce(a.attributed_cost, 0) END AS unattributed_cost
FROM p LEFT JOIN f USING (utm_source) LEFT JOIN a USING (utm_source)"""

SPEND_WITHOUT_VISITORS_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE) + """
SELECT s.* FROM spend s
WHERE NOT EXISTS (SELECT 1 FROM funnel f WHERE f.visit_date = s.campaign_date AND f.utm_source = s.utm_source
                  AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign)"""

PAID_VISITS_WITHOUT_SPEND_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE) + """
SELECT f.* FROM funnel f
WHERE NOT EXISTS (SELECT 1 FROM spend s WHERE f.visit_date = s.campaign_date AND f.utm_source = s.utm_source
                  AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign)"""

LEADS_BEFORE_LAST_PAID_CLICK_SQL = with_ctes(LAST_PAID_CLICK_CTE) + f""",
d AS (SELECT DISTINCT ON (lead_id) * FROM leads)
SELECT d.lead_id, d.visitor_id, d.created_at, a.visit_date AS attributed_visit_date,
       max(s.visit_date) AS preceding_paid_visit_date
FROM d
JOIN lpc a ON a.visitor_id = d.visitor_id AND a.visit_date IS NOT NULL AND d.created_at < a.visit_date
JOIN sessions s ON s.visitor_id = d.visitor_id AND s.medium IN {PAID_LIST} AND s.visit_date <= d.created_at
GROUP BY d.lead_id, d.visitor_id, d.created_at, a.visit_date"""

UNATTRIBUTED_LEADS_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """,
d AS (SELECT DISTINCT ON (lead_id) * FROM leads)
SELECT d.lead_id,
       CASE WHEN d.visitor_id IS NULL THEN 'no_visitor'
            WHEN a.visitor_id IS NULL THEN 'no_paid_visit'
            WHEN a.visit_date IS NULL THEN 'no_visit_time'
            WHEN d.created_at < a.visit_date THEN 'before_last_paid_click'
            ELSE 'other_lead_credited' END AS reason,
       d.status_id, d.amount
FROM d LEFT JOIN lpc a ON a.visitor_id = d.visitor_id
WHERE d.lead_id NOT IN (SELECT lead_id FROM lpc WHERE lead_id IS NOT NULL)"""

ORGANIC_AFTER_PAID_VISITORS_SQL = with_ctes(LAST_PAID_CLICK_CTE, LAST_CLICK_IF_PAID_CTE) + """,
last_any AS (
    SELECT * FROM (
        SELECT visitor_id, visit_date, source, medium,
               row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
                                  medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
        FROM sessions) WHERE rn = 1
)
SELECT p.visitor_id, p.visit_date AS paid_visit_date, l.visit_date AS last_visit_date,
       l.source AS last_source, l.medium AS last_medium
FROM lpc p
JOIN last_any l ON l.visitor_id IS NOT DISTINCT FROM p.visitor_id
WHERE NOT EXISTS (SELECT 1 FROM lcp c WHERE c.visitor_id IS NOT DISTINCT FROM p.visitor_id)"""

_OLD_RUN = (
    LAST_PAID_CLICK_CTE.replace("lpc AS (", "old_lpc AS (")
    .replace("FROM sessions s", "FROM (SELECT * FROM sessions WHERE visit_date < TIMESTAMP '2024-06-01') s")
    .replace("LEFT JOIN leads l", "LEFT JOIN (SELECT * FROM leads WHERE created_at < TIMESTAMP '2024-06-01') l")
)

ATTRIBUTION_SNAPSHOT_DIFF_SQL = with_ctes(LAST_PAID_CLICK_CTE, _OLD_RUN) + """
SELECT CASE WHEN o.visitor_id IS NOT NULL OR n.visitor_id IS NULL AND o.visit_date IS NOT NULL THEN o.visitor_id
            ELSE n.visitor_id END AS visitor_id,
       CASE WHEN o.o_in IS NULL THEN 'added' WHEN n.n_in IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.visit_date AS old_visit_date, o.lead_id AS old_lead_id,
       n.visit_date AS new_visit_date, n.lead_id AS new_lead_id
FROM (SELECT *, TRUE AS o_in FROM old_lpc) o
FULL OUTER JOIN (SELECT *, TRUE AS n_in FROM lpc) n ON o.visitor_id IS NOT DISTINCT FROM n.visitor_id
WHERE o.o_in IS NULL OR n.n_in IS NULL
   OR o.visit_date IS DISTINCT FROM n.visit_date OR o.utm_source IS DISTINCT FROM n.utm_source
   OR o.utm_medium IS DISTINCT FROM n.utm_medium OR o.utm_campaign IS DISTINCT FROM n.utm_campaign
   OR o.lead_id IS DISTINCT FROM n.lead_id OR o.created_at IS DISTINCT FROM n.created_at
   OR o.amount IS DISTINCT FROM n.amount OR o.closing_reason IS DISTINCT FROM n.closing_reason
   OR o.status_id IS DISTINCT FROM n.status_id"""

# Builds the report of every day anew from the rows that had arrived, then compares each with the one before.
REPORT_RESTATEMENT_LOG_SQL = f"""
WITH day AS (
    SELECT CAST(visit_date AS DATE) AS report_day FROM sessions WHERE visit_date IS NOT NULL
    UNION SELECT CAST(created_at AS DATE) FROM leads WHERE created_at IS NOT NULL
), visit AS (
    SELECT report_day, visitor_id, visit_date, source
    FROM day JOIN sessions ON CAST(visit_date AS DATE) <= report_day
    WHERE medium IN {PAID_LIST}
    QUALIFY row_number() OVER (PARTITION BY report_day, visitor_id ORDER BY visit_date DESC, source, medium, campaign) = 1
), credited AS (
    SELECT report_day, v.visitor_id, visit_date, source, lead_id, amount, status_id, closing_reason
    FROM visit v LEFT JOIN leads l
      ON l.visitor_id = v.visitor_id AND created_at >= visit_date AND CAST(created_at AS DATE) <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, v.visitor_id ORDER BY created_at, lead_id) = 1
), report AS (
    SELECT report_day, CAST(visit_date AS DATE) AS visit_date, source AS utm_source, count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count, count(*) FILTER (WHERE status_id = 142 AND closing_reason IS NOT NULL) AS purchases_count,
           coalesce(sum(amount), 0) AS revenue
    FROM credited WHERE source IN {PLATFORM_LIST} GROUP BY ALL
), complete AS (
    SELECT report_day, visit_date, utm_source, coalesce(visitors_count, 0) AS visitors_count, coalesce(leads_count, 0) AS leads_count,
           coalesce(purchases_count, 0) AS purchases_count, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
    FROM (SELECT DISTINCT visit_date, utm_source FROM report) CROSS JOIN day
    LEFT JOIN report USING (report_day, visit_date, utm_source)
)
SELECT * FROM complete
QUALIFY (visitors_count, leads_count, purchases_count, revenue) IS DISTINCT FROM lag(
    (visitors_count, leads_count, purchases_count, revenue), 1, (0, 0, 0, 0)
) OVER (PARTITION BY visit_date, utm_source ORDER BY report_day)"""

REFERENCE_SQL = {
    "report_restatement_log": REPORT_RESTATEMENT_LOG_SQL,
    "sessions_quality_report": SESSIONS_QUALITY_REPORT_SQL,
    "leads_quality_report": LEADS_QUALITY_REPORT_SQL,
    "medium_variant_audit": MEDIUM_VARIANT_AUDIT_SQL,
    "feed_overlap_check": FEED_OVERLAP_CHECK_SQL,
    "lead_outcome_anomalies": LEAD_OUTCOME_ANOMALIES_SQL,
    "crawler_visitor_detection": CRAWLER_VISITOR_DETECTION_SQL,
    "unattributed_spend": UNATTRIBUTED_SPEND_SQL,
    "spend_without_visitors": SPEND_WITHOUT_VISITORS_SQL,
    "paid_visits_without_spend": PAID_VISITS_WITHOUT_SPEND_SQL,
    "leads_before_last_paid_click": LEADS_BEFORE_LAST_PAID_CLICK_SQL,
    "unattributed_leads": UNATTRIBUTED_LEADS_SQL,
    "organic_after_paid_visitors": ORGANIC_AFTER_PAID_VISITORS_SQL,
    "attribution_snapshot_diff": ATTRIBUTION_SNAPSHOT_DIFF_SQL,
}
