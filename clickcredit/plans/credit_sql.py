"""Reference SQL (DuckDB dialect) for :mod:`clickcredit.plans.credit`: pairs every lead with every click before it."""

from clickcredit.plans.core_sql import PAID_LIST

MULTI_TOUCH_REVENUE_CREDIT_SQL = f"""
WITH clicks AS (
    SELECT DISTINCT * FROM sessions WHERE medium IN {PAID_LIST}
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, s.source, s.medium, s.campaign,
           pow(2.0, -(epoch_us(l.created_at) - epoch_us(s.visit_date)) / 1e6 / 86400 / 7) AS weight
    FROM (SELECT DISTINCT ON (lead_id) * FROM leads) l
    JOIN clicks s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
), shares AS (
    SELECT *, 1.0 / count(*) OVER w AS linear, weight / sum(weight) OVER w AS decay
    FROM pairs WINDOW w AS (PARTITION BY lead_id)
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, count(DISTINCT lead_id) AS leads,
       sum(linear) AS linear_leads, sum(linear * amount) AS linear_revenue, sum(decay * amount) AS decay_revenue
FROM shares GROUP BY source, medium, campaign"""

REFERENCE_SQL = {"multi_touch_revenue_credit": MULTI_TOUCH_REVENUE_CREDIT_SQL}
