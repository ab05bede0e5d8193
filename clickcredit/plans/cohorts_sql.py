"""Reference SQL (DuckDB dialect) for :mod:`clickcredit.plans.cohorts`."""

from clickcredit.plans.core_sql import PAID_LIST, PLATFORM_LIST

_PAYBACK_CTE = f"""
WITH first_click AS (
    SELECT visitor_id, visit_date, source AS utm_source, CAST(date_trunc('week', visit_date) AS DATE) AS cohort_week
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS rn
        FROM sessions WHERE medium IN {PAID_LIST} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL
    ) WHERE rn = 1 AND source IN {PLATFORM_LIST}
), spend AS (
    SELECT CAST(date_trunc('week', campaign_date) AS DATE) AS cohort_week, utm_source, CAST(sum(daily_spent) AS BIGINT) AS spend
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) WHERE utm_source IN {PLATFORM_LIST} GROUP BY ALL
), cohort AS (
    SELECT cohort_week, utm_source FROM first_click UNION SELECT cohort_week, utm_source FROM spend
), grid AS (
    SELECT *, unnest(range(0, date_diff('day', cohort_week, latest) // 7 + 1)) AS weeks_since
    FROM cohort, (SELECT CAST(date_trunc('week', max(created_at)) AS DATE) AS latest FROM leads) WHERE cohort_week <= latest
), earned AS (
    SELECT f.cohort_week, f.utm_source, l.created_at, l.amount
    FROM first_click f JOIN (SELECT DISTINCT ON (lead_id) * FROM leads) l
      ON l.visitor_id = f.visitor_id AND l.created_at >= f.visit_date
), payback AS (
    SELECT g.cohort_week, g.utm_source, CAST(g.weeks_since AS BIGINT) AS weeks_since,
           (SELECT count(*) FROM first_click f WHERE f.cohort_week = g.cohort_week AND f.utm_source = g.utm_source) AS visitors,
           s.spend,
           CAST(coalesce((
               SELECT sum(e.amount) FROM earned e
               WHERE e.cohort_week = g.cohort_week AND e.utm_source = g.utm_source
                 AND e.created_at < g.cohort_week + to_days(CAST(7 * (g.weeks_since + 1) AS INTEGER))
           ), 0) AS BIGINT) AS revenue_to_date
    FROM grid g LEFT JOIN spend s USING (cohort_week, utm_source)
)"""

ACQUISITION_COHORT_PAYBACK_SQL = _PAYBACK_CTE + """
SELECT *, CASE WHEN spend <> 0 THEN revenue_to_date / spend END AS payback FROM payback"""

COHORT_REVENUE_PROJECTION_SQL = _PAYBACK_CTE + """, growth AS (
    SELECT a.utm_source, a.weeks_since AS k,
           CASE WHEN sum(a.revenue_to_date) = 0 THEN 1 ELSE sum(b.revenue_to_date) / sum(a.revenue_to_date) END AS growth
    FROM payback a JOIN payback b
      ON b.cohort_week = a.cohort_week AND b.utm_source = a.utm_source AND b.weeks_since = a.weeks_since + 1
    GROUP BY ALL
), latest AS (
    SELECT cohort_week, utm_source, max(weeks_since) AS weeks_observed, arg_max(revenue_to_date, weeks_since) AS observed_revenue
    FROM payback GROUP BY ALL
)
SELECT cohort_week, utm_source, weeks_observed, observed_revenue, observed_revenue * coalesce(
           (SELECT product(growth) FROM growth g WHERE g.utm_source = l.utm_source AND g.k >= l.weeks_observed), 1
       ) AS projected_revenue
FROM latest l"""

REFERENCE_SQL = {
    "acquisition_cohort_payback": ACQUISITION_COHORT_PAYBACK_SQL,
    "cohort_revenue_projection": COHORT_REVENUE_PROJECTION_SQL,
}
