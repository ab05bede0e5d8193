"""Reference SQL (DuckDB dialect) for the queries in :mod:`clickcredit.plans.kpis`."""

from clickcredit.plans.core_sql import (
    CAMPAIGN_DAY_ORDER_SQL,
    FUNNEL_CTE,
    LAST_CLICK_IF_PAID_CTE,
    LAST_PAID_CLICK_CTE,
    MART_CTE,
    PAID_LIST,
    PLATFORM_LIST,
    SPEND_CTE,
    WON_LEAD_LAGS_CTE,
    cost_per_sql,
    last_paid_click_cte_keeping,
    percent_sql,
    ranked_attribution,
    ratio_sql,
    roi_sql,
    with_ctes,
)

_MART = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE)
_FUNNEL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE)


def _unit_costs(keys: str, where: str) -> str:
    return f"""
SELECT {keys},
       {cost_per_sql('C', 'V')} AS cpu, {cost_per_sql('C', 'L')} AS cpl,
       {cost_per_sql('C', 'P')} AS cppu, {roi_sql('R', 'C')} AS roi
FROM (
    SELECT {keys}, CAST(sum(visitors_count) AS BIGINT) AS V, CAST(sum(leads_count) AS BIGINT) AS L,
           CAST(sum(purchases_count) AS BIGINT) AS P, CAST(sum(total_cost) AS BIGINT) AS C,
           CAST(sum(revenue) AS BIGINT) AS R
    FROM ({where}) GROUP BY {keys}
)"""


def _conversion(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, visitors_count, leads_count, purchases_count,
       {percent_sql('leads_count', 'visitors_count')} AS click_to_lead,
       {percent_sql('purchases_count', 'leads_count')} AS lead_to_paid
FROM (
    SELECT {keys}, CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
           CAST(sum(leads_count) AS BIGINT) AS leads_count, CAST(sum(purchases_count) AS BIGINT) AS purchases_count
    FROM ({source}) GROUP BY {keys}
)"""


CAMPAIGN_KPIS_SQL = _MART + f"""
SELECT utm_source, utm_medium, utm_campaign, V AS visitors_count, L AS leads_count, P AS purchases_count,
       C AS total_cost, R AS revenue,
       {cost_per_sql('C', 'V')} AS cpu, {cost_per_sql('C', 'L')} AS cpl,
       {cost_per_sql('C', 'P')} AS cppu, {roi_sql('R', 'C')} AS roi
FROM (
    SELECT utm_source, utm_medium, utm_campaign, CAST(sum(visitors_count) AS BIGINT) AS V,
           CAST(sum(leads_count) AS BIGINT) AS L, CAST(sum(purchases_count) AS BIGINT) AS P,
           CAST(sum(total_cost) AS BIGINT) AS C, CAST(sum(revenue) AS BIGINT) AS R
    FROM mart GROUP BY utm_source, utm_medium, utm_campaign
)"""

WEEKLY_SOURCE_KPIS_SQL = _MART + _unit_costs(
    "week_start, utm_source",
    f"SELECT CAST(date_trunc('week', visit_date) AS DATE) AS week_start, * FROM mart WHERE utm_source IN {PLATFORM_LIST}",
)

DAILY_SOURCE_FUNNEL_SQL = _FUNNEL + _conversion(
    "visit_date, utm_source", f"SELECT * FROM funnel WHERE utm_source IN {PLATFORM_LIST}"
)

CAMPAIGN_CONVERSION_SQL = _FUNNEL + _conversion("utm_source, utm_medium, utm_campaign", "SELECT * FROM funnel")

ROI_BY_MEDIUM_SQL = _MART + f"""
SELECT utm_source, utm_medium, total_cost, total_revenue, {roi_sql('total_revenue', 'total_cost')} AS roi
FROM (
    SELECT utm_source, utm_medium, CAST(sum(total_cost) AS BIGINT) AS total_cost,
           CAST(sum(revenue) AS BIGINT) AS total_revenue
    FROM mart WHERE utm_source IN {PLATFORM_LIST} GROUP BY utm_source, utm_medium
)"""

TOP_CAMPAIGN_DAYS_BY_ROI_SQL = _MART + f"""
SELECT visit_date, utm_source, utm_medium, utm_campaign, total_cost, revenue,
       {ratio_sql('coalesce(revenue, 0) - total_cost', 'total_cost', percent=True)} AS roi
FROM mart WHERE total_cost > 0
ORDER BY roi DESC, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         utm_campaign ASC NULLS LAST, total_cost ASC NULLS LAST
LIMIT 20"""

CAMPAIGN_ROI_RANK_SQL = f"""
WITH kpis AS ({CAMPAIGN_KPIS_SQL})
SELECT k.utm_source, k.utm_medium, k.utm_campaign, k.roi,
       1 + (SELECT count(*) FROM kpis o WHERE o.utm_source IS NOT DISTINCT FROM k.utm_source AND o.roi > k.roi)
           AS roi_rank
FROM kpis k"""

ATTRIBUTED_REVENUE_SHARE_SQL = _FUNNEL + """
SELECT utm_source, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
           AS revenue_share
FROM (SELECT utm_source, CAST(sum(revenue) AS BIGINT) AS revenue FROM funnel GROUP BY utm_source)"""

LEAD_STATUS_BREAKDOWN_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT utm_source, status_id, count(*) AS leads, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM lpc WHERE lead_id IS NOT NULL GROUP BY utm_source, status_id"""

REVENUE_BY_LEAD_DAY_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT CAST(created_at AS DATE) AS lead_day, utm_source, count(*) AS leads,
       count(*) FILTER (WHERE status_id = 142 AND closing_reason IS NOT NULL) AS purchases,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM lpc WHERE lead_id IS NOT NULL GROUP BY ALL"""

LANDING_PAGE_CONVERSION_SQL = with_ctes(last_paid_click_cte_keeping("landing_page")) + """
SELECT landing_page, count(visitor_id) AS visitors, count(lead_id) AS leads,
       count(*) FILTER (WHERE status_id = 142 AND closing_reason IS NOT NULL) AS purchases
FROM lpc GROUP BY landing_page"""

CONTENT_PERFORMANCE_SQL = with_ctes(last_paid_click_cte_keeping("content")) + """
SELECT utm_source, content, count(visitor_id) AS visitors, count(lead_id) AS leads,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM lpc GROUP BY utm_source, content"""

ATTRIBUTION_MODEL_COMPARISON_SQL = with_ctes(LAST_PAID_CLICK_CTE, LAST_CLICK_IF_PAID_CTE) + """,
a AS (SELECT utm_source, count(visitor_id) AS v, count(lead_id) AS l, CAST(sum(amount) AS BIGINT) AS r
      FROM lpc GROUP BY utm_source),
b AS (SELECT utm_source, count(visitor_id) AS v, count(lead_id) AS l, CAST(sum(amount) AS BIGINT) AS r
      FROM lcp GROUP BY utm_source)
SELECT coalesce(a.utm_source, b.utm_source) AS utm_source,
       coalesce(a.v, 0) AS visitors_lpc, coalesce(a.l, 0) AS leads_lpc, a.r AS revenue_lpc,
       coalesce(b.v, 0) AS visitors_lcp, coalesce(b.l, 0) AS leads_lcp, b.r AS revenue_lcp
FROM a FULL OUTER JOIN b ON a.utm_source IS NOT DISTINCT FROM b.utm_source"""

_DISCRETE_P90_BY_SOURCE = """
SELECT utm_source, max(n) AS won_leads, max(lag_days) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS days_for_close
FROM (
    SELECT source AS utm_source, lag_days,
           row_number() OVER (PARTITION BY source ORDER BY lag_days) AS pos,
           count(*) OVER (PARTITION BY source) AS n
    FROM lags
) GROUP BY utm_source"""

DAYS_TO_CLOSE_P90_BY_SOURCE_SQL = with_ctes(WON_LEAD_LAGS_CTE) + _DISCRETE_P90_BY_SOURCE

LEAD_LAG_HISTOGRAM_SQL = with_ctes(WON_LEAD_LAGS_CTE) + """
SELECT lag_days, pairs,
       CAST(sum(pairs) OVER (ORDER BY lag_days) AS DOUBLE) / CAST(sum(pairs) OVER () AS DOUBLE) AS cumulative_share
FROM (SELECT lag_days, count(*) AS pairs FROM lags GROUP BY lag_days)"""

CHANNEL_PROFIT_MONTHLY_SQL = _MART + f"""
SELECT month_start, utm_source, total_cost, total_revenue, total_revenue - total_cost AS profit
FROM (
    SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month_start, utm_source,
           CAST(sum(total_cost) AS BIGINT) AS total_cost, CAST(sum(revenue) AS BIGINT) AS total_revenue
    FROM mart WHERE utm_source IN {PLATFORM_LIST} GROUP BY ALL
)"""

SOURCE_CPU_MOVING_AVERAGE_SQL = _MART + f"""
SELECT d.visit_date, d.utm_source,
       {cost_per_sql('(SELECT CAST(sum(m.total_cost) AS BIGINT) FROM mart m WHERE m.utm_source = d.utm_source AND m.visit_date BETWEEN d.visit_date - 6 AND d.visit_date)',
                     '(SELECT CAST(sum(m.visitors_count) AS BIGINT) FROM mart m WHERE m.utm_source = d.utm_source AND m.visit_date BETWEEN d.visit_date - 6 AND d.visit_date)')} AS cpu_7d
FROM (SELECT DISTINCT visit_date, utm_source FROM mart WHERE utm_source IN {PLATFORM_LIST}) d"""

CAMPAIGN_DAILY_FULL_SQL = _MART + f"""
SELECT row_number() OVER ({CAMPAIGN_DAY_ORDER_SQL.strip()}) AS row_no, *
FROM mart"""

VISITOR_LEAD_MULTIPLICITY_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT a.visitor_id, count(DISTINCT l.lead_id) AS eligible_leads, a.lead_id AS credited_lead_id
FROM lpc a JOIN leads l ON l.visitor_id = a.visitor_id AND l.created_at >= a.visit_date
WHERE a.visitor_id IS NOT NULL AND a.visit_date IS NOT NULL
GROUP BY a.visitor_id, a.lead_id
HAVING count(DISTINCT l.lead_id) >= 2"""

FIRST_PAID_CLICK_ATTRIBUTION_SQL = (
    "WITH fpc AS ("
    + ranked_attribution(f"s.medium IN {PAID_LIST} AND s.visit_date IS NOT NULL", "TRUE", "s.visit_date ASC")
    + ")\nSELECT * FROM fpc"
)

REFERENCE_SQL = {
    "first_paid_click_attribution": FIRST_PAID_CLICK_ATTRIBUTION_SQL,
    "campaign_kpis": CAMPAIGN_KPIS_SQL,
    "weekly_source_kpis": WEEKLY_SOURCE_KPIS_SQL,
    "daily_source_funnel": DAILY_SOURCE_FUNNEL_SQL,
    "campaign_conversion": CAMPAIGN_CONVERSION_SQL,
    "roi_by_medium": ROI_BY_MEDIUM_SQL,
    "top_campaign_days_by_roi": TOP_CAMPAIGN_DAYS_BY_ROI_SQL,
    "campaign_roi_rank": CAMPAIGN_ROI_RANK_SQL,
    "attributed_revenue_share": ATTRIBUTED_REVENUE_SHARE_SQL,
    "lead_status_breakdown": LEAD_STATUS_BREAKDOWN_SQL,
    "revenue_by_lead_day": REVENUE_BY_LEAD_DAY_SQL,
    "landing_page_conversion": LANDING_PAGE_CONVERSION_SQL,
    "content_performance": CONTENT_PERFORMANCE_SQL,
    "attribution_model_comparison": ATTRIBUTION_MODEL_COMPARISON_SQL,
    "days_to_close_p90_by_source": DAYS_TO_CLOSE_P90_BY_SOURCE_SQL,
    "lead_lag_histogram": LEAD_LAG_HISTOGRAM_SQL,
    "channel_profit_monthly": CHANNEL_PROFIT_MONTHLY_SQL,
    "source_cpu_moving_average": SOURCE_CPU_MOVING_AVERAGE_SQL,
    "campaign_daily_full": CAMPAIGN_DAILY_FULL_SQL,
    "visitor_lead_multiplicity": VISITOR_LEAD_MULTIPLICITY_SQL,
}
