"""Reference SQL (DuckDB dialect) for the core queries, over views named
``sessions``, ``leads``, ``ya_ads`` and ``vk_ads``.

Written independently of the DataFrame plans, and in the opposite order: the
attribution joins every paid visit to every later lead first and ranks the
pairs afterwards. Ratios use integer arithmetic (DuckDB divides decimals in
floating point): for integers n and d,
``sign(n) * sign(d) * ((200 * |n| + |d|) // (2 * |d|))`` is n / d in
hundredths, rounded half away from zero.
"""

PAID_LIST = "('cpc', 'cpm', 'cpa', 'cpp', 'tg', 'youtube', 'social')"
PLATFORM_LIST = "('yandex', 'vk')"


def ratio_sql(n: str, d: str, percent: bool = False) -> str:
    """SQL for round(n [* 100] / d, 2) as DECIMAL(20,2), exact for integer operands, d <> 0."""
    num = f"(({n}) * 100)" if percent else f"({n})"
    den = f"({d})"
    cents = f"(sign({num}) * sign({den}) * ((200 * abs({num}) + abs({den})) // (2 * abs({den}))))"
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def cost_per_sql(cost: str, count: str) -> str:
    return f"CASE WHEN {count} = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE {ratio_sql(cost, count)} END"


def roi_sql(revenue: str, cost: str) -> str:
    return (
        f"CASE WHEN {cost} IS NULL OR {cost} = 0 OR {revenue} IS NULL THEN CAST(0 AS DECIMAL(20,2)) "
        f"ELSE {ratio_sql(f'{revenue} - {cost}', cost, percent=True)} END"
    )


def percent_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN {ratio_sql(part, whole, percent=True)} END"


def ranked_attribution(where_visit: str, where_ranked: str, visit_order: str, keep: str = "") -> str:
    kept = f", s.{keep}" if keep else ""
    tie = f", s.{keep} ASC NULLS LAST" if keep else ""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT s.visitor_id, s.visit_date, s.source AS utm_source, s.medium AS utm_medium,
               s.campaign AS utm_campaign, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id{kept},
               row_number() OVER (
                   PARTITION BY s.visitor_id
                   ORDER BY {visit_order}, s.source ASC NULLS LAST, s.medium ASC NULLS LAST,
                            s.campaign ASC NULLS LAST{tie}, l.created_at ASC NULLS LAST, l.lead_id ASC NULLS LAST
               ) AS rn
        FROM sessions s
        LEFT JOIN leads l ON s.visitor_id = l.visitor_id AND l.created_at >= s.visit_date
        WHERE {where_visit}
    ) WHERE rn = 1 AND {where_ranked}"""


# Each visitor's latest paid visit and the first lead at or after it.
LAST_PAID_CLICK_CTE = (
    "lpc AS ("
    + ranked_attribution(f"s.medium IN {PAID_LIST}", "TRUE", "s.visit_date DESC NULLS FIRST")
    + ")"
)



def last_paid_click_cte_keeping(column: str, name: str = "lpc") -> str:
    """The last-paid-click CTE carrying one more session column, which also breaks remaining ties."""
    return (
        f"{name} AS ("
        + ranked_attribution(f"s.medium IN {PAID_LIST}", "TRUE", "s.visit_date DESC NULLS FIRST", keep=column)
        + ")"
    )


# Each visitor's latest visit of any kind, kept when paid.
LAST_CLICK_IF_PAID_CTE = (
    "lcp AS ("
    + ranked_attribution("TRUE", f"utm_medium IN {PAID_LIST}", "s.visit_date DESC NULLS FIRST")
    + ")"
)

FUNNEL_CTE = """
funnel AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count,
           count(*) FILTER (WHERE status_id = 142 AND closing_reason IS NOT NULL) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM lpc
    GROUP BY ALL
)"""

SPEND_CTE = """
spend AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM ya_ads GROUP BY ALL
    UNION ALL
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM vk_ads GROUP BY ALL
)"""

MART_CTE = """
mart AS (
    SELECT f.visit_date, f.visitors_count, f.utm_source, f.utm_medium, f.utm_campaign, s.total_cost,
           f.leads_count, f.purchases_count, f.revenue
    FROM funnel f
    LEFT JOIN spend s
      ON f.visit_date = s.campaign_date AND f.utm_source = s.utm_source
     AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign
)"""

# Latest non-NULL paid time per visitor, every paid session at that time paired with every won lead after it.
WON_LEAD_LAGS_CTE = f"""
latest_paid AS (
    SELECT visitor_id, max(visit_date) AS last_time
    FROM sessions
    WHERE medium IN {PAID_LIST} AND visitor_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY visitor_id
),
lags AS (
    SELECT s.visitor_id, l.lead_id, s.visit_date, l.created_at, s.source,
           CAST(date_sub('day', s.visit_date, l.created_at) AS BIGINT) AS lag_days
    FROM sessions s
    JOIN latest_paid m ON s.visitor_id = m.visitor_id AND s.visit_date = m.last_time
    JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date AND l.status_id = 142
    WHERE s.medium IN {PAID_LIST}
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


ATTRIBUTE_LAST_PAID_CLICK_SQL = with_ctes(LAST_PAID_CLICK_CTE) + "SELECT * FROM lpc"

ATTRIBUTE_LAST_CLICK_IF_PAID_SQL = with_ctes(LAST_CLICK_IF_PAID_CTE) + "SELECT * FROM lcp"

CAMPAIGN_FUNNEL_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE) + "SELECT * FROM funnel"

CAMPAIGN_SPEND_SQL = with_ctes(SPEND_CTE) + "SELECT * FROM spend"

CAMPAIGN_MART_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE) + "SELECT * FROM mart"

WON_LEAD_LAGS_SQL = (
    with_ctes(WON_LEAD_LAGS_CTE) + "SELECT visitor_id, lead_id, visit_date, created_at, lag_days FROM lags"
)

LAST_PAID_CLICK_TOP_SQL = with_ctes(LAST_CLICK_IF_PAID_CTE) + """
SELECT visitor_id, CAST(visit_date AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
       lead_id, created_at, amount, closing_reason, status_id
FROM lcp
ORDER BY amount DESC NULLS LAST, CAST(visit_date AS DATE) ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST
LIMIT 10"""

CAMPAIGN_DAY_ORDER_SQL = """
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, utm_campaign DESC NULLS FIRST,
         visitors_count ASC NULLS LAST, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         total_cost ASC NULLS LAST"""

CAMPAIGN_DAILY_TOP_SQL = (
    with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE)
    + "SELECT * FROM mart"
    + CAMPAIGN_DAY_ORDER_SQL
    + "\nLIMIT 15"
)

_SOURCE_SUMS = f"""
SELECT visit_date, utm_source,
       CAST(sum(visitors_count) AS BIGINT) AS V, CAST(sum(leads_count) AS BIGINT) AS L,
       CAST(sum(purchases_count) AS BIGINT) AS P, CAST(sum(total_cost) AS BIGINT) AS C,
       CAST(sum(revenue) AS BIGINT) AS R
FROM mart WHERE utm_source IN {PLATFORM_LIST}
GROUP BY visit_date, utm_source"""

DAILY_SOURCE_KPIS_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE) + f"""
SELECT visit_date, utm_source,
       {cost_per_sql('C', 'V')} AS cpu,
       {cost_per_sql('C', 'L')} AS cpl,
       {cost_per_sql('C', 'P')} AS cppu,
       {roi_sql('R', 'C')} AS roi
FROM ({_SOURCE_SUMS})"""

FUNNEL_CONVERSION_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE) + f"""
SELECT utm_source, visitors_count, leads_count, purchases_count,
       {percent_sql('leads_count', 'visitors_count')} AS click_to_lead,
       {percent_sql('purchases_count', 'leads_count')} AS lead_to_paid
FROM (
    SELECT utm_source, CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
           CAST(sum(leads_count) AS BIGINT) AS leads_count,
           CAST(sum(purchases_count) AS BIGINT) AS purchases_count
    FROM funnel WHERE utm_source IN {PLATFORM_LIST}
    GROUP BY utm_source
)"""

DAILY_AD_SPEND_SQL = """
SELECT CAST(campaign_date AS DATE) AS spend_day, utm_source, CAST(sum(daily_spent) AS BIGINT) AS total_spent
FROM ya_ads GROUP BY ALL
UNION ALL
SELECT CAST(campaign_date AS DATE) AS spend_day, utm_source, CAST(sum(daily_spent) AS BIGINT) AS total_spent
FROM vk_ads GROUP BY ALL"""

DAYS_TO_CLOSE_P90_SQL = with_ctes(WON_LEAD_LAGS_CTE) + """
SELECT (SELECT lag_days FROM (
            SELECT lag_days, row_number() OVER (ORDER BY lag_days) AS pos, count(*) OVER () AS n
            FROM lags WHERE lag_days IS NOT NULL)
        WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS days_for_close"""

CHANNEL_PROFIT_SQL = with_ctes(LAST_PAID_CLICK_CTE, FUNNEL_CTE, SPEND_CTE, MART_CTE) + f"""
SELECT utm_source, total_cost, total_revenue, total_revenue - total_cost AS profit
FROM (
    SELECT utm_source, CAST(sum(total_cost) AS BIGINT) AS total_cost, CAST(sum(revenue) AS BIGINT) AS total_revenue
    FROM mart WHERE utm_source IN {PLATFORM_LIST}
    GROUP BY utm_source
)"""

# Query name -> reference SQL, for the queries of this module.
REFERENCE_SQL = {
    "attribute_last_paid_click": ATTRIBUTE_LAST_PAID_CLICK_SQL,
    "attribute_last_click_if_paid": ATTRIBUTE_LAST_CLICK_IF_PAID_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "campaign_spend": CAMPAIGN_SPEND_SQL,
    "campaign_mart": CAMPAIGN_MART_SQL,
    "won_lead_lags": WON_LEAD_LAGS_SQL,
    "last_paid_click_top": LAST_PAID_CLICK_TOP_SQL,
    "campaign_daily_top": CAMPAIGN_DAILY_TOP_SQL,
    "daily_source_kpis": DAILY_SOURCE_KPIS_SQL,
    "funnel_conversion": FUNNEL_CONVERSION_SQL,
    "daily_ad_spend": DAILY_AD_SPEND_SQL,
    "days_to_close_p90": DAYS_TO_CLOSE_P90_SQL,
    "channel_profit": CHANNEL_PROFIT_SQL,
}
