"""Reference SQL (DuckDB dialect) for the queries in :mod:`clickcredit.plans.assists`."""

from clickcredit.plans.core_sql import LAST_PAID_CLICK_CTE, PAID_LIST, with_ctes

# Each distinct lead paired with every timed paid visit of its visitor at or before it, ranked.
_LEAD_CREDIT_CTE = f"""
lead_credit AS (
    SELECT lead_id, visitor_id, created_at, visit_date, utm_source, utm_medium, utm_campaign,
           amount, closing_reason, status_id
    FROM (
        SELECT l.lead_id, l.visitor_id, l.created_at, s.visit_date, s.source AS utm_source,
               s.medium AS utm_medium, s.campaign AS utm_campaign, l.amount, l.closing_reason, l.status_id,
               row_number() OVER (
                   PARTITION BY l.lead_id
                   ORDER BY s.visit_date DESC NULLS LAST, s.source ASC NULLS LAST, s.medium ASC NULLS LAST,
                            s.campaign ASC NULLS LAST
               ) AS rn
        FROM (SELECT DISTINCT ON (lead_id) * FROM leads) l
        LEFT JOIN sessions s
          ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at AND s.medium IN {PAID_LIST}
    ) WHERE rn = 1
)"""

LEAD_LAST_PAID_CLICK_SQL = with_ctes(_LEAD_CREDIT_CTE) + "SELECT * FROM lead_credit"

LEAD_CREDIT_BY_SOURCE_SQL = with_ctes(_LEAD_CREDIT_CTE) + """
SELECT utm_source, count(*) AS leads,
       count(*) FILTER (WHERE status_id = 142 AND closing_reason IS NOT NULL) AS purchases,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM lead_credit GROUP BY utm_source"""

CHANNEL_ASSIST_COUNTS_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT source, medium, count(*) AS touching_visitors, count(*) FILTER (WHERE credited) AS credited_visitors
FROM (
    SELECT s.visitor_id, s.source, s.medium,
           bool_or(s.source IS NOT DISTINCT FROM a.utm_source AND s.medium IS NOT DISTINCT FROM a.utm_medium) AS credited
    FROM sessions s
    JOIN lpc a ON a.visitor_id = s.visitor_id AND s.visit_date <= a.visit_date
    WHERE s.visit_date IS NOT NULL AND a.visit_date IS NOT NULL
    GROUP BY s.visitor_id, s.source, s.medium
) GROUP BY source, medium"""

VISITOR_JOURNEY_STEPS_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT visitor_id, step, medium, count(*) OVER (PARTITION BY visitor_id) AS touches
FROM (
    SELECT s.visitor_id, s.medium,
           row_number() OVER (
               PARTITION BY s.visitor_id
               ORDER BY s.visit_date, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
           ) AS step
    FROM sessions s
    JOIN lpc a ON a.visitor_id = s.visitor_id AND s.visit_date <= a.visit_date
    WHERE s.visit_date IS NOT NULL AND a.visit_date IS NOT NULL
)"""

# The last five steps of each journey, numbered as above, listed in step order.
LAST_TOUCHES_BEFORE_PAID_CLICK_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT visitor_id, touches, list(source ORDER BY step) AS last_sources, list(medium ORDER BY step) AS last_mediums
FROM (
    SELECT s.visitor_id, s.source, s.medium,
           row_number() OVER (
               PARTITION BY s.visitor_id
               ORDER BY s.visit_date, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
           ) AS step,
           count(*) OVER (PARTITION BY s.visitor_id) AS touches
    FROM sessions s
    JOIN lpc a ON a.visitor_id = s.visitor_id AND s.visit_date <= a.visit_date
    WHERE s.visit_date IS NOT NULL AND a.visit_date IS NOT NULL
)
WHERE step > touches - 5
GROUP BY visitor_id, touches"""

# Consecutive steps of each journey, numbered as above, counted per pair of channels.
CHANNEL_TRANSITIONS_SQL = with_ctes(LAST_PAID_CLICK_CTE) + """
SELECT from_source, from_medium, to_source, to_medium, count(*) AS transitions, count(DISTINCT visitor_id) AS visitors
FROM (
    SELECT visitor_id, source AS from_source, medium AS from_medium,
           lead(source) OVER w AS to_source, lead(medium) OVER w AS to_medium, lead(step) OVER w AS next_step
    FROM (
        SELECT s.visitor_id, s.source, s.medium,
               row_number() OVER (
                   PARTITION BY s.visitor_id
                   ORDER BY s.visit_date, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
               ) AS step
        FROM sessions s
        JOIN lpc a ON a.visitor_id = s.visitor_id AND s.visit_date <= a.visit_date
        WHERE s.visit_date IS NOT NULL AND a.visit_date IS NOT NULL
    )
    WINDOW w AS (PARTITION BY visitor_id ORDER BY step)
)
WHERE next_step IS NOT NULL
GROUP BY from_source, from_medium, to_source, to_medium"""

REFERENCE_SQL = {
    "lead_last_paid_click": LEAD_LAST_PAID_CLICK_SQL,
    "lead_credit_by_source": LEAD_CREDIT_BY_SOURCE_SQL,
    "channel_assist_counts": CHANNEL_ASSIST_COUNTS_SQL,
    "visitor_journey_steps": VISITOR_JOURNEY_STEPS_SQL,
    "last_touches_before_paid_click": LAST_TOUCHES_BEFORE_PAID_CLICK_SQL,
    "channel_transitions": CHANNEL_TRANSITIONS_SQL,
}
