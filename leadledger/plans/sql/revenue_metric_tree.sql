-- Each month's revenue factors, and their part in the change from the month before.
-- uses: deal_facts
WITH months AS (
    SELECT
        date_trunc('month', created_time)::DATE AS month_start,
        count(DISTINCT id) AS leads,
        count(DISTINCT id) FILTER (is_paid) AS buyers,
        sum(initial_amount_paid)::DOUBLE AS revenue,
        buyers / nullif(leads, 0) AS conversion,
        revenue / nullif(buyers, 0) AS revenue_per_buyer
    FROM deal_facts WHERE created_time IS NOT NULL GROUP BY month_start
)
SELECT
    now.*,
    (now.leads - past.leads) * past.conversion * past.revenue_per_buyer AS leads_effect,
    now.leads * (now.conversion - past.conversion) * past.revenue_per_buyer AS conversion_effect,
    now.leads * now.conversion * (now.revenue_per_buyer - past.revenue_per_buyer) AS payment_effect
FROM months AS now
LEFT JOIN months AS past
    ON past.month_start + INTERVAL 1 MONTH = now.month_start AND past.buyers > 0 AND now.buyers > 0
