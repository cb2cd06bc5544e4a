-- Each source's return per month and cumulated.
-- uses: marketing_entries
SELECT
    source,
    date_trunc('month', day)::DATE AS month_start,
    sum(earned)::DOUBLE AS revenue,
    sum(cost)::DOUBLE AS spend,
    (revenue - spend) / nullif(spend, 0) * 100 AS romi_pct,
    sum(sum(earned)) OVER so_far::DOUBLE AS cumulative_revenue,
    sum(sum(cost)) OVER so_far::DOUBLE AS cumulative_spend,
    (cumulative_revenue - cumulative_spend) / nullif(cumulative_spend, 0) * 100
        AS cumulative_romi_pct
FROM marketing_entries
WHERE source IS NOT NULL AND day IS NOT NULL
GROUP BY source, month_start
WINDOW so_far AS (PARTITION BY source ORDER BY month_start)
