-- Daily leads and spend per source without gaps, with seven-day sums.
-- uses: marketing_entries
WITH calendar AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM marketing_entries WHERE source IS NOT NULL GROUP BY source
)
SELECT
    source,
    day,
    count(row_pos) AS deals,
    coalesce(sum(cost), 0)::DOUBLE AS spend,
    sum(deals) OVER week::BIGINT AS deals_7d,
    coalesce(sum(sum(cost)) OVER week, 0)::DOUBLE AS spend_7d,
    spend_7d / nullif(deals_7d, 0) AS cost_per_lead_7d
FROM calendar LEFT JOIN marketing_entries USING (source, day)
GROUP BY source, day
WINDOW week AS (PARTITION BY source ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
