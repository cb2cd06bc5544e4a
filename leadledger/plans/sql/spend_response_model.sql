-- The least-squares line from daily spend to daily leads, per source.
-- uses: daily_source_trend, clean_spend
WITH spans AS (
    SELECT source, min(spend_date)::DATE AS first_day, max(spend_date)::DATE AS last_day
    FROM clean_spend GROUP BY source
)
SELECT
    source,
    count(*) AS days,
    CASE WHEN count(DISTINCT spend) > 1 THEN covar_pop(deals, spend) / var_pop(spend) END
        AS leads_per_euro,
    avg(deals) - leads_per_euro * avg(spend) AS base_leads,
    CASE WHEN leads_per_euro IS NOT NULL AND min(deals) < max(deals) THEN corr(deals, spend) ^ 2 END
        AS r_squared
FROM daily_source_trend JOIN spans USING (source)
WHERE day BETWEEN first_day AND last_day
GROUP BY source
