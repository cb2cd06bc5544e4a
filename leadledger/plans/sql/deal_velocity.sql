-- Days from creation to closing, by closing month and outcome.
-- uses: deal_facts
SELECT
    date_trunc('month', closing_date)::DATE AS month_start,
    CASE WHEN is_paid THEN 'paid' WHEN is_lost THEN 'lost' ELSE 'other' END AS outcome,
    count(*) AS deals,
    avg(open_days) AS mean_days,
    quantile_cont(open_days, 0.5) AS median_days,
    quantile_cont(open_days, 0.9) AS p90_days,
    max(open_days)::INT AS max_days
FROM (SELECT *, closing_date::DATE - created_time::DATE AS open_days FROM deal_facts)
WHERE closing_date IS NOT NULL
GROUP BY ALL
