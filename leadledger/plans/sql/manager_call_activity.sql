-- Calls and conversations per manager and month.
-- uses: clean_calls, trim_call_outliers
SELECT
    logged.call_owner_name AS manager,
    date_trunc('month', logged.call_start_time)::DATE AS month_start,
    count(*) AS calls,
    count(DISTINCT logged.contact_id) AS contacts,
    count(normal.duration_seconds) AS normal_calls,
    coalesce(sum(normal.duration_seconds), 0)::BIGINT AS normal_seconds,
    median(normal.duration_seconds) AS median_normal_seconds,
    rank() OVER (PARTITION BY month_start ORDER BY normal_calls DESC)::INT AS month_rank
FROM clean_calls AS logged LEFT JOIN trim_call_outliers AS normal USING (row_pos)
WHERE logged.call_owner_name IS NOT NULL AND logged.call_start_time IS NOT NULL
GROUP BY manager, month_start
