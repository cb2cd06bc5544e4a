-- How many of each owner's deals were called in time, and how long the called ones waited.
-- uses: clean_deals, first_response_time
SELECT
    deal_owner_name AS manager,
    count(*) AS deals,
    count(*) - count(response_seconds) AS never_called,
    count(*) FILTER (within_sla) AS called_in_time,
    called_in_time / deals * 100 AS in_time_pct,
    median(response_seconds) AS median_seconds,
    quantile_cont(response_seconds, 0.9) AS p90_seconds
FROM clean_deals JOIN first_response_time USING (row_pos)
WHERE deal_owner_name IS NOT NULL
GROUP BY deal_owner_name
