-- Open deals with neither their creation nor a call in the 14 days up to the last busy day.
-- uses: deal_facts, clean_calls
WITH latest AS (
    FROM deal_facts WHERE id IS NOT NULL QUALIFY row_pos = max(row_pos) OVER (PARTITION BY id)
),
called AS (
    SELECT contact_id, max(call_start_time) AS last_call_time FROM clean_calls GROUP BY contact_id
),
days AS (
    SELECT created_time::DATE AS day, count(*) AS deals, sum(count(*)) OVER () AS all_deals
    FROM latest WHERE created_time IS NOT NULL GROUP BY day
),
newest AS (
    SELECT coalesce(max(day) FILTER (deals >= 2 AND deals * 100000 >= all_deals), max(day)) AS today
    FROM days
)
SELECT
    id,
    contact_id,
    deal_owner_name,
    stage,
    created_time,
    last_call_time,
    (today - greatest(created_time, last_call_time)::DATE)::INT AS idle_days
FROM latest LEFT JOIN called USING (contact_id), newest
WHERE created_time IS NOT NULL
    AND closing_date IS NULL
    AND NOT (is_paid OR is_lost)
    AND idle_days > 14
