-- Calls and talk time per hour and call type.
-- uses: clean_calls
SELECT
    date_trunc('hour', call_start_time) AS hour_start,
    call_type,
    count(*) AS calls,
    count(*) FILTER (duration_seconds < 90) AS short_calls,
    sum(duration_seconds)::BIGINT AS talk_seconds,
    max(duration_seconds) AS max_seconds
FROM clean_calls
WHERE call_start_time IS NOT NULL
GROUP BY ALL
