-- All, short, long and normal calls.
-- uses: clean_calls, call_cutoff, trim_call_outliers
WITH segments(position, segment, lower_seconds, upper_seconds, calls, average) AS (
    SELECT 1, 'all', NULL::DOUBLE, NULL::DOUBLE, count(*), NULL::DOUBLE FROM clean_calls
    UNION ALL
    SELECT 2, 'short', NULL, 90, count(*), NULL FROM clean_calls WHERE duration_seconds < 90
    UNION ALL
    SELECT 3, 'long', (SELECT p99 FROM call_cutoff), NULL, count(*), NULL
    FROM clean_calls WHERE duration_seconds > (SELECT p99 FROM call_cutoff)
    UNION ALL
    SELECT 4, 'normal', 90, (SELECT p99 FROM call_cutoff), count(*), avg(duration_seconds)
    FROM trim_call_outliers
)
SELECT
    * EXCLUDE (average),
    round_even(calls / nullif(max(calls) OVER (), 0) * 100 * 10, 0) / 10 AS share_pct,
    round_even(average * 10, 0) / 10 AS avg_seconds,
    round_even(avg_seconds / 60 * 10, 0) / 10 AS avg_minutes
FROM segments
