-- Calls from 90 seconds up to the 99th percentile.
-- uses: clean_calls, call_cutoff
SELECT row_pos, id, contact_id, call_start_time, duration_seconds, call_owner_name
FROM clean_calls
WHERE duration_seconds BETWEEN 90 AND (SELECT p99 FROM call_cutoff)
