-- The exact 99th percentile of all call durations.
-- uses: clean_calls
SELECT quantile_cont(duration_seconds, 0.99::DOUBLE) AS p99 FROM clean_calls
