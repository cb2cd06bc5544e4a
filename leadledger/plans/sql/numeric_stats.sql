-- Exact statistics of amounts, normal call durations and advertising measures.
-- uses: clean_deals, clean_spend, trim_call_outliers
WITH fields(position, table_name, field) AS (
    VALUES
        (1, 'Deals', 'initial_amount_paid'), (2, 'Deals', 'offer_total_amount'),
        (3, 'Calls', 'duration_seconds'),
        (4, 'Spend', 'impressions'), (5, 'Spend', 'clicks'), (6, 'Spend', 'spend')
),
numbers(position, x) AS (
    SELECT 1, initial_amount_paid FROM clean_deals
    UNION ALL SELECT 2, offer_total_amount FROM clean_deals
    UNION ALL SELECT 3, duration_seconds FROM trim_call_outliers
    UNION ALL SELECT 4, impressions FROM clean_spend
    UNION ALL SELECT 5, clicks FROM clean_spend
    UNION ALL SELECT 6, spend FROM clean_spend
),
summary AS (
    SELECT
        position,
        count(*) AS n,
        sum(x)::DOUBLE AS total,
        list(x ORDER BY x) AS sorted,
        first(x ORDER BY frequency DESC, x)::DOUBLE AS commonest,
        stddev_samp(x) AS deviation
    FROM (SELECT *, count(*) OVER (PARTITION BY position, x) AS frequency FROM numbers)
    GROUP BY position
)
SELECT
    position,
    table_name,
    field,
    round_even(total / n * 100, 0) / 100 AS mean,
    round_even((sorted[(n + 1) // 2] + sorted[n // 2 + 1])::DOUBLE / 2 * 100, 0) / 100 AS median,
    round_even(commonest * 100, 0) / 100 AS mode,
    round_even((sorted[n] - sorted[1])::DOUBLE * 100, 0) / 100 AS value_range,
    round_even(deviation * 100, 0) / 100 AS std
FROM fields LEFT JOIN summary USING (position)
