-- The ten sources with the best return.
-- uses: source_returns
SELECT
    row_number() OVER (ORDER BY romi DESC, source)::INT AS position,
    source,
    round_even(romi * 100, 0) / 100 AS romi_pct,
    romi > 0 AS is_positive
FROM source_returns
WHERE romi IS NOT NULL
QUALIFY position <= 10
