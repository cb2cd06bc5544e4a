-- The ten sources where a customer costs most.
-- uses: source_returns
SELECT
    row_number() OVER (ORDER BY cost::DOUBLE / customers DESC, source)::INT AS position,
    source,
    round_even(cost::DOUBLE * 100, 0) / 100 AS spend,
    customers,
    round_even(cost::DOUBLE / customers * 100, 0) / 100 AS cac
FROM source_returns
WHERE customers > 0 AND cost > 0
QUALIFY position <= 10
