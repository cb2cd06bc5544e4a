-- Sources by their return, and a total.
-- uses: source_returns
WITH lines AS (
    SELECT 'item' AS row_kind, source, earned::DOUBLE AS earned, cost::DOUBLE AS cost, romi
    FROM source_returns
    UNION ALL
    SELECT
        'total',
        NULL,
        coalesce(sum(earned), 0)::DOUBLE AS all_earned,
        coalesce(sum(cost), 0)::DOUBLE AS all_cost,
        CASE WHEN all_cost > 0 THEN (all_earned - all_cost) / all_cost * 100 END
    FROM source_returns
)
SELECT
    row_number() OVER (ORDER BY row_kind, romi DESC NULLS LAST, source)::INT AS position,
    row_kind,
    source,
    round_even(earned * 100, 0) / 100 AS revenue,
    round_even(cost * 100, 0) / 100 AS spend,
    round_even(romi * 100, 0) / 100 AS romi_pct
FROM lines
