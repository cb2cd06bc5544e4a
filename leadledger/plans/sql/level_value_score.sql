-- Language levels by rounded share of leads times rounded conversion.
-- uses: deal_facts
WITH levels AS (
    SELECT
        if(level_clean = 'undefined', 'unknown', 'item') AS row_kind,
        level_clean AS level,
        count(id) AS deals,
        count(*) FILTER (is_paid) AS paid,
        round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct,
        round_even(deals / nullif(sum(deals) OVER (), 0) * 100 * 100, 0) / 100 AS lead_share_pct
    FROM deal_facts
    GROUP BY level_clean
),
lines AS (
    SELECT *, round_even(lead_share_pct * conversion_pct / 10 * 100, 0) / 100 AS value_score
    FROM levels
    UNION ALL
    SELECT
        'total',
        NULL,
        count(id) AS deals,
        count(*) FILTER (is_paid) AS paid,
        coalesce(round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100, 0),
        100,
        NULL
    FROM deal_facts
)
SELECT
    row_number() OVER (
        ORDER BY row_kind = 'total', row_kind, value_score DESC NULLS LAST, level
    )::INT AS position,
    *
FROM lines
