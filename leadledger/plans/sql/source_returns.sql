-- Exact revenue and spend, paid rows and unrounded return of each source.
-- uses: deal_facts, clean_spend
SELECT
    source,
    coalesce(sum(initial_amount_paid), 0) AS earned,
    coalesce(sum(spend), 0) AS cost,
    count(*) FILTER (is_paid) AS customers,
    (earned::DOUBLE - cost::DOUBLE) / nullif(cost::DOUBLE, 0) * 100 AS romi
FROM (
    SELECT source, initial_amount_paid, is_paid FROM deal_facts WHERE source IS NOT NULL
    UNION ALL BY NAME SELECT source, spend FROM clean_spend
)
GROUP BY source
