-- Revenue and spend per buyer, by source and in total.
-- uses: marketing_entries
SELECT
    if(grouping(source) = 1, 'total', 'item') AS row_kind,
    source,
    count(DISTINCT id) FILTER (is_paid) AS buyers,
    coalesce(sum(earned), 0)::DOUBLE AS revenue,
    coalesce(sum(cost), 0)::DOUBLE AS spend,
    revenue / nullif(buyers, 0) AS ltv,
    spend / nullif(buyers, 0) AS cac,
    CASE WHEN cac > 0 THEN ltv / cac END AS ltv_to_cac
FROM marketing_entries
GROUP BY ROLLUP (source)
HAVING row_kind = 'total' OR source IS NOT NULL
