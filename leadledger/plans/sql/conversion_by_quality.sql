-- Deals, payments and conversion per quality rating.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY count(id) DESC, quality NULLS LAST)::INT AS position,
    quality,
    coalesce(quality::VARCHAR, 'Not rated') AS label,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct
FROM deal_facts
GROUP BY quality
