-- Conversion and revenue by source, level and quality with all subtotals.
-- uses: deal_facts
SELECT
    grouping(source) = 1 AS all_sources,
    grouping(level_clean) = 1 AS all_levels,
    grouping(quality) = 1 AS all_qualities,
    source,
    level_clean AS level,
    quality,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    paid / nullif(deals, 0) * 100 AS conversion_pct,
    coalesce(sum(initial_amount_paid), 0)::DOUBLE AS revenue
FROM deal_facts
GROUP BY CUBE (source, level_clean, quality)
