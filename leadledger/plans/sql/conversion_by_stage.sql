-- Deals, payments and conversion per stage.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY count(id) DESC, stage NULLS LAST)::INT AS position,
    stage,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct
FROM deal_facts
GROUP BY stage
