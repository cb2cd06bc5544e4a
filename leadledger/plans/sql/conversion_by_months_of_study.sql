-- Deals, payments and conversion per number of months studied.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY months_of_study NULLS LAST)::INT AS position,
    months_of_study,
    coalesce(months_of_study::VARCHAR, 'Not specified') AS label,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct
FROM deal_facts
GROUP BY months_of_study
