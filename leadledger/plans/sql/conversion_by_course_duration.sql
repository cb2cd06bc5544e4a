-- Deals, payments and conversion per offered course length.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY course_duration NULLS LAST)::INT AS position,
    course_duration,
    coalesce(course_duration::VARCHAR, 'Not specified') AS label,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct
FROM deal_facts
GROUP BY course_duration
