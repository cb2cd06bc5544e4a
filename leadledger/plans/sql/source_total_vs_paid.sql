-- All and paid deals of the ten largest sources.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY count(id) DESC, source)::INT AS position,
    source,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid
FROM deal_facts
WHERE source IS NOT NULL
GROUP BY source
QUALIFY position <= 10
