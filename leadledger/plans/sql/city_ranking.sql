-- Known cities by revenue, followed by the spellings of "unknown".
-- uses: deal_facts
SELECT
    city_clean AS city,
    lower(city_clean) = 'unknown' AS is_unknown,
    count(id) AS deals,
    count(*) FILTER (is_paid) AS paid,
    sum(initial_amount_paid) AS earned,
    row_number() OVER (ORDER BY is_unknown, if(is_unknown, 0, earned) DESC, city_clean) AS place
FROM deal_facts
GROUP BY city_clean
