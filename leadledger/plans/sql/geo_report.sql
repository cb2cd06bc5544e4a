-- The top 15 cities, all other cities, unknown places and the total.
-- uses: city_ranking
WITH lines(section, row_kind, city, place, deals, paid, rate, earned) AS (
    SELECT 1, 'item', city, place, deals, paid, paid / nullif(deals, 0), earned
    FROM city_ranking WHERE NOT is_unknown AND place <= 15
    UNION ALL
    SELECT
        2, 'other', NULL, 0, sum(deals), sum(paid), sum(paid) / nullif(sum(deals), 0), sum(earned)
    FROM city_ranking WHERE NOT is_unknown AND place > 15 HAVING count(*) > 0
    UNION ALL
    SELECT
        3, 'unknown', city, place, deals, paid,
        sum(paid) OVER () / nullif(sum(deals) OVER (), 0), earned
    FROM city_ranking WHERE is_unknown
    UNION ALL
    SELECT
        4, 'total', NULL, 0, coalesce(sum(deals), 0), coalesce(sum(paid), 0),
        coalesce(sum(paid) / nullif(sum(deals), 0), 0), coalesce(sum(earned), 0)
    FROM city_ranking
)
SELECT
    row_number() OVER (ORDER BY section, place)::INT AS position,
    row_kind,
    city,
    deals::BIGINT AS deals,
    paid::BIGINT AS paid,
    round_even(rate * 100 * 100, 0) / 100 AS conversion_pct,
    round_even(earned::DOUBLE, 0) AS revenue
FROM lines
