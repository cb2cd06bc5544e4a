-- The revenue of the ten top-earning cities, if they earned anything.
-- uses: city_ranking
SELECT place::INT AS position, city, earned::DOUBLE AS revenue
FROM city_ranking
WHERE place <= 10
QUALIFY sum(earned) OVER () > 0
