-- The deals of the ten top-earning cities.
-- uses: city_ranking
SELECT place::INT AS position, city, deals FROM city_ranking WHERE place <= 10
