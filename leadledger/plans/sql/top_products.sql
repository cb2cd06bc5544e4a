-- The ten products with the most revenue, if they earned anything.
-- uses: clean_deals
WITH top AS (
    SELECT product, sum(initial_amount_paid) AS earned
    FROM clean_deals GROUP BY product ORDER BY earned DESC, product LIMIT 10
)
SELECT
    row_number() OVER (ORDER BY earned DESC, product)::INT AS position,
    product,
    earned::DOUBLE AS revenue
FROM top
QUALIFY sum(earned) OVER () > 0
