-- Observed against expected leads for each manager and quality.
-- uses: clean_deals
WITH rated AS (
    SELECT deal_owner_name AS manager, quality, row_pos
    FROM clean_deals WHERE deal_owner_name IS NOT NULL AND quality IS NOT NULL
),
grid AS (
    SELECT manager, quality, managers.n * qualities.n / (SELECT count(*) FROM rated) AS expected
    FROM
        (SELECT manager, count(*) AS n FROM rated GROUP BY manager) AS managers,
        (SELECT quality, count(*) AS n FROM rated GROUP BY quality) AS qualities
)
SELECT
    manager,
    quality,
    count(row_pos) AS observed,
    expected,
    (observed - expected) / sqrt(expected) AS residual,
    residual NOT BETWEEN -3 AND 3 AS is_anomaly
FROM grid LEFT JOIN rated USING (manager, quality)
GROUP BY manager, quality, expected
