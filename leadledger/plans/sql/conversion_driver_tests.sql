-- Chi-square and Cramér's V of six lead attributes against payment.
-- uses: deal_facts
WITH dimensions(dimension) AS (
    VALUES
        ('source'), ('campaign'), ('deal_owner_name'), ('quality'), ('level_clean'), ('city_clean')
),
observed AS (
    SELECT
        dimension,
        count(*) AS n,
        count(*) FILTER (is_paid) AS yes,
        n * sum(yes) OVER same / sum(n) OVER same AS expected_yes,
        n * sum(n - yes) OVER same / sum(n) OVER same AS expected_no
    FROM deal_facts UNPIVOT INCLUDE NULLS (
        category
        FOR dimension IN (source, campaign, deal_owner_name, quality, level_clean, city_clean)
    )
    GROUP BY dimension, category
    WINDOW same AS (PARTITION BY dimension)
)
SELECT
    dimension,
    count(n) AS categories,
    coalesce(sum(n), 0)::BIGINT AS deals,
    CASE WHEN categories > 1 THEN sum(
        (yes - expected_yes) ^ 2 / nullif(expected_yes, 0)
        + (n - yes - expected_no) ^ 2 / nullif(expected_no, 0)
    ) END AS chi_square,
    CASE WHEN chi_square IS NOT NULL THEN categories - 1 END AS degrees_of_freedom,
    sqrt(chi_square / deals) AS cramers_v
FROM dimensions LEFT JOIN observed USING (dimension)
GROUP BY dimension
