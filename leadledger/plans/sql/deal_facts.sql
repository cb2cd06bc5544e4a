-- The cleaned deals with all columns that analysis derives.
-- uses: csv_handoff
WITH stripped AS (
    SELECT
        *,
        regexp_replace(
            COLUMNS('^(language_level|city|product)$'),
            '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
        ) AS 'bare_\1'
    FROM csv_handoff
)
SELECT
    * EXCLUDE (bare_language_level, bare_city, bare_product),
    regexp_matches(lower(stage), 'paid|успешно|оплачено') AS stage_says_paid,
    stage_says_paid OR initial_amount_paid > 0 AS is_paid,
    lost_reason IS NOT NULL OR regexp_matches(lower(stage), 'lost|проиграно|отказ') AS is_lost,
    CASE WHEN regexp_full_match(upper(bare_language_level), '[ABCАВС][12]|Б1')
        THEN translate(upper(bare_language_level), 'АВСБ', 'ABCB')
        ELSE 'undefined'
    END AS level_clean,
    if(bare_city IN ('-', '—', 'none', 'None'), 'Unknown', bare_city) AS city_clean,
    bare_product AS product_clean
FROM stripped
