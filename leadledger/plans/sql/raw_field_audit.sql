-- Missing, unreadable, padded and distinct cells of each raw field.
-- uses: cell_values
-- Each table gets one row that is not counted, so that empty tables keep their fields.
WITH blank AS (SELECT 0 AS weight),
calls AS (SELECT 1 AS weight, * EXCLUDE (row_pos) FROM crm_calls UNION ALL BY NAME FROM blank),
people AS (SELECT 1 AS weight, * EXCLUDE (row_pos) FROM crm_contacts UNION ALL BY NAME FROM blank),
deals AS (SELECT 1 AS weight, * EXCLUDE (row_pos) FROM crm_deals UNION ALL BY NAME FROM blank),
lines AS (SELECT 1 AS weight, * FROM ad_spend UNION ALL BY NAME FROM blank),
cells AS (
    SELECT 'Calls' AS table_name, *
    FROM calls UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL SELECT 'Contacts', *
    FROM people UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL SELECT 'Deals', *
    FROM deals UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL SELECT 'Spend', *
    FROM lines UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (weight))))
)
SELECT
    table_name,
    field,
    count(*) FILTER (weight = 1) AS row_count,
    count(*) FILTER (weight = 1 AND cell IS NULL) AS missing,
    count(cell) FILTER (
        CASE
            WHEN regexp_matches(field, '_(time|date)$') THEN moment IS NULL
            WHEN field = 'scheduled_in_crm' THEN flag IS NULL
            WHEN field IN (
                'duration_seconds', 'initial_amount_paid', 'offer_total_amount', 'course_duration',
                'months_of_study', 'impressions', 'clicks', 'spend'
            ) THEN number IS NULL
        END
    ) AS unreadable,
    count(cell) FILTER (regexp_matches(cell, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$')) AS padded,
    count(DISTINCT cell) AS distinct_values
FROM cells LEFT JOIN cell_values ON raw = cell
GROUP BY table_name, field
