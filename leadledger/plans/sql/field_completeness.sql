-- Filled and missing values of each deal field.
-- uses: csv_handoff
WITH counts AS (
    SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (row_pos))), count(*) AS is_paid
    FROM csv_handoff
)
SELECT
    row_number() OVER (ORDER BY filled, field)::INT AS position,
    field,
    filled,
    total - filled AS missing,
    round_even(filled / nullif(total, 0) * 100 * 100, 0) / 100 AS fill_pct
FROM counts UNPIVOT (filled FOR field IN (COLUMNS(* EXCLUDE (total))))
