-- Each deal's last exported record with possible times.
-- uses: deal_groups
SELECT
    id,
    row_pos,
    deal_owner_name,
    stage,
    initial_amount_paid,
    regexp_matches(lower(stage), 'paid|успешно|оплачено') OR initial_amount_paid > 0 AS is_paid,
    bool_or(is_paid) OVER deal AS ever_paid,
    count(*) OVER deal AS rows_seen
FROM deal_groups
WHERE id IS NOT NULL
WINDOW deal AS (PARTITION BY id)
QUALIFY row_pos = max(row_pos) OVER deal
