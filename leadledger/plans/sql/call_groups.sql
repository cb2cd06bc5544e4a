-- Every typed call with the first row of its group of duplicates.
-- uses: typed_calls
SELECT *, first_value(row_pos) OVER copies AS kept_row_pos, first_value(id) OVER copies AS kept_id
FROM typed_calls
WINDOW copies AS (
    PARTITION BY
        call_start_time, duration_seconds, call_status, call_type, scheduled_in_crm, call_owner_name
    ORDER BY row_pos
)
