-- Every raw call, typed and filled.
-- uses: cell_values
SELECT
    row_pos,
    (SELECT cell FROM cell_values WHERE cell = r.id) AS id,
    (SELECT cell FROM cell_values WHERE cell = r.contact_id) AS contact_id,
    (SELECT moment FROM cell_values WHERE cell = r.call_start_time) AS call_start_time,
    coalesce((SELECT whole FROM cell_values WHERE cell = r.duration_seconds), 0)
        AS duration_seconds,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.call_status), 'Not Answered')
        AS call_status,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.call_type), 'Unknown') AS call_type,
    (SELECT flag FROM cell_values WHERE cell = r.scheduled_in_crm) AS scheduled_in_crm,
    (SELECT cell FROM cell_values WHERE cell = r.call_owner_name) AS call_owner_name
FROM crm_calls AS r
