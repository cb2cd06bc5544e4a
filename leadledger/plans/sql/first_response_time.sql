-- Each deal's first call from its creation on.
-- uses: clean_deals, clean_calls
SELECT
    deal.row_pos,
    deal.id,
    created_time,
    phoned.row_pos AS call_row_pos,
    call_start_time AS first_call_time,
    date_diff('second', created_time, call_start_time) AS response_seconds,
    response_seconds <= 3600 AS within_sla
FROM clean_deals AS deal
LEFT JOIN clean_calls AS phoned
    ON phoned.contact_id = deal.contact_id AND call_start_time >= created_time
QUALIFY row_number() OVER (PARTITION BY deal.row_pos ORDER BY call_start_time, phoned.row_pos) = 1
