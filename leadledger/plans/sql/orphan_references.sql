-- Contact ids named by cleaned calls or deals that the cleaned contacts lack.
-- uses: clean_calls, clean_contacts, clean_deals, contact_groups
WITH named AS (
    SELECT contact_id, count(*) FILTER (is_call) AS calls, count(*) FILTER (NOT is_call) AS deals
    FROM (
        SELECT contact_id, true AS is_call FROM clean_calls
        UNION ALL SELECT contact_id, false FROM clean_deals
    )
    WHERE contact_id IS NOT NULL
    GROUP BY ALL
),
earliest AS (
    SELECT id, kept_id FROM contact_groups QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id)
)
SELECT
    contact_id,
    if(earliest.id IS NULL, 'unknown', 'merged') AS status,
    kept_id AS replacement_id,
    calls,
    deals
FROM named
LEFT JOIN earliest ON earliest.id = contact_id
ANTI JOIN clean_contacts ON clean_contacts.id = contact_id
