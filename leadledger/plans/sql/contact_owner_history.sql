-- The periods for which each contact had the same owner.
-- uses: typed_contacts
WITH states AS (
    SELECT id, modified_time, arg_max(contact_owner_name, row_pos) AS contact_owner_name
    FROM typed_contacts WHERE id IS NOT NULL AND modified_time IS NOT NULL GROUP BY ALL
),
handovers AS (
    FROM states
    QUALIFY contact_owner_name
        IS DISTINCT FROM lag(contact_owner_name) OVER (PARTITION BY id ORDER BY modified_time)
)
SELECT
    id,
    row_number() OVER history::INT AS version,
    contact_owner_name,
    modified_time AS valid_from,
    lead(modified_time) OVER history AS valid_to
FROM handovers
WINDOW history AS (PARTITION BY id ORDER BY modified_time)
