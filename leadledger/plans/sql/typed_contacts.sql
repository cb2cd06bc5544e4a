-- Every raw contact record, typed and filled.
-- uses: cell_values
SELECT
    row_pos,
    (SELECT cell FROM cell_values WHERE cell = r.id) AS id,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.contact_owner_name), 'Unknown')
        AS contact_owner_name,
    (SELECT moment FROM cell_values WHERE cell = r.created_time) AS created_time,
    (SELECT moment FROM cell_values WHERE cell = r.modified_time) AS modified_time
FROM crm_contacts AS r
