-- Every typed contact record with the first row of its group of duplicates.
-- uses: typed_contacts
SELECT *, first_value(row_pos) OVER copies AS kept_row_pos, first_value(id) OVER copies AS kept_id
FROM typed_contacts
WINDOW copies AS (PARTITION BY contact_owner_name, created_time, modified_time ORDER BY row_pos)
