-- The first contact record of each group of duplicates.
-- uses: contact_groups
SELECT * EXCLUDE (kept_row_pos, kept_id) FROM contact_groups WHERE row_pos = kept_row_pos
