-- The first deal of each group of duplicates.
-- uses: deal_groups
SELECT * EXCLUDE (kept_row_pos, kept_id, copies) FROM deal_groups WHERE row_pos = kept_row_pos
