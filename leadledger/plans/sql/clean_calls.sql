-- The first call of each group of duplicates.
-- uses: call_groups
SELECT * EXCLUDE (kept_row_pos, kept_id) FROM call_groups WHERE row_pos = kept_row_pos
