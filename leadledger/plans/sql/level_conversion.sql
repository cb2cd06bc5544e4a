-- The conversion of each recognised level.
-- uses: level_value_score
SELECT position, level, conversion_pct FROM level_value_score WHERE row_kind = 'item'
