-- The cleaned deals as the analysis reads them from CSV.
-- uses: clean_deals
SELECT * REPLACE (nullif(lost_reason, 'None') AS lost_reason) FROM clean_deals
