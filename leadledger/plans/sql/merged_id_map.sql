-- The id kept for each id dropped as a hidden duplicate.
-- uses: call_groups, contact_groups, deal_groups
SELECT table_name, id AS dropped_id, kept_id, count(*) AS dropped_rows
FROM (
    SELECT 'Calls' AS table_name, id, kept_id FROM call_groups
    UNION ALL SELECT 'Contacts', id, kept_id FROM contact_groups
    UNION ALL SELECT 'Deals', id, kept_id FROM deal_groups
)
WHERE id IS NOT NULL AND id IS DISTINCT FROM kept_id
GROUP BY ALL
