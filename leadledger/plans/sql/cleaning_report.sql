-- Rows before and after cleaning each export.
-- uses: clean_calls, clean_contacts, clean_deals, clean_spend
WITH counts(position, file, rows_before, rows_after) AS (
    VALUES
        (1, 'Calls', (SELECT count(*) FROM crm_calls), (SELECT count(*) FROM clean_calls)),
        (2, 'Contacts', (SELECT count(*) FROM crm_contacts), (SELECT count(*) FROM clean_contacts)),
        (3, 'Deals', (SELECT count(*) FROM crm_deals), (SELECT count(*) FROM clean_deals)),
        (4, 'Spend', (SELECT count(*) FROM ad_spend), (SELECT count(*) FROM clean_spend))
)
SELECT
    *,
    rows_before - rows_after AS deleted,
    CASE WHEN rows_before = 0 THEN '0%'
        ELSE printf('%.1f%%', round_even(deleted / rows_before * 100 * 10, 0) / 10)
    END AS drop_pct
FROM counts
