-- The three independent counts of the sales funnel.
-- uses: clean_contacts, deal_facts
SELECT 1 AS position, 'contacts' AS step, count(*) AS volume FROM clean_contacts
UNION ALL SELECT 2, 'deals', count(DISTINCT id) FROM deal_facts
UNION ALL SELECT 3, 'paid', count(DISTINCT id) FROM deal_facts WHERE is_paid
