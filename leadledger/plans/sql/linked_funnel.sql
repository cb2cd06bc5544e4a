-- The people who remain at each step from contact to payment.
-- uses: clean_contacts, clean_calls, deal_facts
WITH known AS (SELECT DISTINCT id FROM clean_contacts WHERE id IS NOT NULL),
dealt AS (FROM known INTERSECT SELECT contact_id FROM deal_facts),
phoned AS (FROM dealt INTERSECT SELECT contact_id FROM clean_calls),
talked AS (FROM phoned INTERSECT SELECT contact_id FROM clean_calls WHERE duration_seconds >= 90),
paying AS (FROM talked INTERSECT SELECT contact_id FROM deal_facts WHERE is_paid),
steps(position, step, contacts) AS (
    SELECT 1, 'contact', count(*) FROM known
    UNION ALL SELECT 2, 'deal', count(*) FROM dealt
    UNION ALL SELECT 3, 'called', count(*) FROM phoned
    UNION ALL SELECT 4, 'conversation', count(*) FROM talked
    UNION ALL SELECT 5, 'paid', count(*) FROM paying
)
SELECT
    *,
    contacts / nullif(first(contacts) OVER funnel, 0) * 100 AS pct_of_first,
    contacts / nullif(lag(contacts, 1, contacts) OVER funnel, 0) * 100 AS pct_of_previous
FROM steps
WINDOW funnel AS (ORDER BY position)
