-- Owner, calls and deals of each contact.
-- uses: clean_contacts, clean_calls, deal_facts
WITH people AS (
    SELECT
        id AS contact_id,
        first(contact_owner_name ORDER BY modified_time DESC NULLS LAST, row_pos DESC)
            AS contact_owner_name
    FROM clean_contacts WHERE id IS NOT NULL GROUP BY id
)
SELECT *
FROM
    people,
    LATERAL (
        SELECT
            count(*) AS calls,
            count(*) FILTER (duration_seconds >= 90) AS conversations,
            coalesce(sum(duration_seconds), 0)::BIGINT AS talk_seconds,
            min(call_start_time) AS first_call_time,
            max(call_start_time) AS last_call_time
        FROM clean_calls WHERE clean_calls.contact_id = people.contact_id
    ),
    LATERAL (
        SELECT
            count(*) AS deals,
            count(*) FILTER (is_paid) AS paid,
            coalesce(sum(initial_amount_paid), 0)::DOUBLE AS revenue
        FROM deal_facts WHERE deal_facts.contact_id = people.contact_id
    )
