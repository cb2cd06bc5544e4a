-- Owner, calls and deals of each person, over all ids of their identity cluster.
-- uses: contact_identity_clusters, typed_contacts, clean_calls, deal_facts
WITH members AS (SELECT id AS contact_id, cluster_id FROM contact_identity_clusters),
people AS (
    SELECT
        cluster_id AS person_id,
        max(cluster_size) AS contact_ids,
        first(contact_owner_name ORDER BY modified_time DESC NULLS LAST, row_pos DESC)
            AS contact_owner_name
    FROM contact_identity_clusters JOIN typed_contacts USING (id) GROUP BY cluster_id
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
        FROM clean_calls JOIN members USING (contact_id) WHERE cluster_id = person_id
    ),
    LATERAL (
        SELECT
            count(*) AS deals,
            count(*) FILTER (is_paid) AS paid,
            coalesce(sum(initial_amount_paid), 0)::DOUBLE AS revenue
        FROM deal_facts JOIN members USING (contact_id) WHERE cluster_id = person_id
    )
