-- Conversion by the number of conversations while a deal was open.
-- uses: deal_facts, clean_calls
WITH effort AS (
    SELECT
        is_paid,
        count(talk.row_pos) AS conversations,
        coalesce(sum(duration_seconds), 0) AS seconds
    FROM deal_facts AS deal
    LEFT JOIN clean_calls AS talk
        ON talk.contact_id = deal.contact_id
        AND duration_seconds >= 90
        AND call_start_time >= created_time
        AND call_start_time::DATE <= coalesce(closing_date::DATE, 'infinity')
    WHERE deal.contact_id IS NOT NULL AND created_time IS NOT NULL
    GROUP BY deal.row_pos, is_paid
)
SELECT
    conversations,
    count(*) AS deals,
    count(*) FILTER (is_paid) AS paid,
    paid / deals * 100 AS conversion_pct,
    avg(seconds) AS avg_talk_seconds
FROM effort
GROUP BY conversations
