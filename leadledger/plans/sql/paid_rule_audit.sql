-- Deals by the grounds on which they count as paid.
-- uses: deal_facts
SELECT
    stage_says_paid,
    CASE
        WHEN initial_amount_paid IN (1, 9) THEN 'demo'
        WHEN initial_amount_paid > 0 THEN 'positive'
        WHEN initial_amount_paid < 0 THEN 'negative'
        ELSE 'zero'
    END AS amount_kind,
    is_lost,
    is_paid,
    count(*) AS deals,
    count(*) FILTER (lost_reason = 'Duplicate') AS marked_duplicate,
    sum(initial_amount_paid)::DOUBLE AS revenue
FROM deal_facts
GROUP BY ALL
