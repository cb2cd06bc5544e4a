-- Each source's own deals beside those of the people it first brought in.
-- uses: clean_deals
WITH credited AS (
    SELECT
        source,
        if(contact_id IS NULL, source, first(source) OVER person) AS first_source,
        initial_amount_paid AS amount
    FROM clean_deals
    WHERE source IS NOT NULL
    WINDOW person AS (PARTITION BY contact_id ORDER BY created_time NULLS LAST, row_pos)
),
own AS (SELECT source, count(*) AS n, sum(amount) AS amount FROM credited GROUP BY 1),
brought AS (SELECT first_source, count(*) AS n, sum(amount) AS amount FROM credited GROUP BY 1)
SELECT
    source,
    own.n AS own_deals,
    own.amount::DOUBLE AS own_revenue,
    coalesce(brought.n, 0) AS first_touch_deals,
    coalesce(brought.amount, 0)::DOUBLE AS first_touch_revenue
FROM own LEFT JOIN brought ON source = first_source
