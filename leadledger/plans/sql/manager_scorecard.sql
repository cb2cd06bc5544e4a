-- Each contact owner's contacts, sales and revenue, and a total.
-- uses: clean_contacts, deal_facts
WITH base AS (
    SELECT contact_owner_name AS name, count(*) AS contacts FROM clean_contacts GROUP BY 1
),
sold AS (
    SELECT
        deal_owner_name AS name,
        count(*) FILTER (is_paid) AS sales,
        sum(initial_amount_paid) AS amount
    FROM deal_facts WHERE deal_owner_name IS NOT NULL GROUP BY 1
),
items AS (
    SELECT name, contacts, coalesce(sales, 0) AS sales, coalesce(amount, 0)::DOUBLE AS earned
    FROM base LEFT JOIN sold USING (name)
),
total AS (
    SELECT
        NULL AS name,
        coalesce(sum(contacts), 0)::BIGINT AS all_contacts,
        coalesce(sum(sales), 0)::BIGINT AS all_sales,
        (SELECT coalesce(sum(amount), 0)::DOUBLE FROM sold) AS all_earned
    FROM items
),
lines AS (
    SELECT
        'item' AS row_kind,
        items.*,
        contacts / all_contacts * 100 AS base_share,
        if(all_earned > 0, earned / all_earned * 100, 0) AS revenue_share,
        revenue_share - base_share AS delta
    FROM items, total
    UNION ALL SELECT 'total', *, 100, 100, NULL FROM total
)
SELECT
    row_number() OVER (ORDER BY row_kind, earned DESC, name)::INT AS position,
    row_kind,
    if(name = 'False', 'undefined', name) AS manager,
    contacts,
    sales,
    round_even(if(contacts > 0, sales / contacts * 100, 0) * 100, 0) / 100 AS conversion_pct,
    round_even(base_share * 100, 0) / 100 AS base_share_pct,
    round_even(revenue_share * 100, 0) / 100 AS revenue_share_pct,
    round_even(delta * 100, 0) / 100 AS efficiency_delta,
    round_even(earned * 100, 0) / 100 AS revenue,
    round_even(if(sales > 0, earned / sales, 0) * 100, 0) / 100 AS avg_check
FROM lines
