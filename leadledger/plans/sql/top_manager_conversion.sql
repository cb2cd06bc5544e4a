-- The ten managers whose deals convert best, with the mean of all managers.
-- uses: deal_facts
WITH managers AS (
    SELECT
        deal_owner_name AS manager,
        count(id) AS deals,
        count(*) FILTER (is_paid) AS paid,
        round_even(paid / nullif(deals, 0) * 100 * 100, 0) / 100 AS conversion_pct,
        sum(initial_amount_paid)::DOUBLE AS revenue
    FROM deal_facts
    WHERE deal_owner_name IS NOT NULL
    GROUP BY deal_owner_name
)
SELECT
    row_number() OVER (ORDER BY conversion_pct DESC NULLS LAST, manager)::INT AS position,
    *,
    avg(conversion_pct) OVER () AS mean_conversion_pct
FROM managers
QUALIFY position <= 10
