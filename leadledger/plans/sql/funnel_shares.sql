-- Each funnel step as a share of all contacts.
-- uses: funnel_volumes
SELECT
    *,
    round_even(volume / nullif(first(volume) OVER (ORDER BY position), 0) * 100 * 10, 0) / 10
        AS pct_of_first
FROM funnel_volumes
