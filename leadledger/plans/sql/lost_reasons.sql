-- The count and share of each reason among lost deals.
-- uses: deal_facts
SELECT
    row_number() OVER (ORDER BY count(*) DESC, lost_reason NULLS LAST)::INT AS position,
    lost_reason,
    coalesce(lost_reason, 'No reason given') AS label,
    count(*) AS deals,
    round_even(deals / sum(deals) OVER () * 100 * 100, 0) / 100 AS share_pct
FROM deal_facts
WHERE is_lost
GROUP BY lost_reason
