-- The share of each quality rating among rated leads.
-- uses: clean_deals
SELECT
    row_number() OVER (ORDER BY count(*) DESC, quality)::INT AS position,
    quality,
    count(*) AS deals,
    round_even(deals / sum(deals) OVER () * 100 * 10, 0) / 10 AS share_pct
FROM clean_deals
WHERE quality IS NOT NULL
GROUP BY quality
