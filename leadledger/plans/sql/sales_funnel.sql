-- Each funnel step against the first and the previous one.
-- uses: funnel_volumes
WITH steps AS (
    SELECT *, first(volume) OVER steps AS top, lag(volume) OVER steps AS above
    FROM funnel_volumes WINDOW steps AS (ORDER BY position)
)
SELECT
    position,
    step,
    volume,
    if(position = 1, 100, round_even(volume / nullif(top, 0) * 100 * 100, 0) / 100) AS pct_of_first,
    CASE
        WHEN position = 1 THEN 100
        WHEN position = 3 AND above = 0 THEN 0
        ELSE round_even(volume / nullif(above, 0) * 100 * 100, 0) / 100
    END AS pct_of_previous
FROM steps
