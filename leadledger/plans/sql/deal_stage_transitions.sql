-- Moves between the stages of neighbouring exports of one deal.
-- uses: clean_deals
SELECT
    from_stage,
    stage AS to_stage,
    count(*) AS moves,
    count(DISTINCT id) AS deals,
    moves / sum(moves) OVER (PARTITION BY from_stage) * 100 AS share_pct
FROM (SELECT *, lag(stage) OVER (PARTITION BY id ORDER BY row_pos) AS from_stage FROM clean_deals)
WHERE id IS NOT NULL AND from_stage <> stage
GROUP BY from_stage, stage
