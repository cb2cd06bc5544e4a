-- Each deal row that cleaning removes, and why.
-- uses: typed_deals, deal_groups
SELECT
    row_pos,
    id,
    if(created_time IS NULL, 'no_created_time', 'closed_before_created') AS reason,
    NULL::BIGINT AS kept_row_pos,
    NULL::VARCHAR AS kept_id
FROM typed_deals ANTI JOIN deal_groups USING (row_pos)
UNION ALL
SELECT
    row_pos,
    id,
    CASE WHEN row_pos > min(row_pos) OVER (PARTITION BY kept_row_pos, id)
        THEN 'exact_duplicate' ELSE 'hidden_duplicate'
    END,
    kept_row_pos,
    kept_id
FROM deal_groups
QUALIFY row_pos <> kept_row_pos
