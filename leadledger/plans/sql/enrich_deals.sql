-- The derived columns of each cleaned deal.
-- uses: deal_facts
SELECT row_pos, id, is_paid, is_lost, lost_reason, level_clean, city_clean, product_clean
FROM deal_facts
