-- Deals and advertising lines in one list; only deals have a row_pos.
-- uses: deal_facts, clean_spend
SELECT
    source, coalesce(campaign, 'Unknown') AS campaign, created_time::DATE AS day,
    row_pos, id, is_paid, initial_amount_paid AS earned, 0 AS cost, 0 AS shown, 0 AS clicked
FROM deal_facts
UNION ALL
SELECT source, campaign, spend_date::DATE, NULL, NULL, false, 0, spend, impressions, clicks
FROM clean_spend
