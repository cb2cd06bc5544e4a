-- Deals per calendar month, without gaps.
-- uses: clean_deals
WITH dated AS (SELECT date_trunc('month', created_time) AS month, row_pos FROM clean_deals),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated
)
SELECT last_day(month) AS month_end, count(row_pos) AS deals
FROM months LEFT JOIN dated USING (month)
GROUP BY month
