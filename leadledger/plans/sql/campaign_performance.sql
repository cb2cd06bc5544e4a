-- Every campaign from impressions to return.
-- uses: marketing_entries
SELECT
    source,
    campaign,
    sum(shown)::BIGINT AS impressions,
    sum(clicked)::BIGINT AS clicks,
    sum(cost)::DOUBLE AS spend,
    count(row_pos) AS deals,
    count(*) FILTER (is_paid) AS paid,
    sum(earned)::DOUBLE AS revenue,
    clicks / nullif(impressions, 0) * 100 AS ctr_pct,
    spend / nullif(clicks, 0) AS cost_per_click,
    spend / nullif(deals, 0) AS cost_per_lead,
    spend / nullif(paid, 0) AS cac,
    (revenue - spend) / nullif(spend, 0) * 100 AS romi_pct
FROM marketing_entries
WHERE source IS NOT NULL
GROUP BY source, campaign
