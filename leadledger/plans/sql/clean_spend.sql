-- Each distinct advertising line, typed and filled.
-- uses: cell_values
SELECT DISTINCT
    (SELECT moment FROM cell_values WHERE cell = r.spend_date) AS spend_date,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.source), 'Unknown') AS source,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.campaign), 'Unknown') AS campaign,
    coalesce((SELECT whole FROM cell_values WHERE cell = r.impressions), 0) AS impressions,
    coalesce((SELECT whole FROM cell_values WHERE cell = r.clicks), 0) AS clicks,
    coalesce((SELECT money FROM cell_values WHERE cell = r.spend), 0) AS spend,
    (SELECT cell FROM cell_values WHERE cell = r.ad_name) AS ad_name
FROM ad_spend AS r
