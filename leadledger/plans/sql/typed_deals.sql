-- Every raw deal, typed and filled.
-- uses: cell_values
SELECT
    row_pos,
    (SELECT cell FROM cell_values WHERE cell = r.id) AS id,
    (SELECT cell FROM cell_values WHERE cell = r.contact_id) AS contact_id,
    (SELECT cell FROM cell_values WHERE cell = r.deal_owner_name) AS deal_owner_name,
    (SELECT moment FROM cell_values WHERE cell = r.created_time) AS created_time,
    (SELECT moment FROM cell_values WHERE cell = r.closing_date) AS closing_date,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.stage), 'Unknown') AS stage,
    coalesce((SELECT money FROM cell_values WHERE cell = r.initial_amount_paid), 0)
        AS initial_amount_paid,
    coalesce((SELECT money FROM cell_values WHERE cell = r.offer_total_amount), 0)
        AS offer_total_amount,
    (SELECT cell FROM cell_values WHERE cell = r.source) AS source,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.product), 'Not Specified') AS product,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.city), 'Unknown') AS city,
    coalesce((SELECT cell FROM cell_values WHERE cell = r.lost_reason), 'None') AS lost_reason,
    (SELECT cell FROM cell_values WHERE cell = r.language_level) AS language_level,
    (SELECT cell FROM cell_values WHERE cell = r.quality) AS quality,
    (SELECT whole FROM cell_values WHERE cell = r.course_duration) AS course_duration,
    (SELECT whole FROM cell_values WHERE cell = r.months_of_study) AS months_of_study,
    (SELECT cell FROM cell_values WHERE cell = r.campaign) AS campaign,
    (SELECT cell FROM cell_values WHERE cell = r.notes) AS notes
FROM crm_deals AS r
