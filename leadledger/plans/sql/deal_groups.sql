-- Every typed deal with possible times, with the first row and size of its group of duplicates.
-- uses: typed_deals
SELECT
    *,
    first_value(row_pos) OVER alike AS kept_row_pos,
    first_value(id) OVER alike AS kept_id,
    count(*) OVER alike AS copies
FROM typed_deals
WHERE closing_date IS NULL OR created_time <= closing_date
WINDOW alike AS (
    PARTITION BY
        contact_id, deal_owner_name, created_time, closing_date, stage, initial_amount_paid,
        offer_total_amount, source, product, city, lost_reason, language_level, quality,
        course_duration, months_of_study, campaign, notes
    ORDER BY row_pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
