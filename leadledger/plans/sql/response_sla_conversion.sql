-- Conversion of deals called in time, late and never.
-- uses: deal_facts, first_response_time
WITH buckets(bucket, outcome) AS (
    VALUES ('within_60', true), ('over_60', false), ('no_call', NULL)
),
totals AS (
    SELECT
        bucket,
        count(row_pos) AS deals,
        count(*) FILTER (is_paid) AS paid,
        coalesce(sum(initial_amount_paid), 0)::DOUBLE AS revenue,
        paid / nullif(deals, 0) * 100 AS conversion_pct
    FROM deal_facts
    JOIN first_response_time USING (row_pos)
    RIGHT JOIN buckets ON outcome IS NOT DISTINCT FROM within_sla
    GROUP BY bucket
),
late AS (SELECT nullif(conversion_pct, 0) FROM totals WHERE bucket = 'over_60')
SELECT *, (conversion_pct / (FROM late) - 1) * 100 AS uplift_pct FROM totals
