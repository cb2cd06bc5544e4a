-- What each late deal falls short of its timely peers' mean, summed per source.
-- uses: deal_facts, first_response_time
WITH compared AS (
    SELECT
        source,
        avg(is_paid::INT) FILTER (within_sla) OVER peers - is_paid::INT AS buyers,
        avg(initial_amount_paid) FILTER (within_sla) OVER peers - initial_amount_paid AS revenue
    FROM deal_facts JOIN first_response_time USING (row_pos)
    WHERE source IS NOT NULL
    WINDOW peers AS (PARTITION BY source, quality)
    QUALIFY NOT within_sla
)
SELECT
    source,
    count(*) AS late_deals,
    count(buyers) AS compared_deals,
    coalesce(sum(buyers), 0) AS extra_buyers,
    coalesce(sum(revenue), 0) AS extra_revenue
FROM compared
GROUP BY source
