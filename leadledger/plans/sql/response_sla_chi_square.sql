-- Pearson's test of payment against a timely first call.
-- uses: deal_facts, first_response_time
WITH counts AS (
    SELECT
        if(grouping(source) = 1, 'total', 'item') AS row_kind,
        source,
        count(*) FILTER (within_sla AND is_paid) AS fast_paid,
        count(*) FILTER (within_sla AND NOT is_paid) AS fast_unpaid,
        count(*) FILTER (NOT within_sla AND is_paid) AS slow_paid,
        count(*) FILTER (NOT within_sla AND NOT is_paid) AS slow_unpaid,
        -- For a 2 x 2 table the statistic is n times the squared correlation.
        CASE WHEN count(DISTINCT within_sla) = 2 AND count(DISTINCT is_paid) = 2
            THEN count(*) * corr(within_sla::INT, is_paid::INT) ^ 2
        END AS chi_square
    FROM deal_facts JOIN first_response_time USING (row_pos)
    WHERE within_sla IS NOT NULL
    GROUP BY ROLLUP (source)
    HAVING row_kind = 'total' OR source IS NOT NULL
)
SELECT
    *,
    -- Twice the normal tail beyond the statistic's root, integrated by Simpson's rule.
    CASE WHEN chi_square IS NOT NULL THEN greatest(1e-9, sqrt(2 / pi()) * 0.002 / 3 * list_sum([
        if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-((sqrt(chi_square) + i * 0.002) ^ 2) / 2)
        FOR i IN range(5000)
    ])) END AS p_value,
    p_value < 0.05 AS is_significant
FROM counts
