-- Control totals of the enriched deals per creation month.
-- uses: deal_facts
SELECT
    date_trunc('month', created_time)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_lost) AS lost,
    sum(initial_amount_paid)::DOUBLE AS revenue
FROM deal_facts
GROUP BY ALL
