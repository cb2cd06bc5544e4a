-- Payments of each month's deals by age in months.
-- uses: deal_facts
WITH aged AS (
    SELECT
        date_trunc('month', created_time)::DATE AS cohort_month,
        CASE WHEN is_paid THEN date_diff('month', created_time, closing_date) END AS age,
        initial_amount_paid AS amount
    FROM deal_facts WHERE created_time IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(*) AS cohort_deals, unnest(range(coalesce(max(age), 0) + 1)) AS age
    FROM aged GROUP BY cohort_month
)
SELECT
    cohort_month,
    age::INT AS age_months,
    cohort_deals,
    count(amount) AS paid,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    sum(paid) OVER so_far::BIGINT AS cumulative_paid,
    coalesce(sum(sum(amount)) OVER so_far, 0)::DOUBLE AS cumulative_revenue,
    cumulative_paid / cohort_deals * 100 AS cumulative_conversion_pct
FROM grid LEFT JOIN aged USING (cohort_month, age)
GROUP BY cohort_month, age, cohort_deals
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY age)
