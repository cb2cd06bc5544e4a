-- The eight key figures.
-- uses: deal_facts, clean_spend
WITH totals AS (
    SELECT
        coalesce(sum(initial_amount_paid), 0)::DOUBLE AS revenue,
        (SELECT coalesce(sum(spend), 0)::DOUBLE FROM clean_spend) AS spend,
        count(DISTINCT id) AS leads,
        count(DISTINCT id) FILTER (is_paid) AS buyers,
        sum(initial_amount_paid) FILTER (is_paid)::DOUBLE / count(*) FILTER (is_paid) AS payment
    FROM deal_facts
)
SELECT position, metric, code, round_even(figure * 100, 0) / 100 AS value, unit
FROM totals, LATERAL (
    VALUES
        (1, 'Total revenue', 'Revenue', revenue, '€'),
        (2, 'Total marketing spend', 'Marketing Spend', spend, '€'),
        (3, 'Return on marketing spend', 'Overall ROMI',
            if(spend > 0, (revenue - spend) / spend * 100, 0), '%'),
        (4, 'Leads won', 'Leads', leads, 'count'),
        (5, 'Paying customers', 'Buyers/Units', buyers, 'count'),
        (6, 'Conversion from lead to payment', 'CR', if(leads > 0, buyers / leads * 100, 0), '%'),
        (7, 'Average first payment', 'ARPU', if(buyers > 0, payment, 0), '€'),
        (8, 'Cost of winning a customer', 'Global CAC', if(buyers > 0, spend / buyers, 0), '€')
) AS figures(position, metric, code, figure, unit)
