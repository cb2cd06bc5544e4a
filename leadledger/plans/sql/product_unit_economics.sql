-- Offer, first payment, acquisition cost and margin per buyer of each product.
-- uses: deal_facts, clean_spend
WITH lines AS (
    SELECT
        if(grouping(product_clean) = 1, 'total', 'item') AS row_kind,
        product_clean,
        count(id) AS buyers,
        row_kind = 'total' AND buyers = 0 AS is_blank,
        coalesce(sum(initial_amount_paid), 0)::DOUBLE AS earned,
        if(is_blank, 0, sum(offer_total_amount)::DOUBLE / count(*)) AS offer,
        if(is_blank, 0, earned / count(*)) AS payment
    FROM deal_facts
    WHERE is_paid
    GROUP BY ROLLUP (product_clean)
),
blended AS (
    SELECT coalesce((SELECT sum(spend)::DOUBLE FROM clean_spend) / nullif(max(buyers), 0), 0) AS cac
    FROM lines
)
SELECT
    row_number() OVER (ORDER BY row_kind, buyers DESC, product_clean)::INT AS position,
    row_kind,
    product_clean AS product,
    buyers,
    round_even(offer * 100, 0) / 100 AS avg_offer,
    round_even(payment * 100, 0) / 100 AS avg_initial,
    round_even(cac * 100, 0) / 100 AS unit_cac,
    round_even((payment - cac) * 100, 0) / 100 AS unit_margin,
    round_even(earned, 0) AS revenue
FROM lines, blended
