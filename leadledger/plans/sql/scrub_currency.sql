-- Each filled amount cell, read after deleting all but digits, points and commas.
-- uses: cell_values
WITH amounts AS (
    SELECT
        row_pos, field, raw_text, number,
        replace(regexp_replace(raw_text, '[^0-9.,]', '', 'g'), ',', '.') AS digits
    FROM crm_deals UNPIVOT (raw_text FOR field IN (initial_amount_paid, offer_total_amount))
    JOIN cell_values ON raw_text = cell
)
SELECT
    row_pos,
    field,
    raw_text,
    CASE WHEN regexp_full_match(digits, '0*\d{1,15}(\.\d*)?|\.\d+')
        THEN try_cast(digits AS DOUBLE)
    END AS amount,
    number IS NULL AND amount IS NOT NULL AS is_recovered
FROM amounts
