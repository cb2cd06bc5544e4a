-- Every cell text that is not missing, with what it means as a time and as a number.
WITH texts AS (
    SELECT unnest([*COLUMNS(* EXCLUDE (row_pos))]) AS cell FROM crm_calls
    UNION SELECT unnest([*COLUMNS(* EXCLUDE (row_pos))]) FROM crm_contacts
    UNION SELECT unnest([*COLUMNS(* EXCLUDE (row_pos))]) FROM crm_deals
    UNION SELECT unnest([*COLUMNS(*)]) FROM ad_spend
),
meanings AS (
    SELECT
        cell,
        trim(cell, ' ') AS bare,
        CASE WHEN regexp_full_match(
            bare, '(\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d)( \d\d?:\d\d(:\d\d)?)?'
        ) THEN
            CASE WHEN regexp_matches(bare, '^\d{4}')
                THEN try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                ELSE try_strptime(bare, [
                    '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S',
                    '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
                    '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S'
                ])
            END
        END AS moment,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(bare AS DECIMAL(33, 18))
        END AS number
    FROM texts
    WHERE cell NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    )
)
SELECT
    cell,
    CASE WHEN year(moment) > 0 THEN moment END AS moment,
    number,
    CAST(trunc(number) AS BIGINT) AS whole,
    CAST(round(number, 2) AS DECIMAL(18, 2)) AS money,
    CASE
        WHEN cell IN ('ЛОЖЬ', 'False') THEN 0
        WHEN cell IN ('ИСТИНА', 'True') THEN 1
        ELSE whole
    END AS flag
FROM meanings
