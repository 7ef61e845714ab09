-- The distinct raw rows with standardised, typed values, before anything is imputed or repaired.
WITH standard AS (
    SELECT DISTINCT field_name, trimmed, coalesce(canonical, titled) AS cleaned
    FROM {{ cleaning.spellings }}
), prepared AS (
    SELECT *,
           regexp_extract(regexp_replace(amount, '[₹,]', '', 'g'), plain_decimal, 1) AS plain_amount,
           regexp_extract(regexp_replace(balance_after_transaction, '[₹,]', '', 'g'),
                          plain_decimal, 1) AS plain_balance,
           CASE WHEN transaction_date LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') THEN 'yyyy-MM-dd'
                WHEN regexp_full_match(transaction_date, '\d\d/\d\d/\d{4}') THEN 'dd/MM/yyyy'
                WHEN regexp_full_match(transaction_date, '\d\d-\d\d-\d{4}') THEN 'MM-dd-yyyy'
                WHEN regexp_full_match(transaction_date, '\d\d-[A-Za-z]{3}-\d{4}') THEN 'dd-MMM-yyyy'
           END AS date_shape
    FROM (SELECT *, '^[\s\v\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\s\v\x{85}\p{Z}]*$' AS plain_decimal
          FROM {{ cleaning.trimmed_rows }})
)
SELECT raw, copies, date_shape, transaction_date AS date_text, amount AS amount_text,
       transaction_id, customer_id,
       (SELECT regexp_replace(cleaned, '[\s\v\x{85}\p{Z}]+', ' ', 'g') FROM standard
        WHERE field_name = 'customer_name' AND trimmed = customer_name) AS customer_name,
       (SELECT cleaned FROM standard
        WHERE field_name = 'account_type' AND trimmed = account_type) AS account_type,
       CASE date_shape
            WHEN 'yyyy-MM-dd' THEN try_strptime(transaction_date, '%Y-%m-%d')
            WHEN 'dd/MM/yyyy' THEN try_strptime(transaction_date, '%d/%m/%Y')
            WHEN 'MM-dd-yyyy' THEN try_strptime(transaction_date, '%m-%d-%Y')
            WHEN 'dd-MMM-yyyy' THEN try_strptime(transaction_date, '%d-%b-%Y')
       END::DATE AS transaction_date,
       transaction_time,
       (SELECT cleaned FROM standard
        WHERE field_name = 'transaction_type' AND trimmed = transaction_type) AS transaction_type,
       coalesce((SELECT cleaned FROM standard WHERE field_name = 'category' AND trimmed = category),
                'Uncategorized') AS category,
       TRY_CAST(round(TRY_CAST(plain_amount AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS amount,
       TRY_CAST(round(TRY_CAST(plain_balance AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS balance,
       (SELECT cleaned FROM standard WHERE field_name = 'city' AND trimmed = city) AS city,
       coalesce((SELECT cleaned FROM standard
                 WHERE field_name = 'payment_mode' AND trimmed = payment_mode),
                'Unknown') AS payment_mode,
       coalesce((SELECT cleaned FROM standard WHERE field_name = 'status' AND trimmed = status),
                'Unknown') AS status
FROM prepared
