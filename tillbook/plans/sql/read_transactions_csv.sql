WITH records AS (
    SELECT *, [TRY_CAST(round(TRY_CAST(regexp_extract(written, '^[+-]?(\d+\.?\d*|\.\d+)$')
                                       AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2))
               FOR written IN f[9:10]] AS money
    FROM {{ plans.csv_records }} WHERE file_kind = 'transactions'
)
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS customer_name,
       f[4] AS account_type,
       TRY_CAST(regexp_extract(f[5], '^\d{4}-\d\d-\d\d$') AS DATE) AS transaction_date,
       f[6] AS transaction_time, f[7] AS transaction_type, f[8] AS category, money[1] AS amount,
       money[2] AS balance_after_transaction, f[11] AS city, f[12] AS payment_mode, f[13] AS status,
       TRY_CAST(regexp_extract(coalesce(f[14], '0'), '^[+-]?\d+$') AS INT) AS is_outlier
FROM records
WHERE list_count(f[1:4]) = 4 AND year(transaction_date) > 0 AND is_outlier IS NOT NULL
  AND list_count(money) = list_count(f[9:10])
