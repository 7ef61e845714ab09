SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS customer_name,
       f[4] AS account_type, f[5] AS transaction_date, f[6] AS transaction_time,
       f[7] AS transaction_type, f[8] AS category, f[9] AS amount, f[10] AS balance_after_transaction,
       f[11] AS city, f[12] AS payment_mode, f[13] AS status
FROM {{ plans.csv_records }} WHERE file_kind = 'staging' AND f IS NOT NULL
