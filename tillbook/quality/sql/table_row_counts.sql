SELECT 'bank_branches' AS table_name, count(*) AS row_count FROM bank_branches
UNION ALL SELECT 'bank_customers', count(*) FROM bank_customers
UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions
UNION ALL SELECT 'raw_transactions_staging', count(*) FROM raw_transactions_staging
