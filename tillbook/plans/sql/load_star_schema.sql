WITH records AS (FROM {{ plans.csv_records }} WHERE NOT is_empty),
branches AS (SELECT f[1] AS id FROM records WHERE file_kind = 'branches' AND list_count(f) = 4),
all_branches AS (SELECT id FROM branches UNION SELECT branch_code FROM bank_branches),
customers AS (
    SELECT customer_id AS id, branch_code IS NOT NULL AND branch_code NOT IN (FROM all_branches) AS orphan
    FROM {{ plans.read_customers_csv }}
), all_customers AS (
    SELECT id FROM customers WHERE NOT orphan UNION SELECT customer_id FROM bank_customers
), transactions AS (
    SELECT transaction_id AS id, customer_id NOT IN (FROM all_customers) AS orphan
    FROM {{ plans.read_transactions_csv }}
), all_transactions AS (
    SELECT id FROM transactions WHERE NOT orphan UNION SELECT transaction_id FROM bank_transactions
), sizes (file_kind, well_formed, rows_orphan, rows_before, rows_total) AS (
    SELECT 'branches', count(*), 0, (SELECT count(*) FROM bank_branches),
           (SELECT count(*) FROM all_branches)
    FROM branches
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (orphan), (SELECT count(*) FROM bank_customers),
           (SELECT count(*) FROM all_customers)
    FROM customers
    UNION ALL
    SELECT 'transactions', count(*), count(*) FILTER (orphan),
           (SELECT count(*) FROM bank_transactions), (SELECT count(*) FROM all_transactions)
    FROM transactions
    UNION ALL
    SELECT 'staging', count(f), 0, (SELECT count(*) FROM raw_transactions_staging),
           count(f) + (SELECT count(*) FROM raw_transactions_staging)
    FROM records WHERE file_kind = 'staging'
)
SELECT file_kind, coalesce(line_count, 0) AS lines_read, lines_read - well_formed AS rows_invalid,
       rows_orphan, well_formed - rows_orphan - (rows_total - rows_before) AS rows_duplicate,
       rows_total - rows_before AS rows_loaded, rows_total
FROM sizes
LEFT JOIN (SELECT file_kind, count(*) AS line_count FROM records GROUP BY ALL) USING (file_kind)
