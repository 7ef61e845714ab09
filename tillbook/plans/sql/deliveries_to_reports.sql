WITH branches AS (
    SELECT branch_code, region FROM bank_branches
    UNION ALL
    SELECT f[1], f[4] FROM {{ plans.csv_records }}
    WHERE file_kind = 'branches' AND list_count(f) = 4
      AND f[1] NOT IN (SELECT branch_code FROM bank_branches)
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name, line_no) = 1
), customers AS (
    SELECT customer_id, branch_code FROM bank_customers
    UNION ALL
    SELECT customer_id, branch_code
    FROM {{ plans.read_customers_csv }} ANTI JOIN bank_customers USING (customer_id)
    WHERE branch_code IS NULL OR branch_code IN (SELECT branch_code FROM branches)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1
), loaded AS (
    SELECT 'posted' AS origin, * FROM bank_transactions
    UNION ALL BY NAME
    SELECT 'delivered' AS origin, *
    FROM {{ plans.read_transactions_csv }}
    SEMI JOIN customers USING (customer_id) ANTI JOIN bank_transactions USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
), staging AS (
    FROM raw_transactions_staging
    UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM {{ plans.load_staging_csv }}
), cleaned AS (
    WITH raw_transactions_staging AS (FROM staging), bank_customers AS (FROM customers)
    SELECT 'cleaned' AS origin, *
    FROM {{ cleaning.admitted_rows }} ANTI JOIN loaded USING (transaction_id)
)
SELECT origin, strftime(transaction_date, '%Y-%m') AS month, region, count(*) AS row_count,
       count(*) FILTER (transaction_type = 'Debit' AND is_outlier = 0) AS spend_count,
       (sum(amount) FILTER (transaction_type = 'Debit' AND is_outlier = 0))::DECIMAL(22, 2) AS total_spend
FROM (FROM loaded UNION ALL BY NAME FROM cleaned)
LEFT JOIN customers USING (customer_id) LEFT JOIN branches USING (branch_code)
GROUP BY ALL
