SELECT table_name, check_name, bad_rows, bad_rows = 0 AS passed
FROM (
    SELECT 'bank_branches' AS table_name,
           count(*) - count(COLUMNS(*)) AS "null_\0",
           count(branch_code) - count(DISTINCT branch_code) AS repeated_key
    FROM bank_branches
    UNION ALL BY NAME
    SELECT 'bank_customers' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (age, gender, branch_code))) AS "null_\0",
           count(customer_id) - count(DISTINCT customer_id) AS repeated_key,
           count(branch_code) FILTER (branch_code NOT IN (
               SELECT branch_code FROM bank_branches WHERE branch_code IS NOT NULL))
               AS unknown_branch_code
    FROM bank_customers
    UNION ALL BY NAME
    SELECT 'bank_transactions' AS table_name,
           count(*) - count(COLUMNS(['transaction_id', 'customer_id', 'customer_name', 'account_type',
                                     'transaction_date', 'is_outlier'])) AS "null_\0",
           count(transaction_id) - count(DISTINCT transaction_id) AS repeated_key,
           count(customer_id) FILTER (customer_id NOT IN (
               SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL))
               AS unknown_customer_id
    FROM bank_transactions
) UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
